"""The corpus pipeline on small made-up documents."""

import random

import corpus_pipeline

# Made up for the test: words of two languages.
WORDS = {"en": ["the", "of", "and", "race", "wing", "thing"], "fr": ["été", "le", "çà", "où", "roue", "aile"]}


def made_up_documents():
    rng = random.Random(11)
    new = lambda lang, n: " ".join(rng.choice(WORDS[lang]) + str(rng.randrange(400)) for _ in range(n))
    docs = [(i, new(lang, 80), lang, "s", 0) for i, lang in enumerate(["en", "fr"] * 40)]
    shared = new("en", 70)
    docs += [(100 + i, f"{new('en', 60)} {shared} {new('en', 60)}", "en", "s", 0) for i in range(3)]
    docs += [(200, docs[0][1], "en", "s", 0), (201, docs[1][1] + " fin", None, "s", 0)]
    return [*docs, (300, None, "en", "s", 0), (301, "12 345", None, "s", 0), (None, new("en", 90), "en", "s", 0)], shared


def test_stages(spark, tmp_path):
    rows, shared = made_up_documents()
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    kept = {}
    for name, stage in corpus_pipeline.STAGES:
        out = stage(spark, docs, str(tmp_path))
        out.write.parquet(str(tmp_path / name))
        before, docs = docs, spark.read.parquet(str(tmp_path / name))
        kept[name] = docs.collect()
        if name != "packing":
            assert dict(docs.dtypes) == dict(before.dtypes) and docs.columns == before.columns
    ids = {name: {r.doc_id for r in found} for name, found in kept.items()}
    everything = {r[0] for r in rows}
    assert ids["language"] == everything - {300, 301}
    assert ids["near_duplicates"] == ids["language"] - {200, 201}
    assert ids["repeated_passages"] == ids["packing"] == ids["near_duplicates"]
    for r in kept["repeated_passages"]:
        assert shared not in r.text and r.n_chars == len(r.text)
        if r.doc_id is None or r.doc_id < 100:
            assert r.text == next(t for i, t, *_ in rows if i == r.doc_id)  # clean documents are left alone


def test_documents_with_letters_stay_if_no_language_is_named(spark, tmp_path):
    rows = [(1, "made up text", None), (2, "été", None), (3, "12 345", None), (4, None, None), (5, "", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    kept = corpus_pipeline.known_languages(spark, docs, str(tmp_path))
    assert kept.columns == docs.columns and {r.doc_id for r in kept.collect()} == {1, 2}


def test_different_texts_of_one_id_stay(spark, tmp_path):
    one, two, three = (" ".join(f"{c}{i}" for i in range(80)) for c in "abc")  # made-up texts
    rows = [(1, one), (1, two), (1, two), (2, one + " end"), (2, three), (0, three + " end"), (None, one)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = [tuple(r) for r in corpus_pipeline.without_near_duplicates(spark, docs, str(tmp_path)).collect()]
    assert sorted(kept, key=str) == sorted([(1, one), (1, two), (0, three + " end"), (None, one)], key=str)


def test_run(spark, tmp_path):
    rows, _ = made_up_documents()
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(str(tmp_path / "documents.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).count() >= 80
