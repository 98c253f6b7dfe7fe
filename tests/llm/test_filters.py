"""URL verdicts and language identification on small made-up rows."""

import random
import re

import numpy as np
import pytest

from paddock.llm.language import LanguageModel, fit_languages, gram_counts, identify_languages
from paddock.llm.urls import default_terms, judge_urls, load_terms

# Made up for the test: (url, host, path, rule, verdict).
URLS = [
    ("http://A.Example.ORG/es/1?x", "a.example.org", "/es/1", "example.org/es/", "block"),
    ("http://example.org/en/12", "example.org", "/en/12", "example.org/en/1", "block"),
    ("http://example.org/en/2", "example.org", "/en/2", "org/", "allow"),
    ("http://notexample.org/es/", "notexample.org", "/es/", "org/", "allow"),
    ("https://b.com/fr/xxx", "b.com", "/fr/xxx", "com/fr/", "allow"),
    ("https://b.com/de/", "b.com", "/de/", "com/de/", "block"),
    ("https://b.com#/de/", "b.com", "", None, "allow"),
    ("https://b.net/xxx.html", "b.net", "/xxx.html", None, "block"),
    ("https://b.net/xxxl/sussex", "b.net", "/xxxl/sussex", None, "allow"),
    ("https://b.net/casino", "b.net", "/casino", None, "allow"),
    ("https://b.net/casino/casino", "b.net", "/casino/casino", None, "allow"),
    ("https://casino.net/poker", "casino.net", "/poker", None, "block"),
    ("b.org/xxx", "", "", None, "block"), ("", "", "", None, "allow"), (None, "", "", None, "allow"),
]


def test_url_verdicts(spark):
    pages = spark.createDataFrame([(i, u[0], "x") for i, u in enumerate(URLS)], "page_id long, url string, host string")
    got = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in judge_urls(pages).collect()}
    assert got == {i: u[1:] for i, u in enumerate(URLS)}
    assert judge_urls(pages.limit(0)).count() == 0
    assert {r.verdict for r in judge_urls(pages, rules=(), terms={}).collect()} == {"allow"}


def test_terms_against_a_plain_search(spark):
    """Made-up URLs of terms, parts of terms and other words, with repeats, odd signs and one very long URL."""
    rng = random.Random(3)
    weights = {**default_terms(), "a.b": 1, "b": 2, "a": 1, "é": 3, "free-win": 6}
    words = [*rng.sample(sorted(weights), 60), "a.b", "free-win", "news", "É", "sussex", "b1", ""]
    urls = ["x://" + "".join(rng.choice(words) + rng.choice(["/", "-", ".", "_", "", "?", "%20"]) for _ in range(rng.randint(0, 8))) for _ in range(500)]
    urls += [urls[0], urls[0], "x://" + "casino/" * 50_000, "x://" + "y" * 300_000 + "/xxx"]
    pages = spark.createDataFrame([(i, u, "x") for i, u in enumerate(urls)], "page_id long, url string, weight string")
    rows = judge_urls(pages, rules=(), terms=weights).collect()
    assert len(rows) == len(urls)
    for r in rows:
        found = sorted(t for t in weights if re.search(rf"(?<![^\W_]){re.escape(t)}(?![^\W_])", urls[r.page_id].lower()))
        weight = sum(weights[t] for t in found)
        assert (r.terms, r.weight, r.verdict) == (found, weight, "block" if weight >= 5 else "allow")


def test_vocabulary_from_a_table(spark):
    rows = [("Bad", 2), ("bad", 6), ("dull", 3), ("", 6), (None, 6), ("unweighted", None)]
    table = spark.createDataFrame(rows, "term string, weight int")
    assert load_terms(table) == {"bad": 6, "dull": 3}
    assert load_terms(table.limit(0)) == {}
    with pytest.raises(ValueError, match="more than 1 terms"):
        load_terms(table, at_most=1)


# Made up for the test: three languages that differ in their syllables.
SYLLABLES = {"aa": ["ka", "lo", "mi"], "bb": ["ko", "la", "me"], "cc": ["ßu", "ré", "lo"]}


def sentences(n, seed):
    rng = random.Random(seed)
    words = lambda lang: " ".join("".join(rng.choices(SYLLABLES[lang], k=3)) for _ in range(rng.randint(3, 30)))
    return [(lang, words(lang)) for lang in SYLLABLES for _ in range(n)]


def test_languages_of_held_out_texts(spark):
    train = spark.createDataFrame([*sentences(80, 1), (None, "ka"), ("aa", None)], "lang string, text string")
    model = fit_languages(train)
    asked = [*sentences(40, 2), ("und", None), ("und", ""), ("und", "12 + 3 = !?")]
    rows = identify_languages(spark.createDataFrame(asked, "score string, text string"), model).collect()
    expected = dict((t, lang) for lang, t in asked)
    assert len(rows) == len(asked)
    assert sum(expected[r.text] == r.lang_pred for r in rows) / len(rows) > 0.95
    assert all(0 <= r.score <= 1 for r in rows) and all(r.score == 0 for r in rows if r.lang_pred == "und")


def test_languages_with_few_repeated_texts(spark):
    rows = [("aa", text) for _, text in sentences(3, 5)[:3] for _ in range(500)] + [r for r in sentences(100, 6) if r[0] != "aa"]
    train = spark.createDataFrame(rows, "lang string, text string")
    model = fit_languages(train, rows_per_language=50)
    assert {(r.lang, r.lang_pred) for r in identify_languages(train, model).where("lang = 'aa'").collect()} == {("aa", "aa")}


def test_no_labelled_rows(spark):
    model = fit_languages(spark.createDataFrame([(None, "text")], "lang string, text string"))
    assert model.predict("text") == ("und", 0.0)


def test_long_texts_are_counted_whole(monkeypatch):
    text = "The quick brown fox ÄÖÜ " * 50
    whole = gram_counts(text)
    monkeypatch.setattr("paddock.llm.language.CHUNK", 7)
    assert np.array_equal(gram_counts(text), whole)
    assert isinstance(LanguageModel((), whole, whole, whole, 1.0).predict("a"), tuple)
