"""Repeated bytes and copied passages against a search that looks at every window."""

import random
from collections import Counter

import pytest

from paddock.llm import factors, repeats, suffixes
from paddock.llm.factors import remove_copied_passages
from paddock.llm.suffixes import remove_repeats


def spans(covered):
    out, start = [], None
    for i, c in enumerate([*covered, False]):
        if c and start is None:
            start = i
        elif not c and start is not None:
            out.append((start, i))
            start = None
    return out


def cover(n, starts, window):
    covered = [False] * n
    for s in starts:
        covered[s : s + window] = [True] * window
    return covered


def made_up_texts(unit, glue, seed):
    """Random texts that share passages, with periodic, repeated, NULL and empty ones."""
    rng = random.Random(seed)
    new = lambda n: glue.join(rng.choice(unit) for _ in range(n))
    shared = [new(rng.randint(10, 60)) for _ in range(6)]
    texts = [glue.join(rng.choice([new(rng.randint(1, 40)), rng.choice(shared)]) for _ in range(rng.randint(1, 6))) for _ in range(60)]
    return [*texts, texts[0], texts[0], None, "", unit[0], glue.join([unit[0]] * 100), glue.join([unit[0], unit[1]] * 60), new(900)]


@pytest.fixture(params=[1 << 20, 64])
def block(request, monkeypatch):
    """Long texts are read in blocks; small ones must give the same result."""
    monkeypatch.setattr(repeats, "BLOCK", request.param)


@pytest.mark.parametrize("window", [20, 3])
def test_repeated_bytes(spark, block, window):
    texts = made_up_texts("abcdeé", "", window)
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, kept string")
    data = [(t or "").encode() for t in texts]
    seen = Counter(d[i : i + window] for d in data for i in range(len(d) - window + 1))
    got = {r.doc_id: r for r in remove_repeats(docs, window).collect()}
    whole = {r.doc_id: r for r in remove_repeats(docs, window, characters=True, carry=["kept"][:0]).collect()}
    for i, d in enumerate(data):
        covered = cover(len(d), [s for s in range(len(d) - window + 1) if seen[d[s : s + window]] > 1], window)
        assert [tuple(s) for s in got[i].spans] == spans(covered)
        assert bytes(got[i].kept) == bytes(b for b, c in zip(d, covered) if not c) and got[i].n_bytes == len(d)
        assert len(bytes(whole[i].kept).decode()) >= len(bytes(got[i].kept).decode("utf-8", "ignore"))


@pytest.mark.parametrize("window", [13, 4])
def test_copied_passages(spark, block, window):
    texts = made_up_texts(["a", "b", "the", "é", "X"], " ", window)
    docs = spark.createDataFrame([(i * 7 % 101, t) for i, t in enumerate(texts)], "doc_id long, text string")
    words = {i * 7 % 101: (t or "").split() for i, t in enumerate(texts)}
    first = {}
    for i in sorted(words):
        for s in range(len(words[i]) - window + 1):
            first.setdefault(tuple(words[i][s : s + window]), i)
    for r in remove_copied_passages(docs, window).collect():
        w = words[r.doc_id]
        covered = cover(len(w), [s for s in range(len(w) - window + 1) if first[tuple(w[s : s + window])] < r.doc_id], window)
        assert [tuple(s) for s in r.spans] == spans(covered)
        assert r.kept == " ".join(x for x, c in zip(w, covered) if not c) and r.n_words == len(w)


@pytest.mark.parametrize(
    "module, search, remove, unit, glue",
    [(suffixes, "RepeatedBytes", remove_repeats, "abcdeé", ""), (factors, "EarlierWords", remove_copied_passages, ["a", "b", "the", "é", "X"], " ")],
)
def test_no_task_compares_all_passages_of_a_common_anchor(spark, tmp_path, monkeypatch, module, search, remove, unit, glue):
    rng, window = random.Random(5), 13
    new = lambda n: glue.join(rng.choice(unit) for _ in range(n))
    line, sides = new(8), [new(7) for _ in range(6)]  # a made-up line that stands in changing surroundings
    texts = [glue.join([new(20), rng.choice(sides), line, rng.choice([new(7), *sides]), new(20)]) for _ in range(80)]
    docs = spark.createDataFrame([*enumerate(texts), (None, texts[3])], "doc_id long, text string")
    expected = sorted(map(str, remove(docs, window).collect()))
    log = str(tmp_path / "passages")

    class Logged(getattr(module, search)):
        def compare(self, rows):
            with open(log, "a") as f:
                f.write(f"{max(Counter(rows['anchor'].to_pylist()).values())}\n")
            return super().compare(rows)

    monkeypatch.setattr(module, search, Logged)
    assert sorted(map(str, remove(docs, window).collect())) == expected
    assert max(map(int, open(log))) > 5
    monkeypatch.setattr(repeats, "CROWD", 5)
    log = str(tmp_path / "fewer")
    assert sorted(map(str, remove(docs, window).collect())) == expected
    assert max(map(int, open(log))) <= 5


def test_repeated_ids_and_missing_ids(spark):
    text, other = "0123456789 made up", "abcdefghij made up"
    rows = [(1, text), (1, text), (1, other), (None, other), (None, "unique text without copies")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = Counter((r.doc_id, bytes(r.kept)) for r in remove_repeats(docs, 10).collect())
    assert kept == {(1, b""): 3, (None, b""): 1, (None, b"unique text without copies"): 1}
    left = Counter((r.doc_id, r.kept) for r in remove_copied_passages(docs, 3).collect())
    assert left == {(1, text): 2, (1, other): 1, (None, ""): 1, (None, rows[4][1]): 1}
    assert remove_repeats(docs.limit(0)).count() == remove_copied_passages(docs.limit(0)).count() == 0
