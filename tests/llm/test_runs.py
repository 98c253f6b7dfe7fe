"""Periodic runs against a search that tries every period."""

import random

import numpy as np
import pytest

from paddock.llm import runs
from paddock.llm.runs import collapse_runs, distances, find_runs


def every_run(words):
    """All (start, length, smallest period), found by trying every period."""
    n, found = len(words), {}
    for period in range(1, n // 4 + 1):
        i = 0
        while i + period < n:
            start = i
            while i + period < n and words[i] == words[i + period]:
                i += 1
            if i + period - start >= max(6, 4 * period):
                found.setdefault((start, i + period), period)
            i += 1
    return sorted((a, b - a, period) for (a, b), period in found.items())


def made_up_words(rng):
    words = []
    for _ in range(rng.randint(0, 6)):
        unit = [rng.randint(0, rng.choice([1, 2, 5, 50])) for _ in range(rng.randint(1, rng.choice([3, 8, 30])))]
        words += unit * rng.randint(1, 7) + unit[: rng.randint(0, len(unit))]
    return words


def test_runs_equal_a_search_of_every_period():
    rng = random.Random(1)
    for _ in range(200):
        texts = [made_up_words(rng) for _ in range(rng.randint(0, 6))]
        lengths = [len(t) for t in texts]
        got = find_runs(np.array([w for t in texts for w in t], dtype=np.int64), np.repeat(np.arange(len(texts)), lengths))
        offsets = np.cumsum([0, *lengths])
        assert got.tolist() == [[a + o, n, p] for t, o in zip(texts, offsets.tolist()) for a, n, p in every_run(t)]


def test_long_runs_take_few_steps():
    nested = ([0] * 4000 + [1]) * 60
    found = find_runs(np.array(nested), np.zeros(len(nested), dtype=np.int64))
    assert found.tolist() == [[0, 4000, 1], [0, len(nested), 4001], *[[4001 * i, 4000, 1] for i in range(1, 60)]]
    assert find_runs(np.zeros(300_000, dtype=np.int64), np.zeros(300_000, dtype=np.int64)).tolist() == [[0, 300_000, 1]]


@pytest.mark.parametrize("size", [1, 2, 8, 64])
def test_distances_are_exact(size):
    rng = np.random.default_rng(size)
    blocks, windows = rng.integers(0, 5000, (7, size)), rng.integers(0, 5000, (7, 2 * size - 1))
    plain = [[((b - w[i : i + size]) ** 2).sum() % runs.PRIME for i in range(size)] for b, w in zip(blocks, windows)]
    assert distances(blocks.astype(np.uint64), windows.astype(np.uint64)).tolist() == np.array(plain).tolist()


@pytest.mark.parametrize("group", [1 << 20, 50])
def test_collapsed_texts(spark, monkeypatch, group):
    monkeypatch.setattr(runs, "GROUP", group)
    rng = random.Random(3)
    texts = [" ".join("aébcdefgh"[w % 9] for w in made_up_words(rng)) for _ in range(60)]
    texts += [None, "", " \n\t ", "No run here", "ha " * 20000, texts[0], "\x1cx \x1cx \x1cx \x1cx \x1cx \x1cx"]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, runs string")
    got = {r.doc_id: r for r in collapse_runs(docs).collect()}
    assert len(got) == len(texts)
    for i, text in enumerate(texts):
        words = [w.decode() for w in (text or "").encode().split()]
        found = every_run(words) if len(words) < 5000 else [(0, len(words), 1)]
        dropped = {w for start, length, period in found for w in range(start + period, start + length)}
        assert got[i].n_words == len(words) and [tuple(r) for r in got[i].runs] == found
        assert got[i].collapsed == " ".join(w for n, w in enumerate(words) if n not in dropped)
    assert collapse_runs(docs.limit(0)).count() == 0
