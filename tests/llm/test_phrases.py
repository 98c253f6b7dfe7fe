"""Collocations against plain counting of every phrase."""

import random
import re
from collections import Counter

import pytest

from paddock.llm import phrases
from paddock.llm.phrases import PhraseTrie, mine_phrases

FOLD = bytes.maketrans(bytes(range(65, 91)), bytes(range(97, 123)))


def counted(rows, longest):
    """How often every phrase occurs, per language, and the words of each language."""
    counts, totals = {}, Counter()
    for text, lang in rows:
        lang = lang or "und"
        own = counts.setdefault(lang, Counter())
        for piece in re.split(rb"[.,;:!?\x0a-\x0d]", (text or "").encode().translate(FOLD)):
            words = re.findall(rb"[^\x20\x09]+", piece)
            totals[lang] += len(words)
            own.update(tuple(words[i : i + k]) for k in range(1, longest + 1) for i in range(len(words) - k + 1))
    return counts, totals


def expected(rows, longest, least, top):
    counts, totals = counted(rows, longest)
    out = []
    for lang, own in counts.items():
        candidates = {p: a for p, a in own.items() if len(p) > 1 and a >= least}
        inside = {
            p[i:j] for p, a in candidates.items() for i in range(len(p)) for j in range(i + 2, len(p) + 1) if j - i < len(p) and a >= own[p[i:j]]
        }
        scored = []
        for p, a in candidates.items():
            if p not in inside:
                cuts = [(1000 * a * totals[lang] // (own[p[:k]] * own[p[k:]]), k) for k in range(1, len(p))]
                score, k = min(cuts)
                scored.append((-score, -a, b" ".join(p).decode(), own[p[:k]], own[p[k:]]))
        scored.sort(key=lambda s: (s[0], s[1], s[2].encode()))
        out += [(lang, i, p, -a, l, r, totals[lang], -score) for i, (score, a, p, l, r) in enumerate(scored[:top], 1)]
    return sorted(out)


@pytest.mark.parametrize("small", [False, True])
def test_phrases_equal_plain_counts(spark, monkeypatch, small):
    if small:  # containers burst, and a full trie lets go of subtrees
        monkeypatch.setattr(phrases, "BURST", 3)
        monkeypatch.setattr(phrases, "FULL", 20)
        monkeypatch.setattr(phrases, "GROUP", 300)
    rng = random.Random(4)
    word = lambda: rng.choice(["The", "the", "new", "york", "É", "times", "a", "b\x1c", "über", *map(str, range(9))])
    glue = lambda: rng.choice([" ", " ", " ", "  ", "\t", ". ", ",", "\n", "\x0b", "!"])
    texts = ["".join(rng.choice([word(), "new york times", "in the end of it"]) + glue() for _ in range(rng.randint(0, 30))) for _ in range(300)]
    rows = [(t, rng.choice(["en", "en", "fr", None, "und"])) for t in [*texts, None, "", ".", "a " * 5000, *[texts[0]] * 50]]
    docs = spark.createDataFrame([(*r, 1) for r in rows], "text string, lang string, n int").repartition(3)
    for top in (2000, 5):
        assert sorted(map(tuple, mine_phrases(docs, least=12, top=top).collect())) == expected(rows, 5, 12, top)


def test_no_phrases(spark):
    docs = spark.createDataFrame([(None, "en"), ("once only", "en")], "text string, lang string")
    assert mine_phrases(docs).count() == mine_phrases(docs.limit(0)).count() == 0


def test_trie_keeps_counts_through_bursts_and_spills(monkeypatch):
    monkeypatch.setattr(phrases, "BURST", 4)
    rng, trie, plain, spilled = random.Random(2), PhraseTrie(), Counter(), Counter()
    for _ in range(300):
        keys = [b"".join(rng.choice([b"aaaa", b"bbbb", b"cccc"]) for _ in range(4)) for _ in range(10)]
        plain.update(keys)
        trie.add(keys, [1] * len(keys))
        if trie.size > 40:
            for gone, counts in trie.spill(10):
                spilled.update(dict(zip(gone, counts)))
            assert trie.size <= 40
    for gone, counts in trie.spill(0):
        spilled.update(dict(zip(gone, counts)))
    assert spilled == plain and trie.size == 0
