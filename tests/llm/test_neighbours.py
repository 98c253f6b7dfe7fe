"""Nearest vectors, linked vectors and linked documents against comparing everything with everything."""

import random

import numpy as np
import pytest

from paddock.llm import minhash
from paddock.llm.forest import search
from paddock.llm.minhash import join_similar, link_documents
from paddock.llm.vectors import link_vectors, meetings

NAN, INF = float("nan"), float("inf")
ODD_VECTORS = [None, [], [0.0] * 8, [1.0, None] * 4, [NAN] * 8, [INF] * 8]


def smallest_reached(ids, links):
    head = {i: i for i in ids}

    def find(x):
        while head[x] != x:
            x = head[x]
        return x

    for a, b in links:
        x, y = sorted((find(a), find(b)))
        head[y] = x
    return {i: find(i) for i in ids}


def test_nearest_vectors(spark):
    rng = np.random.default_rng(1)
    x = rng.standard_normal((600, 8)) * rng.uniform(0.5, 2, (600, 1))
    x[50:60] = x[50]  # ties
    rows = [(i, v.tolist(), 1.0) for i, v in enumerate(x)] + [(1000 + i, v, 1.0) for i, v in enumerate(ODD_VECTORS)] + [(None, x[0].tolist(), 1.0)]
    index = spark.createDataFrame(rows, "vec_id long, embedding array<double>, score double")
    asked = index.where("vec_id % 10 = 0")
    got = search(index, asked, 5, block_rows=250).collect()
    found = {q: [(r.vec_id, r.score) for r in sorted((r for r in got if r.query_id == q), key=lambda r: r["rank"])] for q in range(0, 600, 10)}
    assert len(got) == 5 * 60
    hits = 0
    for q, answers in found.items():
        products = (x * x[q]).sum(axis=1)
        best = [i for i in np.lexsort((np.arange(600), -products)) if i != q][:5]
        hits += len({*best} & {i for i, _ in answers})
        assert answers == sorted(answers, key=lambda a: (-a[1], a[0])) and all(s == products[i] for i, s in answers)
    assert hits / len(got) >= 0.9
    assert search(index.limit(0), asked).count() == search(index, asked.limit(0)).count() == 0
    assert search(index.where("vec_id < 3"), asked.where("vec_id = 0")).count() == 2


def test_answers_are_complete(spark):
    rng = np.random.default_rng(4)
    unit = lambda rows: rows / np.linalg.norm(rows, axis=1, keepdims=True)
    few, many = unit(rng.standard_normal((40, 8))), unit(rng.standard_normal((500, 8)))
    many[100:112] = many[100]  # as many equal vectors as a short search would be content with
    for x in (few, many):
        rows = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)], "vec_id long, embedding array<double>")
        answers = search(rows, rows, 20).groupBy("query_id").count().collect()
        assert len(answers) == len(x) and {r["count"] for r in answers} == {20}


@pytest.mark.parametrize("cell_rows", [2048, 40])
def test_linked_vectors(spark, cell_rows):
    rng = np.random.default_rng(2)
    centres = rng.standard_normal((25, 8))
    x = centres[rng.integers(0, 25, 300)] + 0.15 * rng.standard_normal((300, 8))
    x[:80] = centres[0] + 0.05 * rng.standard_normal((80, 8))  # one large group
    x[80:90] = x[80] * 3
    labels = [None if i % 50 == 7 else i % 3 == 0 for i in range(300)]
    rows = [(i, v.tolist(), None if k is None else int(k), 9) for i, (v, k) in enumerate(zip(x, labels))]
    rows += [(1000 + i, v, 1, 9) for i, v in enumerate(ODD_VECTORS)] + [(None, x[0].tolist(), 1, 9)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int, n_links int")
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    links = [(i, j) for i in range(300) for j in range(300) if i != j and labels[i] is not None and labels[i] == labels[j] and unit[i] @ unit[j] >= 0.93]
    expected = smallest_reached(range(300), links)
    got = {r.vec_id: r for r in link_vectors(table, cell_rows=cell_rows).collect()}
    assert len(got) == len(rows)
    for i in range(300):
        assert (got[i].n_links, got[i].component_id, got[i].kept) == (sum(a == i for a, _ in links), expected[i], expected[i] == i)
    assert all(got[1000 + i].n_links == 0 and got[1000 + i].kept for i in range(len(ODD_VECTORS)))
    assert got[None].component_id is None and got[None].kept
    assert link_vectors(table.limit(0)).count() == 0


def word_sets(text, size):
    words = (text or "").lower().split()
    return {tuple(words[i : i + size]) for i in range(len(words) - size + 1)} if len(words) >= size else {tuple(words)} - {()}


def alike(a, b):
    return bool(a and b) and 100 * len(a & b) >= 80 * len(a | b)


@pytest.mark.parametrize("task_shingles", [2_000_000, 300])
def test_linked_documents(spark, task_shingles):
    """With few shingles to a task, groups are split into parts whose strays meet each other later."""
    rng = random.Random(5)
    new = lambda n: [f"w{rng.randrange(3000)}" for _ in range(n)]
    texts = []
    for _ in range(12):
        base = new(rng.randint(3, 120))
        for _ in range(rng.randint(1, 12)):
            copy = base.copy()
            for _ in range(rng.randint(0, max(1, len(base) // 40))):
                copy[rng.randrange(len(copy))] = new(1)[0]
            texts.append(" ".join(copy))
            base = copy if rng.random() < 0.3 else base  # chains of small changes
    texts += [texts[0].upper(), texts[0].replace(" ", "\t\n"), None, "", " ", "one", "ONE", "one two"]
    rng.shuffle(texts)
    rows = [(i, t, 0) for i, t in enumerate(texts)] + [(None, texts[0], 0), (0, texts[0], 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n long")
    sets = [word_sets(t, 4) for t in texts]
    expected = smallest_reached(range(len(texts)), [(i, j) for i in range(len(texts)) for j in range(i) if alike(sets[i], sets[j])])
    got = link_documents(docs, words=4, task_shingles=task_shingles).collect()
    assert len(got) == len(rows)
    for r in got:
        if r.doc_id is None:
            assert r.component_id is None and r.kept
        else:
            assert (r.n_shingles, r.component_id, r.kept) == (len(sets[r.doc_id]), expected[r.doc_id], expected[r.doc_id] == r.doc_id)


@pytest.mark.parametrize("changed", [2, 9])
def test_tasks_of_a_split_group_hold_one_part(spark, tmp_path, monkeypatch, changed):
    """Made-up pages of one template: with 2 changed words they are near copies, with 9 only loosely alike."""
    template = [f"w{i}" for i in range(200)]

    def page(i, n):
        return " ".join(f"x{i}" if k % (200 // n) == i % (200 // n) else w for k, w in enumerate(template))

    texts = [page(0, 10), *(page(i, changed) for i in range(1, 60))]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    compare, log = minhash.compare, str(tmp_path / "tasks")

    def logged(rows, *args):
        parts = set(zip(*(rows[c].to_pylist() for c in ("component", "part", "turn"))))
        with open(log, "a") as f:
            f.write(f"{len(parts)} {rows.num_rows}\n")
        return compare(rows, *args)

    monkeypatch.setattr(minhash, "compare", logged)
    got = {r.doc_id: r.component_id for r in link_documents(docs, words=4, task_shingles=1500).collect()}
    sets = [word_sets(t, 4) for t in texts]
    assert got == smallest_reached(range(60), [(i, j) for i in range(60) for j in range(i) if alike(sets[i], sets[j])])
    parts, rows = zip(*(map(int, line.split()) for line in open(log)))
    assert max(parts) == 1 and len(parts) > 8
    if changed == 2:  # the first page is linked to none, the others are done after one meeting each
        assert sum(rows) < 4 * len(texts)


def test_documents_without_any_link(spark):
    docs = spark.createDataFrame([(1, "a b c d e f"), (2, "g h i j k l"), (3, None)], "doc_id long, text string")
    assert {(r.doc_id, r.component_id, r.kept) for r in link_documents(docs).collect()} == {(1, 1, True), (2, 2, True), (3, 3, True)}
    assert link_documents(docs.limit(0)).count() == 0


def test_pivots_only_look_for_their_own_links():
    sets = [np.arange(n, n + 100, dtype=np.uint64) for n in (0, 1, 500, 501, 2)]
    assert join_similar(sets, 80).tolist() == [0, 0, 2, 2, 0]
    assert join_similar(sets, 80, np.array([False, False, False, True, False])).tolist() == [0, 1, 2, 2, 4]


def test_vectors_that_visit_every_cell_meet_once(spark):
    """However many cells there are, each vector at home is compared with each guest once."""
    n, cells = 60, 5
    rows = [("a", cell, i, [float(i), 1.0], i % cells == cell) for i in range(n) for cell in range(cells)]
    placed = spark.createDataFrame(rows, "label string, cell long, id long, vector array<double>, own boolean")
    groups = {}
    for r in meetings(placed, ["label", "cell"], 7).collect():
        hosts, guests = groups.setdefault((r.cell, r.home, r.met), ([], []))
        (guests if r.itself is None else hosts).append(r)
    pairs = [(h.id, g.id) for hosts, guests in groups.values() for h in hosts for g in guests]
    assert sorted(pairs) == [(a, b) for a in range(n) for b in range(n)]
    assert sum(h.itself for hosts, _ in groups.values() for h in hosts) == n
