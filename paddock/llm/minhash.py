"""Near-duplicate documents: min-max hashing finds candidates, full shingle sets confirm them.

Under each permutation of the shingles both the smallest and the largest value
are kept, so a signature takes half as many permutations.  Bands of signature
values link each document to the first one in its bucket; the documents that
hang together this way are then compared on their whole sets, in groups of
bounded size.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from paddock.llm import rolling
from paddock.operators.components import connected_components
from paddock.operators.sinks import ensure_checkpoint_dir
from paddock.sources.tables import read_table

# 50 bands of 7 values: of pairs with a similarity of 0.8, one in 100,000 shares no band.
BANDS, ROWS = 50, 7
PERMUTATIONS = BANDS * ROWS // 2
_random = np.random.default_rng(97)
FACTORS = _random.integers(0, 2**63, PERMUTATIONS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
SHIFTS = _random.integers(0, 2**63, PERMUTATIONS, dtype=np.uint64)
MIXERS = _random.integers(0, 2**63, (BANDS, ROWS), dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def shingles(text: str | None, size: int) -> np.ndarray:
    """The distinct shingles of a text, A-Z in lower case, as sorted 64-bit hashes.

    A text with fewer words than a shingle has one, its whole sequence.
    """
    words = rolling.word_hashes(rolling.LOWER[np.frombuffer((text or "").encode(), dtype=np.uint8)])
    if not len(words):
        return words
    return np.unique(rolling.grams(rolling.prefixes(words), min(size, len(words))))


def band_keys(items: np.ndarray) -> np.ndarray:
    """One bucket key per band of a set's min-max signature."""
    low = np.full(PERMUTATIONS, np.iinfo(np.uint64).max, dtype=np.uint64)
    high = np.zeros(PERMUTATIONS, dtype=np.uint64)
    for at in range(0, len(items), 256):
        values = items[at : at + 256, None] * FACTORS + SHIFTS
        np.minimum(low, values.min(axis=0), out=low)
        np.maximum(high, values.max(axis=0), out=high)
    signature = rolling.mix(np.concatenate([low, high])).reshape(BANDS, ROWS)
    return rolling.mix((signature * MIXERS).sum(axis=1, dtype=np.uint64))


def join_similar(
    sets: list[np.ndarray], least: int, pivots: np.ndarray | None = None, links: np.ndarray | None = None
) -> np.ndarray:
    """For each set the first set of its group, where sets with ``100 * common >= least * all`` are linked.

    One set at a time is compared with all others.  Sets of the largest group
    need no turn, as the sets outside it have theirs, so a group of copies is
    done after one.  With ``pivots``, these sets have a turn each and no others.
    ``links`` receives the number of sets linked to each set that had a turn.
    """
    n = len(sets)
    sizes = np.array([len(s) for s in sets])
    names, items = np.unique(np.concatenate(sets), return_inverse=True)
    starts = np.concatenate([[0], np.cumsum(sizes)[:-1]])
    head, waiting = np.arange(n), np.ones(n, dtype=bool) if pivots is None else pivots.copy()
    marked = np.zeros(len(names), dtype=np.int32)
    while True:
        largest = np.bincount(head)
        open_ = waiting if pivots is not None and largest[0] < n else waiting & (head != largest.argmax())
        if not open_.any():
            return head
        p = int(open_.argmax())
        waiting[p] = False
        own = items[starts[p] : starts[p] + sizes[p]]
        marked[own] = 1
        common = np.add.reduceat(marked[items], starts)
        marked[own] = 0
        linked = head[100 * common >= least * (sizes + sizes[p] - common)]
        if links is not None:
            links[p] = len(linked)
        head[np.isin(head, linked)] = linked.min()


def compare(rows: pa.Table, words: int, least: int) -> pa.Table:
    """For each document the first one that it is joined to within its component, part and turn."""
    rows = rows.sort_by([("component", "ascending"), ("part", "ascending"), ("turn", "ascending"), ("id", "ascending")])
    keys = np.stack([np.asarray(rows[c]) for c in ("component", "part", "turn")])
    cuts = [0, *(np.flatnonzero((keys[:, 1:] != keys[:, :-1]).any(axis=0)) + 1).tolist(), rows.num_rows]
    ids, pivots = np.asarray(rows["id"]), np.asarray(rows["pivot"])
    found = [np.empty((3, 0), dtype=np.int64)]
    for a, b in zip(cuts, cuts[1:]):
        sets = [shingles(t, words) for t in rows["text"][a:b].to_pylist()]
        full = np.flatnonzero([len(s) > 0 for s in sets])
        if len(full) > 1:
            asks, links = pivots[a:b][full], np.zeros(len(full), dtype=np.int64)
            head = join_similar([sets[i] for i in full], least, None if asks.all() else asks, links)
            found.append(np.stack([ids[a:b][full], ids[a:b][full[head]], links]))
    return pa.table(dict(zip(("id", "head", "links"), np.concatenate(found, axis=1))))


def link_documents(
    docs: DataFrame, words: int = 5, least: int = 80, id: str = "doc_id", text: str = "text", task_shingles: int = 2_000_000
) -> DataFrame:
    """One row per input row: id, ``n_shingles``, ``component_id`` and ``kept``.

    Documents are linked if their sets of ``words``-word shingles have a
    Jaccard similarity of at least ``least`` percent.  ``component_id`` is the
    smallest id reachable over links; ``kept`` marks the document that has it.

    Documents with equal sets are joined first and go on as one.  A candidate
    group with more than ``task_shingles`` shingles is split: each part is
    compared in itself, then all parts with the document that had the most
    links, and then only the documents outside the largest set joined so far
    meet the other parts.  A task holds one part and at most as many shingles of
    the documents that it meets.  If few documents of a group are linked, the
    time still grows with the square of the group.

    A text that is NULL or has no word has no shingles and is linked with
    nothing.  Rows that share an id count as one document with the links of all
    of them.  A row without an id is kept, with no component.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    texts = docs.select(F.col(id).cast("long").alias("id"), F.col(text).alias("text"))

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [shingles(t, words) for t in batch.column(1).to_pylist()]
            sums = [(rolling.mix(s).sum(dtype=np.uint64), rolling.mix(s ^ np.uint64(0x5851F42D4C957F2D)).sum(dtype=np.uint64)) for s in sets]
            digests = np.array(sums, dtype=np.uint64).reshape(-1, 2).view(np.int64)
            keys = [band_keys(s).view(np.int64) if len(s) else None for s in sets]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([len(s) for s in sets], pa.int64()), pa.array(digests[:, 0].copy()), pa.array(digests[:, 1].copy()), pa.array(keys, pa.list_(pa.int64()))],
                ["id", "n", "d1", "d2", "bands"],
            )

    sketches = texts.mapInArrow(sketch, "id long, n long, d1 long, d2 long, bands array<long>").checkpoint()
    live = sketches.where("n > 0 and id is not null")
    same = live.groupBy("n", "d1", "d2").agg(F.min("id").alias("head"))
    equal = live.select("id", "n", "d1", "d2").join(same, ["n", "d1", "d2"]).where("id <> head").select("id", "head")
    firsts = live.join(same.withColumnRenamed("head", "id"), ["id", "n", "d1", "d2"], "left_semi")

    in_bands = firsts.select("id", F.explode("bands").alias("band"))
    buckets = in_bands.withColumn("head", F.min("id").over(W.partitionBy("band"))).where("id <> head")
    near = connected_components(buckets, "id", "head").withColumnRenamed("node", "id")
    weighed = near.join(live.groupBy("id").agg(F.sum("n").alias("n")), "id")
    parts = weighed.groupBy("component").agg(F.ceil(F.sum("n") / task_shingles).cast("int").alias("parts"))
    members = weighed.join(parts, "component").withColumn("part", F.pmod(F.xxhash64("id"), F.col("parts")).cast("int")).checkpoint()
    total = members.agg(F.sum("n")).first()[0]
    if total is None:
        return _grouped(sketches, equal, id)
    tasks = math.ceil(2 * total / task_shingles) + 1

    def run(rows: pa.Table) -> pa.Table:
        return compare(rows, words, least)

    def compared(members: DataFrame) -> DataFrame:
        """What the pivots find among all other documents of the same component, part and turn."""
        # Small groups share tasks; each part of a split one has a task to itself in every turn.
        own = F.xxhash64("component", "part", "turn")
        task = F.when(F.col("parts") > 1, own).otherwise(F.pmod(own, F.lit(tasks))).alias("task")
        met = texts.join(members.select("id", "component", "parts", "part", "turn", "pivot"), "id").select("*", task)
        return met.groupBy("task").applyInArrow(run, "id long, head long, links long").checkpoint()

    found = compared(members.withColumns({"turn": F.lit(0), "pivot": F.lit(True)}))
    links = found.where("id <> head")

    split = members.where("parts > 1")
    if not split.isEmpty():
        everywhere = F.sequence(F.lit(0), F.col("parts") - 1)
        most = F.struct(F.coalesce("links", F.lit(0)), "id")
        hubs = split.join(found, "id", "left").groupBy("component").agg(F.max_by("id", most).alias("hub"))
        once = split.join(hubs, "component").withColumns({"turn": F.lit(0), "pivot": F.col("id") == F.col("hub")})
        once = once.withColumn("part", F.explode(F.when(F.col("pivot"), everywhere).otherwise(F.array("part"))))
        links = links.unionByName(compared(once).where("id <> head"))

        joined = connected_components(links, "id", "head").withColumnRenamed("component", "joined").withColumnRenamed("node", "id")
        state = split.join(joined, "id", "left").withColumn("joined", F.coalesce("joined", "id")).checkpoint()
        sizes = state.groupBy("component", "joined").agg(F.sum("n").alias("size"))
        largest = sizes.groupBy("component").agg(F.max_by("joined", F.struct("size", "joined")).alias("largest"))
        strays = state.join(largest, "component").where("joined <> largest")
        turns = strays.groupBy("component").agg(F.ceil(F.sum("n") / task_shingles).cast("int").alias("turns"))
        ahead = strays.join(turns, "component").withColumns(
            {"turn": F.pmod(F.xxhash64("id", F.lit(1)), F.col("turns")).cast("int"), "part": F.explode(everywhere), "pivot": F.lit(True)}
        )
        rest = state.join(turns, "component").withColumns({"turn": F.explode(F.sequence(F.lit(0), F.col("turns") - 1)), "pivot": F.lit(False)})
        columns = ["id", "component", "parts", "part", "turn", "pivot"]
        links = links.unionByName(compared(ahead.select(columns).unionByName(rest.select(columns))).where("id <> head"))
    links = links.select("id", "head")
    return _grouped(sketches, equal.unionByName(links), id)


def _grouped(sketches: DataFrame, links: DataFrame, id: str) -> DataFrame:
    groups = connected_components(links, "id", "head").withColumnRenamed("node", "id")
    component = F.coalesce("component", "id")
    return sketches.select("id", "n").join(groups, "id", "left").select(
        F.col("id").alias(id),
        F.col("n").alias("n_shingles"),
        component.alias("component_id"),
        F.coalesce(F.col("id") == component, F.lit(True)).alias("kept"),
    )


def linked_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Groups of documents whose sets of four-word shingles are at least 80 % alike."""
    return link_documents(read_table(spark, sf_dir, "documents"), words=4)
