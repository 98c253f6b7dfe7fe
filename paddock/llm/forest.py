"""Approximate nearest neighbours by inner product: a forest of hash-prefix trees.

The index is dealt into blocks.  In a block every tree gives each vector a long
string of hash bits and keeps the strings as one sorted array, in which the
vectors that share a prefix with a query lie side by side.  A search descends
to the longest match in every tree, then goes up in all trees at the same time,
one bit a step, until enough candidates share its prefix.  These are compared
exactly, and the best of all blocks are the answer.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from paddock.sources.tables import read_table

BITS = 32


def usable(vector: str) -> Column:
    """Whether a vector is there, finite in all components and not zero."""
    v = F.col(vector)
    finite = F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(v.isNotNull() & finite & F.exists(v, lambda x: x != 0), F.lit(False))


def matrix(column: pa.ChunkedArray) -> np.ndarray:
    """Vectors of one length as rows of doubles."""
    lists = column.combine_chunks()
    return np.asarray(lists.flatten(), dtype=np.float64).reshape(len(lists), -1)


class Forest:
    """Sorted arrays of hash strings over the rows of ``vectors``.

    Vectors get one more component that makes them equally long, so that the
    largest inner product is the smallest angle.
    """

    def __init__(self, vectors: np.ndarray, trees: int, seed: int = 11):
        self.vectors = vectors
        norms = np.sqrt((vectors * vectors).sum(axis=1))
        top = norms.max(initial=1e-300)
        tail = np.sqrt(np.maximum(0.0, 1 - (norms / top) ** 2))
        self.planes = np.random.default_rng(seed).standard_normal((vectors.shape[1] + 1, trees * BITS))
        strings = self.strings(np.hstack([vectors / top, tail[:, None]]))
        self.orders = np.argsort(strings, axis=1, kind="stable")
        self.sorted = np.take_along_axis(strings, self.orders, axis=1)

    def strings(self, rows: np.ndarray) -> np.ndarray:
        """The hash string of each row in each tree (trees x rows)."""
        bits = (rows @ self.planes > 0).reshape(len(rows), -1, BITS)
        return (bits @ (np.uint64(1) << np.arange(BITS - 1, -1, -1, dtype=np.uint64))).T

    def ranges(self, strings: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray]:
        """Where in each tree's sorted array the first ``depth`` bits are those of ``strings`` (trees x queries)."""
        free = np.uint64(BITS - depth)
        first = strings >> free << free
        last = first | ((np.uint64(1) << free) - np.uint64(1))
        lo = np.stack([np.searchsorted(s, f, "left") for s, f in zip(self.sorted, first)])
        return lo, np.stack([np.searchsorted(s, f, "right") for s, f in zip(self.sorted, last)])

    def candidates(self, queries: np.ndarray, wanted: int, least: int = 0):
        """For each query the numbers of the rows found.

        A search ends with ``wanted`` matches, counted in all trees together,
        if these are ``least`` different rows; otherwise it goes on upwards, in
        the end to all rows.
        """
        strings = self.strings(np.hstack([queries, np.zeros((len(queries), 1))]))
        low = np.zeros(strings.shape, dtype=np.int64)
        high = np.full(strings.shape, len(self.vectors))
        depths = np.zeros(len(queries), dtype=np.int64)
        open_ = np.arange(len(queries))
        for depth in range(BITS, 0, -1):
            lo, hi = self.ranges(strings[:, open_], depth)
            done = (hi - lo).sum(axis=0) >= wanted
            low[:, open_[done]], high[:, open_[done]], depths[open_[done]] = lo[:, done], hi[:, done], depth
            open_ = open_[~done]
            if not len(open_):
                break
        for q in range(len(queries)):
            found = np.zeros(len(self.vectors), dtype=bool)
            ranges = low[:, q], high[:, q]
            while True:
                for order, a, b in zip(self.orders, *ranges):
                    found[order[a:b]] = True
                if not depths[q] or np.count_nonzero(found) >= least:
                    break
                depths[q] -= 1
                ranges = [side[:, 0] for side in self.ranges(strings[:, q : q + 1], int(depths[q]))] if depths[q] else ([0], [len(found)])
            yield np.flatnonzero(found)


def nearest(forest: Forest, ids: np.ndarray, queries: np.ndarray, query_ids: np.ndarray, k: int, wanted: int):
    """For each query the ids and inner products of its ``k`` nearest candidates, other than itself."""
    copies = np.bincount(np.unique(ids, return_inverse=True)[1]).max(initial=0)  # rows that may share the query's id
    for q, own, found in zip(queries, query_ids, forest.candidates(queries, wanted, k + int(copies))):
        found = found[ids[found] != own]
        score = (forest.vectors[found] * q).sum(axis=1)  # summed in the same order for equal vectors
        best = np.lexsort((ids[found], -score))[:k]
        yield ids[found][best], score[best]


def search(
    index: DataFrame, queries: DataFrame, k: int = 20, id: str = "vec_id", vector: str = "embedding",
    trees: int = 64, reach: float = 1.2, block_rows: int = 8192,
) -> DataFrame:
    """The ``k`` nearest rows of ``index`` found for each row of ``queries``, by largest inner product.

    Returns query_id, rank (from 1), the id and ``score``; ties go to the
    smaller id, and a row with the query's id is never its own answer.
    ``reach`` says how many matches, counted in all trees together, a search
    collects as a share of a block's rows: higher finds more and costs more.
    Every query meets every block, in groups of at most about ``block_rows``
    queries and as many vectors.

    Vectors that are NULL, zero or hold a NULL, NaN or infinite component take
    no part, nor do rows without an id.  Only vectors of one length are
    compared.  Rows repeated in ``queries`` are answered once.
    """
    spread = lambda df: df.select(F.col(id).cast("long").alias("id"), F.col(vector).cast("array<double>").alias("vector")).where(
        usable("vector") & F.col("id").isNotNull()
    )
    index, queries = spread(index), spread(queries).dropDuplicates(["id"])
    blocks = max(1, math.ceil(index.count() / block_rows))
    groups = max(1, math.ceil(queries.count() / block_rows))
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    met = index.select("*", F.lit(False).alias("asks"), F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int").alias("block"), every(groups).alias("group"))
    met = met.unionByName(
        queries.select("*", F.lit(True).alias("asks"), every(blocks).alias("block"), F.pmod(F.xxhash64("id"), F.lit(groups)).cast("int").alias("group"))
    ).withColumn("size", F.size("vector"))

    def run(rows: pa.Table) -> pa.Table:
        asks = np.asarray(rows["asks"])
        ids, vectors = np.asarray(rows["id"]), matrix(rows["vector"])
        found = []
        if asks.any() and not asks.all():
            forest = Forest(vectors[~asks], trees)
            found = list(nearest(forest, ids[~asks], vectors[asks], ids[asks], k, math.ceil(reach * (~asks).sum())))
        columns = [pa.array(ids[asks][: len(found)]), pa.array([f[0] for f in found], pa.list_(pa.int64()))]
        return pa.table([*columns, pa.array([f[1] for f in found], pa.list_(pa.float64()))], ["query_id", "ids", "scores"])

    found = met.groupBy("block", "group", "size").applyInArrow(run, "query_id long, ids array<long>, scores array<double>")
    pairs = found.select("query_id", F.inline(F.arrays_zip("ids", "scores")))
    order = W.partitionBy("query_id").orderBy(F.desc("scores"), "ids")
    ranked = pairs.select("query_id", F.row_number().over(order).alias("rank"), F.col("ids").alias(id), F.col("scores").alias("score"))
    return ranked.where(F.col("rank") <= k)


def nearest_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The 20 nearest other embeddings of every embedding whose id is divisible by 20."""
    rows = read_table(spark, sf_dir, "embeddings")
    return search(rows, rows.where("vec_id % 20 = 0"), 20)
