"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paddock.operators.sinks import ensure_checkpoint_dir


def join_numbers(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For each of the nodes 0 to n - 1 the smallest one that it reaches over the links ``a[i] - b[i]``."""
    head = np.arange(n)
    while True:
        x, y = head[a], head[b]
        apart = x != y
        if not apart.any():
            return head
        a, b, x, y = a[apart], b[apart], x[apart], y[apart]
        np.minimum.at(head, np.maximum(x, y), np.minimum(x, y))
        while (head[head] != head).any():
            head = head[head]


def _solve(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    table = pa.Table.from_batches(batches, pa.schema([("u", pa.int64()), ("v", pa.int64())]))
    ends = np.concatenate([np.asarray(table["u"]), np.asarray(table["v"])])
    nodes, number = np.unique(ends, return_inverse=True)
    head = join_numbers(len(nodes), *np.split(number, 2))
    yield pa.RecordBatch.from_arrays([pa.array(nodes), pa.array(nodes[head])], ["node", "to"])


def connected_components(links: DataFrame, a: str, b: str, task_links: int = 1_000_000) -> DataFrame:
    """One row per linked node: ``node`` and ``component``, the smallest node reachable from it.

    The graph is contracted until at most ``task_links`` links are left, which
    one task can join.  In each round every node moves to the neighbour (or
    itself) with the smallest hash, links are renamed to the nodes moved to,
    and repeated links and loops are dropped, so a hub or a giant component
    shrinks to few rows before the next shuffle.  The hash changes with the
    round, which keeps the number of rounds logarithmic on long chains too.

    Node ids are BIGINT.  Links that hold a NULL or join a node with itself are
    ignored.  Only one count a round reaches the driver; rounds are
    checkpointed.
    """
    ensure_checkpoint_dir(links.sparkSession)
    ends = links.select(F.col(a).cast("long").alias("a"), F.col(b).cast("long").alias("b")).where("a <> b")
    left = ends.select(F.least("a", "b").alias("u"), F.greatest("a", "b").alias("v")).distinct().checkpoint()
    moves: list[DataFrame] = []
    while left.count() > task_links:
        seed = F.lit(len(moves))
        ranked = [F.struct(F.xxhash64(c, seed).alias("hash"), F.col(c).alias("node")) for c in ("u", "v")]
        best = left.select("u", "v", F.least(*ranked).alias("best"))
        both = best.select(F.col("u").alias("node"), "best").unionByName(best.select(F.col("v").alias("node"), "best"))
        move = both.groupBy("node").agg(F.min("best").alias("best")).select("node", F.col("best.node").alias("to")).checkpoint()
        moves.append(move)
        left = (
            left.join(move.select(F.col("node").alias("u"), F.col("to").alias("p")), "u")
            .join(move.select(F.col("node").alias("v"), F.col("to").alias("q")), "v")
            .where("p <> q")
            .select(F.least("p", "q").alias("u"), F.greatest("p", "q").alias("v"))
            .distinct()
            .checkpoint()
        )
    roots = left.repartition(1).mapInArrow(_solve, "node long, to long").checkpoint()
    if not moves:
        return roots.withColumnRenamed("to", "component")
    while moves:
        later = roots.select(F.col("node").alias("to"), F.col("to").alias("root"))
        roots = moves.pop().join(later, "to", "left").select("node", F.coalesce("root", "to").alias("to"))
    roots = roots.checkpoint()
    smallest = roots.groupBy("to").agg(F.min("node").alias("component"))
    return roots.join(smallest, "to").select("node", "component")
