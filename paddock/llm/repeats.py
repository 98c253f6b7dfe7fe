"""Finding every window of a text that occurs elsewhere, without shuffling every window.

A window is ``window`` symbols (bytes or words) in a row.  The short stretch
with the smallest hash in it is its anchor; equal windows have equal anchors in
equal places, and neighbouring windows mostly share one.  So a text is
described by one row per anchor: a hash of the anchor, and one of the passage
that all windows of this anchor cover.

1. Rows meet by anchor hash.  Where whole passages are equal, all their windows
   are.  An anchor that occurs once settles its windows too.  What a task finds
   repeated among its own documents is settled there, and one row speaks for
   it, so a passage that fills half the corpus is a few rows to all others.
2. Only where equal anchors lie in different passages, at the ends of repeated
   stretches, are the passages themselves brought together and compared.  An
   anchor in very many rows, such as a common short line, has its passages taken
   apart instead: equal windows are counted by their hashes, wherever they are.
3. The windows found go back to their documents as spans.

A document is known by its id and a hash of its text, so rows that repeat an id
don't mix.  Nothing is capped: long texts are read in blocks that overlap by a
window.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from paddock.llm import rolling
from paddock.operators.sinks import ensure_checkpoint_dir

BLOCK = 1 << 20
# Passages of one anchor that are compared in one task; those of anchors in more rows meet window by window.
CROWD = 10_000
LAST_ID = (1 << 63) - 1


def anchors(hashes: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The leftmost smallest of every ``width`` hashes in a row.

    Returns each anchor's position and the first and last window it is for.
    """
    n = len(hashes)
    keys = np.full(-(-n // width) * width, np.iinfo(np.uint64).max, dtype=np.uint64)
    keys[:n] = hashes >> np.uint64(32) << np.uint64(32) | np.arange(n, dtype=np.uint64)
    rows = keys.reshape(-1, width)
    ahead = np.minimum.accumulate(rows, axis=1).ravel()
    behind = np.minimum.accumulate(rows[:, ::-1], axis=1)[:, ::-1].ravel()
    best = np.minimum(behind[: n - width + 1], ahead[width - 1 : n]) & np.uint64(0xFFFFFFFF)
    first = np.flatnonzero(np.concatenate([[True], best[1:] != best[:-1]]))
    last = np.append(first[1:], len(best)) - 1
    return best[first].astype(np.int64), first, last


def merge_windows(first: np.ndarray, last: np.ndarray, window: int) -> np.ndarray:
    """The spans (start, end) that runs of windows cover; spans that touch are one."""
    order = np.argsort(first, kind="stable")
    start, end = first[order], np.maximum.accumulate(last[order] + window) if len(order) else last
    new = np.concatenate([[True], start[1:] > end[:-1]])[: len(start)]
    return np.stack([start[new], np.append(end[:-1][new[1:]], end[-1:])], axis=1)


class WindowSearch(ABC):
    """A search for windows that occur elsewhere; subclasses say what symbols are and what counts."""

    window: int
    anchor: int

    @abstractmethod
    def values(self, text: bytes) -> np.ndarray:
        """A 64-bit value per symbol of a text."""

    @abstractmethod
    def cut(self, text: bytes, start: np.ndarray, end: np.ndarray) -> list[bytes]:
        """The passages between symbols ``start`` and ``end``."""

    @abstractmethod
    def settled_here(self, ids: np.ndarray, first_id: np.ndarray, is_first: np.ndarray) -> np.ndarray:
        """Which rows are settled by an equal passage in the same task.

        ``first_id`` is the smallest id with the row's passage there, and
        ``is_first`` marks one row of that id.
        """

    @abstractmethod
    def settled(self) -> Column:
        """Whether all windows of a row occur elsewhere, given ``same`` and ``same_first`` of equal passages."""

    @abstractmethod
    def compare(self, rows: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Row, first and last window of runs of windows that occur elsewhere in passages with equal anchors."""

    @abstractmethod
    def elsewhere(self) -> Column:
        """Whether a window occurs elsewhere, given ``places`` and ``first_id`` of equal windows in different passages."""

    def describe(self, text: bytes) -> list[np.ndarray]:
        """Anchor hash, passage hash, first window, last window and anchor position of every anchor of a text."""
        values = self.values(text)
        found = [[np.empty(0, dtype=kind) for kind in (np.uint64, np.uint64, np.int64, np.int64, np.int64)]]
        for at in range(0, len(values) - self.window + 1, BLOCK):
            prefix = rolling.prefixes(values[at : at + BLOCK + self.window - 1])
            hashes = rolling.grams(prefix, self.anchor)
            place, first, last = anchors(hashes, self.window - self.anchor + 1)
            found.append([hashes[place], rolling.stretches(prefix, first, last + self.window), first + at, last + at, place + at])
        return [np.concatenate(x) for x in zip(*found)]

    def repeated(self, docs: DataFrame) -> DataFrame:
        """``docs`` (id, version, text, ...) with ``runs``, an array of (first, last) windows that occur elsewhere."""
        ensure_checkpoint_dir(docs.sparkSession)
        names = ["id", "version", "anchor", "passage", "first", "last", "place", "here", "known"]

        def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                found = [self.describe((t or "").encode()) for t in batch.column(2).to_pylist()]
                if not found:
                    continue
                row = pa.array(np.repeat(np.arange(len(found)), [len(f[0]) for f in found]))
                anchor, passage, first, last, place = (np.concatenate(x) for x in zip(*found))
                id = batch.column(0).take(row)
                known, here = self.meet_here(np.asarray(id.fill_null(LAST_ID)), anchor, passage)
                # Rows that have their answer need not meet any others, so they go anywhere.
                anchor = np.where(known, rolling.mix(anchor + np.arange(len(anchor), dtype=np.uint64)), anchor)
                columns = [anchor.view(np.int64), passage.view(np.int64), first, (last - first).astype(np.int16)]
                columns += [(place - first).astype(np.int16), here, known]
                yield pa.RecordBatch.from_arrays([id, batch.column(1).take(row), *map(pa.array, columns)], names)

        schema = "id long, version int, anchor long, passage long, first long, last short, place short, here int, known boolean"
        rows = docs.select("id", "version", "text").mapInArrow(describe, schema).repartition("anchor")
        equal, alike = W.partitionBy("anchor", "passage"), W.partitionBy("anchor")
        rank = F.coalesce("id", F.lit(LAST_ID))
        met = rows.withColumns({"same": F.sum("here").over(equal), "same_first": F.min(rank).over(equal)}).withColumns(
            {"low": F.min("passage").over(alike), "high": F.max("passage").over(alike), "crowded": F.count("*").over(alike) > CROWD}
        )
        # Of equal passages one speaks for all; which one doesn't matter, but it must be one with the smallest id.
        settled = F.col("known") | self.settled()
        speaks = ~F.col("known") & (rank == F.col("same_first")) & (~settled | (F.row_number().over(equal.orderBy(rank, "version", "first")) == 1))
        kept = ["id", "version", "anchor", "first", "last", "place", "same", "crowded"]
        state = met.select(*kept, settled.alias("all"), ((F.col("low") != F.col("high")) & speaks).alias("asks"))
        state = state.where("all or asks").checkpoint()

        asking = state.where("asks").groupBy("id", "version").agg(
            F.collect_list(F.struct("anchor", "first", "last", "place", "same", "crowded")).alias("asks")
        )
        texts = docs.select("id", "version", "text")
        schema = "id long, version int, anchor long, first long, last short, place short, same long, crowded boolean, passage binary"
        passages = self.joined(texts, asking, "inner").mapInArrow(self.passages, schema).checkpoint()
        tasks = docs.sparkSession.conf.get("spark.sql.shuffle.partitions")
        task = F.pmod(F.xxhash64("anchor"), F.lit(int(tasks) * 4)).alias("task")

        def compare(table: pa.Table) -> pa.Table:
            row, first, last = self.compare(table)
            return pa.table({"id": table["id"].take(pa.array(row)), "version": table["version"].take(pa.array(row)), "first": first, "last": last})

        ends = passages.where("not crowded").select("*", task).groupBy("task").applyInArrow(compare, "id long, version int, first long, last long")
        whole = state.where("all").select("id", "version", "first", (F.col("first") + F.col("last")).alias("last"))
        crowd = self.counted(passages.where("crowded").select("id", "version", "first", "passage"))
        runs = whole.unionByName(ends).unionByName(crowd).groupBy("id", "version").agg(F.collect_list(F.struct("first", "last")).alias("runs"))
        return self.joined(docs, runs, "left")

    def counted(self, passages: DataFrame) -> DataFrame:
        """The windows of passages that occur elsewhere in them, found without bringing the passages together."""
        windows = passages.mapInArrow(self.windows, "id long, version int, first long, key long, check long")
        # Tasks add up their own windows first, so a very common one is a few rows here.
        equal = windows.groupBy("key", "check").agg(
            F.count("*").alias("places"), F.min(F.coalesce("id", F.lit(LAST_ID))).alias("first_id")
        )
        found = windows.join(equal.where("places > 1"), ["key", "check"]).where(self.elsewhere())
        return found.select("id", "version", "first", F.col("first").alias("last"))

    def windows(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Two independent hashes of every window of passages (id, version, first, passage)."""
        for whole in batches:
            for at in range(0, whole.num_rows, 1000):
                batch = whole.slice(at, 1000)
                values = [self.values(p) for p in batch.column(3).to_pylist()]
                keys = [rolling.grams(rolling.prefixes(v), self.window) for v in values]
                checks = [rolling.grams(rolling.prefixes(rolling.mix(v)), self.window) for v in values]
                sizes = np.array([len(k) for k in keys])
                row = np.repeat(np.arange(len(sizes)), sizes)
                first = np.asarray(batch.column(2))[row] + np.arange(len(row)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
                own = [batch.column(c).take(pa.array(row)) for c in (0, 1)]
                hashes = [pa.array(np.concatenate(x).view(np.int64)) for x in (keys, checks)]
                yield pa.RecordBatch.from_arrays([*own, pa.array(first), *hashes], ["id", "version", "first", "key", "check"])

    def meet_here(self, ids: np.ndarray, anchor: np.ndarray, passage: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Which rows are settled within a task, and for how many equal passages each other row speaks."""
        order = np.lexsort((ids, passage, anchor))
        new = np.ones(len(order), dtype=bool)
        new[1:] = (passage[order[1:]] != passage[order[:-1]]) | (anchor[order[1:]] != anchor[order[:-1]])
        group = np.cumsum(new) - 1
        known, here = np.empty(len(order), dtype=bool), np.empty(len(order), dtype=np.int32)
        known[order] = self.settled_here(ids[order], ids[order[new]][group], new)
        here[order] = np.where(new, np.bincount(group, minlength=1)[group], 1) if len(order) else 0
        return known, here

    @staticmethod
    def joined(docs: DataFrame, found: DataFrame, how: str) -> DataFrame:
        d, f = docs.alias("d"), found.alias("f")
        fits = F.col("d.id").eqNullSafe(F.col("f.id")) & (F.col("d.version") == F.col("f.version"))
        return d.join(f, fits, how).select("d.*", *[f"f.{c}" for c in found.columns if c not in ("id", "version")])

    def passages(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The passages asked for, cut out of their documents (id, version, text, asks)."""
        for batch in batches:
            asks = batch.column(batch.schema.get_field_index("asks"))
            anchor, first, last, place, same, crowded = asks.flatten().flatten()
            sizes = np.diff(np.asarray(asks.offsets))
            a = np.asarray(first)
            b = a + np.asarray(last) + self.window
            cuts, at = [], 0
            for text, n in zip(batch.column(batch.schema.get_field_index("text")).to_pylist(), sizes):
                cuts += self.cut(text.encode(), a[at : at + n], b[at : at + n])
                at += n
            row = pa.array(np.repeat(np.arange(len(sizes)), sizes))
            own = [batch.column(batch.schema.get_field_index(c)).take(row) for c in ("id", "version")]
            yield pa.RecordBatch.from_arrays(
                [*own, anchor, first, last, place, same, crowded, pa.array(cuts, pa.binary())],
                ["id", "version", "anchor", "first", "last", "place", "same", "crowded", "passage"],
            )


def runs_of(column: pa.Array, row: int) -> tuple[np.ndarray, np.ndarray]:
    """First and last windows of a row's ``runs``, empty if it is NULL."""
    runs = column[row].values
    if runs is None or not len(runs):
        return np.empty(0, dtype=np.int64), np.empty(0, dtype=np.int64)
    first, last = runs.flatten()
    return np.asarray(first), np.asarray(last)


def windowed(docs: DataFrame, id: str, text: str, carry: Sequence[str] = ()) -> DataFrame:
    """Id, version and text of documents under the names that a search expects, and the columns ``carry`` as ``rest``."""
    rest = F.struct(*carry) if carry else F.lit(None).cast("boolean")
    return docs.select(F.col(id).cast("long").alias("id"), F.hash(text).alias("version"), F.col(text).alias("text"), rest.alias("rest"))
