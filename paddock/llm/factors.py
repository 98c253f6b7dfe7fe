"""Removing word passages that an earlier document holds, by hashes of word windows.

Passages that may have a copy meet in a task.  Every window of ``window`` words
in them is hashed, and the smallest id is found for each hash; a window is
copied if that id is smaller than its own.  Neighbouring copied windows make up
the stretches to remove.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.llm import rolling
from paddock.llm.repeats import LAST_ID, WindowSearch, merge_windows, runs_of, windowed
from paddock.llm.suffixes import runs
from paddock.sources.tables import read_table


class EarlierWords(WindowSearch):
    """Windows of ``window`` words that also start in a document with a smaller id."""

    def __init__(self, window: int):
        self.window, self.anchor = window, max(1, window * 2 // 5)

    def values(self, text: bytes) -> np.ndarray:
        return rolling.word_hashes(np.frombuffer(text, dtype=np.uint8))

    def cut(self, text: bytes, start: np.ndarray, end: np.ndarray) -> list[bytes]:
        starts, ends = rolling.word_bounds(np.frombuffer(text, dtype=np.uint8))
        return [text[a:b] for a, b in zip(starts[start].tolist(), ends[end - 1].tolist())]

    def settled_here(self, ids: np.ndarray, first_id: np.ndarray, is_first: np.ndarray) -> np.ndarray:
        return ids > first_id

    def settled(self) -> Column:
        return F.coalesce("id", F.lit(LAST_ID)) > F.col("same_first")

    def elsewhere(self) -> Column:
        return F.coalesce("id", F.lit(LAST_ID)) > F.col("first_id")

    def compare(self, rows: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        ids = np.asarray(rows["id"].fill_null(LAST_ID))
        first, count = np.asarray(rows["first"]), np.asarray(rows["last"]).astype(np.int64) + 1
        words = self.values(b" ".join(rows["passage"].to_pylist()))
        before = np.cumsum(count + self.window - 1) - count - self.window + 1  # words in the passages before
        row = np.repeat(np.arange(len(ids)), count)
        window = np.arange(len(row)) - np.repeat(np.cumsum(count) - count, count)
        keys = rolling.grams(rolling.prefixes(words), self.window)[before[row] + window]
        _, name = np.unique(keys, return_inverse=True)
        earliest = np.full(len(keys), LAST_ID)
        np.minimum.at(earliest, name, ids[row])
        copied = earliest[name] < ids[row]
        return runs(row[copied], (window + first[row])[copied])


def remove_copied_passages(docs: DataFrame, window: int = 13, id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per input row: id, ``n_words``, ``spans`` and ``kept``.

    Words are runs of anything but ASCII white space.  A word is removed if
    ``window`` words in a row that cover it also stand in a document with a
    smaller id.  ``spans`` are the removed stretches as (start, end) in words;
    ``kept`` is the text of the other words, joined by single spaces.

    A NULL text has no words; texts shorter than a window lose nothing.  Rows
    without an id come after all others, and rows that share an id don't take
    words from each other.  Further columns are ignored.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, spans, kept = [], [], []
            for row, t in enumerate(batch.column(1).to_pylist()):
                words = (t or "").encode().split()
                removed = merge_windows(*runs_of(batch.column(2), row), window).tolist()
                edges = [0, *(x for span in removed for x in span), len(words)]
                sizes.append(len(words))
                spans.append([{"start": a, "end": b} for a, b in removed])
                kept.append(b" ".join(w for a, b in zip(edges[::2], edges[1::2]) for w in words[a:b]).decode())
            kind = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
            columns = [batch.column(0), pa.array(sizes, pa.int64()), pa.array(spans, kind), pa.array(kept, pa.string())]
            yield pa.RecordBatch.from_arrays(columns, ["id", "n_words", "spans", "kept"])

    found = EarlierWords(window).repeated(windowed(docs, id, text)).select("id", "text", "runs")
    out = found.mapInArrow(cut, "id long, n_words long, spans array<struct<start:long,end:long>>, kept string")
    return out.withColumnRenamed("id", id)


def deduplicated_words(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What is left of every document without the 13-word passages of earlier documents."""
    return remove_copied_passages(read_table(spark, sf_dir, "documents")).select(
        "doc_id",
        "n_words",
        F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"]).alias("n_removed"),
        F.sha2(F.col("kept").cast("binary"), 256).alias("kept_sha256"),
    )
