"""Removing repeated byte strings with sorted suffixes.

Passages that share an anchor are cut at it.  The suffixes from the anchor on
are put in order by mergesort, and so are the reversed prefixes before it; two
suffixes are compared by a binary search for their common beginning, with
prefix hashes, so that a comparison takes a logarithmic number of steps.
Neighbours' common beginnings are then checked byte by byte.  A window occurs
elsewhere if another passage agrees with it both before and after the anchor,
which the two orders tell for all passages at once.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.llm import rolling
from paddock.llm.repeats import WindowSearch, merge_windows, runs_of, windowed
from paddock.sources.tables import read_table


class Suffixes:
    """Suffixes of a byte buffer, each with its own length, ordered within their groups."""

    def __init__(self, data: np.ndarray, start: np.ndarray, length: np.ndarray, group: np.ndarray):
        self.data, self.start, self.length, self.group = data, start, length, group
        self.prefix = rolling.prefixes(rolling.BYTE_VALUES[data])

    def common(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """How many bytes the suffixes ``a`` and ``b`` have in common, by their hashes."""
        reach = np.minimum(self.length[a], self.length[b])
        x, y = self.start[a], self.start[b]
        done = np.zeros(len(a), dtype=np.int64)
        step = 1 << int(reach.max(initial=0)).bit_length() >> 1
        while step:
            at = np.flatnonzero(done + step <= reach)
            i, j = x[at] + done[at], y[at] + done[at]
            done[at] += step * (rolling.unmixed(self.prefix, i, i + step) == rolling.unmixed(self.prefix, j, j + step))
            step >>= 1
        return done

    def compare(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Below 0, 0 or above 0, as suffix ``a`` comes before, with or after ``b``."""
        n = self.common(a, b)
        left, right = self.length[a] - n, self.length[b] - n
        last = len(self.data) - 1
        x = np.where(left > 0, self.data[np.minimum(self.start[a] + n, last)].astype(np.int64), -1)
        y = np.where(right > 0, self.data[np.minimum(self.start[b] + n, last)].astype(np.int64), -1)
        return x - y

    def sort(self) -> np.ndarray:
        """The suffixes' numbers by group and, within it, in order; all groups are merged at the same time."""
        order = np.argsort(self.group, kind="stable")
        groups = self.group[order]
        firsts = np.flatnonzero(np.concatenate([[True], groups[1:] != groups[:-1]]))
        sizes = np.diff(np.append(firsts, len(order)))
        first, size = np.repeat(firsts, sizes), np.repeat(sizes, sizes)
        width = 1
        while width < sizes.max(initial=0):
            at = np.flatnonzero(size > width)
            begin, end = first[at], first[at] + size[at]
            place = at - begin
            is_right = place // width % 2 == 1
            pair = begin + place // (2 * width) * 2 * width
            low = np.minimum(np.where(is_right, pair, pair + width), end)
            high = np.minimum(low + width, end)
            other, own = low.copy(), order[at]
            while (going := np.flatnonzero(low < high)).size:
                middle = (low[going] + high[going]) // 2
                sign = self.compare(order[middle], own[going])
                before = np.where(is_right[going], sign <= 0, sign < 0)
                low[going] = np.where(before, middle + 1, low[going])
                high[going] = np.where(before, high[going], middle)
            merged = order.copy()
            merged[pair + place % width + low - other] = own
            order, width = merged, 2 * width
        return order

    def shared(self, order: np.ndarray) -> np.ndarray:
        """How many bytes each suffix has in common with the one before it, checked byte by byte."""
        out = np.zeros(len(order), dtype=np.int64)
        at = np.flatnonzero(self.group[order[1:]] == self.group[order[:-1]]) + 1
        for part in np.array_split(at, len(at) // 4096 + 1):
            a, b = order[part - 1], order[part]
            n = self.common(a, b)
            step = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
            wrong = self.data[np.repeat(self.start[a], n) + step] != self.data[np.repeat(self.start[b], n) + step]
            if wrong.any():  # equal hashes of different strings
                np.minimum.at(n, np.repeat(np.arange(len(n)), n)[wrong], step[wrong])
            out[part] = n
        return out


class RepeatedBytes(WindowSearch):
    """Windows of ``window`` bytes that start in more than one place."""

    def __init__(self, window: int):
        self.window, self.anchor = window, max(1, window // 5)

    def values(self, text: bytes) -> np.ndarray:
        return rolling.BYTE_VALUES[np.frombuffer(text, dtype=np.uint8)]

    def cut(self, text: bytes, start: np.ndarray, end: np.ndarray) -> list[bytes]:
        return [text[a:b] for a, b in zip(start.tolist(), end.tolist())]

    def settled_here(self, ids: np.ndarray, first_id: np.ndarray, is_first: np.ndarray) -> np.ndarray:
        return ~is_first

    def settled(self) -> Column:
        return F.col("same") > 1

    def elsewhere(self) -> Column:
        return F.col("places") > 1

    def compare(self, rows: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        texts = rows["passage"].to_pylist()
        group, first, most, cut = (np.asarray(rows[c]).astype(np.int64) for c in ("anchor", "first", "last", "place"))
        data = np.frombuffer(b"".join(texts), dtype=np.uint8)
        ends = np.cumsum([len(t) for t in texts])
        middle = ends - most - self.window + cut
        after = Suffixes(data, middle, ends - middle, group)
        before = Suffixes(data[::-1], len(data) - middle, cut, group)
        orders = [(s, o, s.shared(o)) for s in (after, before) for o in [s.sort()]]

        def classes(side: int, least: int) -> np.ndarray:
            """A number per passage; equal numbers have the ``least`` bytes next to the cut in common."""
            suffixes, order, shared = orders[side]
            new = (shared < least) | (np.diff(suffixes.group[order], prepend=suffixes.group[order[0]] - 1) != 0)
            out = np.empty(len(order), dtype=np.int64)
            out[order] = np.cumsum(new)
            return out

        found = [np.empty((2, 0), dtype=np.int64)]
        for back in range(int(cut.max()) + 1):
            there = np.flatnonzero((back <= cut) & (back >= cut - most))
            if len(there) > 1:
                key = classes(0, self.window - back)[there] * (len(texts) + 1) + classes(1, back)[there]
                _, name, count = np.unique(key, return_inverse=True, return_counts=True)
                there = there[count[name] > 1]
                found.append(np.stack([there, cut[there] - back]))
        row, window = np.concatenate(found, axis=1)
        return runs(row, window + first[row])


def runs(row: np.ndarray, window: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row, first and last of the runs of neighbouring windows."""
    order = np.lexsort((window, row))
    row, window = row[order], window[order]
    new = np.flatnonzero(np.concatenate([[True], (row[1:] != row[:-1]) | (window[1:] != window[:-1] + 1)])[: len(row)])
    return row[new], window[new], window[np.append(new[1:], len(row))[: len(new)] - 1]


def whole_characters(data: bytes, start: int, end: int) -> tuple[int, int]:
    """The stretch without the characters that it holds only a part of."""
    while start < end and data[start] & 0xC0 == 0x80:
        start += 1
    while start < end < len(data) and data[end] & 0xC0 == 0x80:
        end -= 1
    return start, end


def remove_repeats(
    docs: DataFrame, window: int = 200, id: str = "doc_id", text: str = "text", characters: bool = False, carry: Sequence[str] = ()
) -> DataFrame:
    """One row per input row: id, ``n_bytes``, ``spans`` and ``kept``.

    A byte of the UTF-8 text is removed if a string of ``window`` bytes that
    covers it also starts anywhere else, in the same document or another one.
    ``spans`` are the removed stretches as (start, end) in bytes, and ``kept``
    the bytes that are left, which may begin or end inside a character; with
    ``characters`` a character is removed whole or not at all.  The columns
    named in ``carry`` come along.

    A NULL text is empty and, like any text shorter than a window, loses
    nothing.  Rows repeated with their id and text are copies of each other.
    Further columns are ignored.
    """
    source = windowed(docs, id, text, carry)
    rest = source.schema["rest"].dataType.simpleString()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, spans, kept = [], [], []
            for row, t in enumerate(batch.column(1).to_pylist()):
                data = (t or "").encode()
                removed = merge_windows(*runs_of(batch.column(2), row), window).tolist()
                if characters:
                    removed = [whole_characters(data, a, b) for a, b in removed]
                edges = [0, *(x for span in removed for x in span), len(data)]
                sizes.append(len(data))
                spans.append([{"start": a, "end": b} for a, b in removed])
                kept.append(b"".join(data[a:b] for a, b in zip(edges[::2], edges[1::2])))
            kind = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
            columns = [batch.column(0), pa.array(sizes, pa.int64()), pa.array(spans, kind), pa.array(kept, pa.binary()), batch.column(3)]
            yield pa.RecordBatch.from_arrays(columns, ["id", "n_bytes", "spans", "kept", "rest"])

    found = RepeatedBytes(window).repeated(source).select("id", "text", "runs", "rest")
    out = found.mapInArrow(cut, f"id long, n_bytes long, spans array<struct<start:long,end:long>>, kept binary, rest {rest}")
    return out.select(F.col("id").alias(id), "n_bytes", "spans", "kept", *[F.col("rest")[c].alias(c) for c in carry])


def deduplicated_bytes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What is left of every document without the 200-byte strings that occur more than once."""
    return remove_repeats(read_table(spark, sf_dir, "documents")).select(
        "doc_id",
        "n_bytes",
        F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"]).alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )
