"""Runs: stretches of a text that repeat the same few (or many) words over and over.

A run with a period between B and 2B words holds a whole block of B words that
comes again, one period later, within the 2B words after the block's start.
So at each power of two B, the text is cut into blocks, and the sum of squared
differences between a block and every place in the window after it is found by
one convolution, with a number-theoretic transform in exact integers.  Where
the sum is zero, the distance is a period; neighbouring blocks with the same
distance are joined and extended word by word to the whole run.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TIMES = 4  # a run holds its period this often, at least
LEAST = 6  # and this many words

PRIME, ROOT = 2013265921, 31  # 15 * 2**27 + 1 and a generator of its residues
BATCH = 1 << 20  # values transformed at a time
GROUP = 1 << 20  # bytes of text that are searched together


def powers(base: int, n: int) -> np.ndarray:
    """The first ``n`` powers of a number, modulo the prime."""
    out = np.ones(n, dtype=np.uint64)
    done = 1
    while done < n:
        step = np.uint64(pow(base, done, PRIME))
        out[done : 2 * done] = out[: min(done, n - done)] * step % np.uint64(PRIME)
        done *= 2
    return out


def transform(rows: np.ndarray, root: int) -> np.ndarray:
    """The number-theoretic transform of each row; ``root`` is a root of unity of the rows' length."""
    count, size = rows.shape
    out, done = rows.reshape(count, size, 1), 1
    while done < size:  # halves are combined until one row of ``size`` values is left
        half = out.shape[1] // 2
        even, odd = out[:, :half], out[:, half:]
        odd = odd * powers(pow(root, half, PRIME), done) % np.uint64(PRIME)
        out = np.concatenate([even + odd, even + np.uint64(PRIME) - odd], axis=2) % np.uint64(PRIME)
        done *= 2
    return out.reshape(count, size)


def distances(blocks: np.ndarray, windows: np.ndarray) -> np.ndarray:
    """The sum of squared differences, modulo the prime, between each block and every place in its window."""
    count, size = blocks.shape
    length, prime = 2 * size, np.uint64(PRIME)
    root = pow(ROOT, (PRIME - 1) // length, PRIME)
    padded = np.zeros((2, count, length), dtype=np.uint64)
    padded[0, :, :size] = blocks[:, ::-1]
    padded[1, :, : 2 * size - 1] = windows
    a, b = transform(padded.reshape(-1, length), root).reshape(2, count, length)
    products = transform(a * b % prime, pow(root, -1, PRIME))[:, size - 1 : 2 * size - 1] * np.uint64(pow(length, -1, PRIME)) % prime
    squares = np.zeros((count, 2 * size), dtype=np.uint64)
    squares[:, 1:] = np.cumsum(windows * windows % prime, axis=1)
    sums = squares[:, size:] - squares[:, :size] + (blocks * blocks % prime).sum(axis=1)[:, None]
    return (sums + np.uint64(2) * (prime - products)) % prime


def extended(words: np.ndarray, start: int, end: int, period: int, size: int) -> Iterator[tuple[int, int]]:
    """The runs around the blocks in ``[start, end)``, which seem to come again one period later; each as (start, end)."""
    low, high = max(0, start - size), min(len(words) - period, end + size)
    same = np.zeros(high - low + 2, dtype=np.int8)
    same[1:-1] = words[low:high] == words[low + period : high + period]
    edges = np.flatnonzero(np.diff(same)) + low
    for a, b in zip(edges[::2].tolist(), edges[1::2].tolist()):
        if b + period - a >= max(LEAST, TIMES * period):
            yield a, b + period


def find_runs(words: np.ndarray, text: np.ndarray) -> np.ndarray:
    """All runs in several texts, as rows (start, length, smallest period) in order of start and period.

    ``words`` has a number per word, ``text`` the number of its text; a text's
    words lie side by side.  No run crosses texts.
    """
    n = len(words)
    order = np.lexsort((np.arange(n), words, text))
    next_same = np.full(n, np.iinfo(np.int64).max)
    pair = (words[order[1:]] == words[order[:-1]]) & (text[order[1:]] == text[order[:-1]])
    next_same[order[:-1][pair]] = (order[1:] - order[:-1])[pair]
    # The same word of two texts gets two numbers.
    names = np.cumsum(np.concatenate([[False], ~pair]))[: n]
    own = np.empty(n, dtype=np.int64)
    own[order] = names
    longest = int(np.bincount(text).max(initial=0)) if n else 0

    found: dict[tuple[int, int], int] = {}
    covered = np.zeros(n, dtype=np.int64)  # the end of the furthest run known at each word
    farthest, size = next_same, 1
    while TIMES * size <= longest:
        blocks = len(farthest)
        starts = np.arange(blocks) * size
        # Each word of a block must come again within 2 * size words; inside a run with a smaller period there is nothing new.
        there = np.flatnonzero((farthest < 2 * size) & (covered[starts] < np.minimum(starts + 3 * size - 1, n)))
        seeds = [np.empty((2, 0), dtype=np.int64)]
        for part in np.array_split(there, len(there) * 2 * size // BATCH + 1):
            if len(part):
                at = part[:, None] * size + np.arange(3 * size - 1)
                values = np.where(at < n, own[np.minimum(at, n - 1)], -1)
                values = (values - values.min(axis=1, keepdims=True)).astype(np.uint64) % np.uint64(PRIME)
                row, lag = np.nonzero(distances(values[:, :size], values[:, size:]) == 0)
                seeds.append(np.stack([lag + size, part[row]]))
        lag, block = np.concatenate(seeds, axis=1)
        by_lag = np.lexsort((block, lag))
        lag, block = lag[by_lag], block[by_lag]
        first = np.flatnonzero(np.concatenate([[True], (lag[1:] != lag[:-1]) | (block[1:] != block[:-1] + 1)])[: len(lag)])
        last = np.append(first[1:], len(lag))[: len(first)] - 1
        # A run comes again one period later over all its words but the last period's; so many whole blocks lie in there.
        shortest = np.maximum(LEAST, TIMES * lag[first]) - lag[first]
        enough = last - first + 1 >= (shortest + 1) // size - 1
        for a, b, period in zip(block[first[enough]].tolist(), block[last[enough]].tolist(), lag[first[enough]].tolist()):
            start, end = a * size, (b + 1) * size
            if covered[start] >= end + period:
                continue
            for run in extended(own, start, end, period, size):
                if found.setdefault(run, period) == period:
                    covered[run[0] : run[1]] = np.maximum(covered[run[0] : run[1]], run[1])
        size *= 2
        if blocks % 2:
            farthest = np.append(farthest, np.iinfo(np.int64).max)
        farthest = farthest.reshape(-1, 2).max(axis=1)
    rows = sorted((start, end - start, period) for (start, end), period in found.items())
    return np.array(rows, dtype=np.int64).reshape(-1, 3)


def without_repeats(words: list[bytes], runs: np.ndarray) -> bytes:
    """The words outside runs and those of each run's first period, joined by spaces."""
    if not len(runs):
        return b" ".join(words)
    drop = np.zeros(len(words), dtype=bool)
    for start, length, period in runs.tolist():
        drop[start + period : start + length] = True
    return b" ".join([w for w, d in zip(words, drop.tolist()) if not d])


def collapse_runs(docs: DataFrame, id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per input row: id, ``n_words``, ``runs`` and ``collapsed``.

    Words are separated by ASCII white space.  A run is a longest possible
    stretch of words that repeats with a smallest period of q words, holds at
    least four periods and six words.  ``runs`` are structs of start (the
    word's number from 0), length and period, by start, then period.
    ``collapsed`` is the text without the words that lie in a run after its
    first period, joined by single spaces.

    A NULL text has no words.  Repeated rows are treated alike, an empty table
    gives an empty result, and further columns are ignored.
    """
    kind = docs.schema[id].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, found, kept, waiting = [], [], [], []

            def search() -> None:
                lengths = [len(words) for words in waiting]
                every = pa.array([w for words in waiting for w in words], pa.binary())
                runs = find_runs(every.dictionary_encode().indices.to_numpy().astype(np.int64), np.repeat(np.arange(len(waiting)), lengths))
                ends = np.cumsum(lengths)
                cuts = np.searchsorted(runs[:, 0], ends)
                for words, end, a, b in zip(waiting, ends.tolist(), [0, *cuts.tolist()], cuts.tolist()):
                    own = runs[a:b] - np.array([end - len(words), 0, 0])
                    sizes.append(len(words))
                    found.append([{"start": s, "length": n, "period": p} for s, n, p in own.tolist()])
                    kept.append(without_repeats(words, own))
                waiting.clear()

            held = 0
            for value in batch.column(1).cast(pa.binary()):
                data = value.as_py() or b""
                waiting.append(data.split())
                held += len(data)
                if held >= GROUP:
                    search()
                    held = 0
            if waiting:
                search()
            struct = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))
            columns = [batch.column(0), pa.array(sizes, pa.int64()), pa.array(found, struct), pa.array(kept, pa.binary()).cast(pa.string())]
            yield pa.RecordBatch.from_arrays(columns, ["id", "n_words", "runs", "collapsed"])

    schema = f"id {kind}, n_words long, runs array<struct<start:long,length:long,period:long>>, collapsed string"
    return docs.select(F.col(id).alias("id"), F.col(text).alias("text")).mapInArrow(run, schema).withColumnRenamed("id", id)


def describe_runs(docs: DataFrame) -> DataFrame:
    """Per document its number of runs, the longest one, and digests of all runs and of the collapsed text.

    Of equally long runs, the one that starts first is given, then the one
    with the smaller period; without a run its columns are NULL.
    """
    runs = collapse_runs(docs)
    line = lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n"))
    longest = F.array_max(F.transform("runs", lambda r: F.struct(r["length"].alias("length"), (-r["start"]).alias("start"), (-r["period"]).alias("period"))))
    found = runs.select("*", F.array_join(F.transform("runs", line), "").alias("lines"), longest.alias("longest"))
    return found.select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        (-F.col("longest.start")).alias("start"),
        F.col("longest.length").alias("length"),
        (-F.col("longest.period")).alias("period"),
        F.expr("1000 * longest.length div -longest.period").alias("exponent_milli"),
        F.sha2("lines", 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
