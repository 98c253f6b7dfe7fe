"""Best-fit packing: documents become token sequences of a fixed size with little padding.

Documents are tokenized and, if longer than a sequence, cut.  Where the pieces
go is decided on the number of pieces of each length alone, a table no longer
than a sequence: first the Martello-Toth reduction fixes sets of pieces that
no other choice can beat, then best fit places what is left, longest first.
The result is a list of filling patterns; Spark numbers the pieces of each
length and looks up their places, so no piece passes through the driver.
"""

from __future__ import annotations

import os
import re
from array import array
from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Iterator, Mapping
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
import regex
import tokenizers
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from paddock.operators.sinks import ensure_checkpoint_dir
from paddock.sources.tables import read_table

SEQUENCE = 2048

# Words remembered by a task; a full table is emptied.
REMEMBERED = 800_000

# The byte-level tokenizer's own way to split a text into words.
WORDS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
# The same for texts of ASCII and Western European letters only, which Python's own matcher reads faster.
PLAIN = re.compile(r"[\t\n\r -~À-ÖØ-öø-ÿ]*")
PLAIN_WORDS = re.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d| ?[A-Za-zÀ-ÖØ-öø-ÿ]+| ?[0-9]+| ?[^\sA-Za-z0-9À-ÖØ-öø-ÿ]+|\s+(?!\S)|\s+"
)
# Separators on which libraries disagree whether they are white space.
UNSURE = regex.compile("[\x1c-\x1f\x85᠎]")


class WordTokenizer:
    """A byte-level BPE tokenizer that remembers the ids of words it has met."""

    def __init__(self, definition: str):
        self.tokenizer = tokenizers.Tokenizer.from_str(definition)
        self.special = {t.content: i for i, t in self.tokenizer.get_added_tokens_decoder().items()}
        self.at_special = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")") if self.special else None
        self.words: dict[str, bytes] = {}

    def word(self, word: str) -> bytes:
        ids = array("i", self.tokenizer.encode(word, add_special_tokens=False).ids).tobytes()
        if len(word) <= 64:
            if len(self.words) >= REMEMBERED:
                self.words.clear()
            self.words[word] = ids
        return ids

    def encode(self, text: str) -> bytes:
        """The tokenizer's ids of a text as 32-bit integers."""
        plain = PLAIN.fullmatch(text)
        if not plain and UNSURE.search(text):
            return array("i", self.tokenizer.encode(text, add_special_tokens=False).ids).tobytes()
        if self.at_special and self.at_special.search(text):
            parts = self.at_special.split(text)
            return b"".join(array("i", [self.special[p]]).tobytes() if p in self.special else self.encode(p) for p in parts if p)
        known = self.words
        return b"".join([known.get(w) or self.word(w) for w in (PLAIN_WORDS if plain else WORDS).findall(text)])


@lru_cache(maxsize=1)
def tokenizer_of(definition: str) -> WordTokenizer:
    """The tokenizer of a definition, kept by a Python worker from task to task with the words it knows."""
    return WordTokenizer(definition)


def token_pieces(
    docs: DataFrame, definition: str, size: int = SEQUENCE, end_id: int = 0, id: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Tokenize documents and cut those that are longer than a sequence.

    Every document's ids are followed by ``end_id``, so a NULL or empty text
    has one id.  One row per piece: id, ``piece`` from 0, ``start``, ``length``
    and ``tokens`` (the ids as little-endian 32-bit integers).  All pieces of a
    cut document are ``size`` long but the first, which takes the remainder.
    """
    kind = docs.schema[id].dataType.simpleString()
    last = np.array([end_id], dtype="<i4").tobytes()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = tokenizer_of(definition)
        for batch in batches:
            rows: list[tuple[int, int, int, int, bytes]] = []
            for row, t in enumerate(batch.column(1).to_pylist()):
                ids = tokenizer.encode(t or "") + last
                n = len(ids) // 4
                cuts = [0, *range((n - 1) % size + 1, n + 1, size)]
                rows += [(row, k, a, b - a, ids[4 * a : 4 * b]) for k, (a, b) in enumerate(zip(cuts, cuts[1:]))]
            row, piece, start, length, tokens = zip(*rows) if rows else ([],) * 5
            columns = [batch.column(0).take(pa.array(row, pa.int32())), pa.array(piece, pa.int32())]
            columns += [pa.array(start, pa.int64()), pa.array(length, pa.int64()), pa.array(tokens, pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, ["id", "piece", "start", "length", "tokens"])

    schema = f"id {kind}, piece int, start long, length long, tokens binary"
    out = docs.select(F.col(id).alias("id"), F.col(text).alias("text")).mapInArrow(run, schema)
    return out.withColumnRenamed("id", id)


def reduce_lengths(left: Counter[int], size: int) -> list[tuple[int, tuple[int, ...]]]:
    """Fix the sequences of the longest pieces for which one filling dominates all others.

    Works from the longest length down and takes what it fixes out of ``left``.
    A piece's best filling is certain if nothing fits beside it, if one piece
    fills the rest exactly, or if one piece fits and no two do.  Returns
    (number of sequences, lengths in each).
    """
    fixed = []
    present = sorted(n for n, count in left.items() if count)
    for n in reversed(present.copy()):
        while left[n]:
            room = size - n
            at = bisect_left(present, room + 1) - 1
            while at >= 0 and left[present[at]] <= (present[at] == n):
                at -= 1
            if at < 0:
                fixed.append((left[n], (n,)))
                left[n] = 0
                break
            mate = present[at]
            smallest = []
            for m in present[: at + 1]:
                smallest += [m] * min(2, left[m] - (m == n))
                if len(smallest) >= 2:
                    break
            if mate != room and len(smallest) >= 2 and smallest[0] + smallest[1] <= room:
                break
            count = left[n] // 2 if mate == n else min(left[n], left[mate])
            fixed.append((count, (n, mate)))
            left[n] -= count
            left[mate] -= count
        if not left[n]:
            present.remove(n)
    return fixed


def best_fit(left: Mapping[int, int], size: int) -> list[tuple[int, tuple[int, ...]]]:
    """Place pieces, longest first, where the least room stays free; equal sequences are handled as one."""
    rooms: list[int] = []
    open_: dict[int, list[tuple[int, tuple[int, ...]]]] = {}

    def put(room: int, count: int, lengths: tuple[int, ...]) -> None:
        if room not in open_:
            open_[room] = []
            insort(rooms, room)
        open_[room].append((count, lengths))

    for n in sorted((n for n, count in left.items() if count), reverse=True):
        count = left[n]
        while count:
            at = bisect_left(rooms, n)
            if at == len(rooms):
                each = size // n
                if count >= each:
                    put(size - each * n, count // each, (n,) * each)
                if count % each:
                    put(size - count % each * n, 1, (n,) * (count % each))
                break
            room = rooms[at]
            there, lengths = open_[room].pop()
            if not open_[room]:
                del open_[room], rooms[at]
            each = room // n
            full = min(there, count // each)
            if full:
                put(room - each * n, full, (*lengths, *(n,) * each))
                count -= full * each
            if there > full:
                if full == 0:  # fewer pieces than this sequence could take
                    put(room - count * n, 1, (*lengths, *(n,) * count))
                    count, full = 0, 1
                if there > full:
                    put(room, there - full, lengths)
    return [filled for groups in open_.values() for filled in groups]


def places(lengths: Mapping[int, int], size: int) -> pd.DataFrame:
    """Where the pieces of each length go.

    A row says that the pieces numbered from ``rank`` on, up to the next row of
    the same length, go to the sequences from ``sequence`` on, at ``offset``.
    """
    left = Counter({n: int(c) for n, c in lengths.items()})
    patterns = reduce_lengths(left, size) + best_fit(left, size)
    used: Counter[int] = Counter()
    rows, sequence = [], 0
    for count, filling in patterns:
        offset = 0
        for n in filling:
            rows.append((n, used[n], sequence, offset))
            used[n] += count
            offset += n
        sequence += count
    return pd.DataFrame(rows, columns=["length", "rank", "sequence", "offset"], dtype="int64").sort_values(["length", "rank"])


def pack(pieces: DataFrame, size: int = SEQUENCE, length: str = "length", parts: int = 256) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces of at most ``size`` tokens.

    Sequences are filled without gaps from offset 0.  The pieces are written
    to the checkpoint folder once.  Only the number of pieces of each length
    reaches the driver.  To number the pieces of one length, which may be most
    of the table, they are dealt into ``parts`` groups.  An empty table gives
    an empty result.
    """
    ensure_checkpoint_dir(pieces.sparkSession)
    own = pieces.withColumn("_part", F.pmod(F.xxhash64(*pieces.columns), F.lit(parts)).cast("int")).checkpoint()
    sizes = own.groupBy(F.col(length).alias("_length"), "_part").count()
    before = W.partitionBy("_length").orderBy("_part").rowsBetween(W.unboundedPreceding, -1)
    firsts = sizes.select("_length", "_part", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_first"))
    table = places({r["_length"]: r["n"] for r in sizes.groupBy("_length").agg(F.sum("count").alias("n")).collect()}, size)
    keys = table["length"].to_numpy() << 44 | table["rank"].to_numpy()

    @F.pandas_udf("sequence_id long, offset long")
    def place(n: pd.Series, rank: pd.Series) -> pd.DataFrame:
        at = np.searchsorted(keys, n.to_numpy() << 44 | rank.to_numpy(), side="right") - 1
        found = table.iloc[at]
        return pd.DataFrame({"sequence_id": found["sequence"].to_numpy() + rank.to_numpy() - found["rank"].to_numpy(), "offset": found["offset"].to_numpy()})

    within = W.partitionBy(length, "_part").orderBy(*pieces.columns)
    ranked = own.withColumn("_row", F.row_number().over(within)).join(
        firsts, (F.col(length) == F.col("_length")) & (own["_part"] == firsts["_part"])
    )
    placed = ranked.withColumn("_place", place(F.col(length).cast("long"), (F.col("_first") + F.col("_row") - 1).cast("long")))
    return placed.select(*[own[c] for c in pieces.columns], "_place.sequence_id", "_place.offset")


def read_definition(path: str | None = None) -> str:
    """A tokenizer's definition; by default the 50,257-token one in the folder that TOKENIZER_DIR names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as f:
        return f.read()


def pack_documents(docs: DataFrame, definition: str, size: int = SEQUENCE) -> DataFrame:
    """Tokenize, cut and pack documents; tokens are given by their CRC-32, so that only small rows are shuffled."""
    pieces = token_pieces(docs, definition, size)
    return pack(pieces.select("doc_id", "piece", "start", "length", F.crc32("tokens").alias("ids_crc32")), size)


def packed_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The place of every piece of every document in sequences of 2048 tokens."""
    return pack_documents(read_table(spark, sf_dir, "documents"), read_definition())
