"""Collocations: phrases whose words stand together far more often than chance would have it.

Phrases are counted exactly, shorter ones first.  A phrase can only be frequent
if both shorter ones inside it are, so each pass counts just those; a bitmap of
fixed size tells the tasks which are.  A task counts in a HAT-trie: phrases lie
in hash containers under a shallow trie of word numbers, and a container that
grows too large bursts into one for each next word.  When the trie is full, its
largest subtrees leave it whole, each as a sorted run, and Spark adds up the
runs of all tasks.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from paddock.llm import rolling
from paddock.operators.sinks import stored
from paddock.sources.tables import read_table

UNKNOWN = "und"
PAUSES = b".,;:!?\n\x0b\x0c\r"  # no phrase goes across one
LOWER = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ\t" + PAUSES, b"abcdefghijklmnopqrstuvwxyz " + b"." * len(PAUSES))

IN_WORD = np.ones(256, dtype=np.int8)
IN_WORD[[ord(" "), ord(".")]] = 0

BITS = 26  # the bitmap has 2**BITS bits, 8 MB
GROUP = 1 << 21  # bytes of text that are split together
BURST = 4096  # phrases in one container
FULL = 500_000  # phrases in a task's trie
ROWS = 1 << 16


class PhraseTrie:
    """Counts of keys made of 4-byte numbers."""

    def __init__(self):
        self.containers: dict[bytes, dict[bytes, int] | None] = {}  # by the numbers that lead to them; None has burst
        self.size = 0

    def add(self, keys: list[bytes], counts: list[int]) -> None:
        for key, count in zip(keys, counts):
            depth = 4
            while (container := self.containers.get(key[:depth], self)) is None:
                depth += 4
            if container is self:
                container = self.containers[key[:depth]] = {}
            rest = key[depth:]
            seen = container.get(rest)
            if seen is not None:
                container[rest] = seen + count
                continue
            container[rest] = count
            self.size += 1
            if len(container) > BURST and len(rest) > 4:
                self.containers[key[:depth]] = None
                for k, n in container.items():
                    self.containers.setdefault(key[:depth] + k[:4], {})[k[4:]] = n

    def spill(self, left: int) -> Iterator[tuple[list[bytes], list[int]]]:
        """Take out the largest containers until at most ``left`` phrases are there; keys and counts of each."""
        for prefix in sorted((p for p, c in self.containers.items() if c), key=lambda p: -len(self.containers[p])):
            if self.size <= left:
                return
            container = self.containers.pop(prefix)
            self.size -= len(container)
            yield [prefix + rest for rest in container], list(container.values())


def phrase_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """A hash for each ``size`` neighbouring values along the last axis."""
    n = max(words.shape[-1] - size + 1, 0)
    total = np.zeros((*words.shape[:-1], n), dtype=np.uint64)
    for i in range(size):
        total = total * np.uint64(rolling.BASE) + words[..., i : n + i]
    return rolling.mix(total)


def different(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> pa.DictionaryArray:
    """The strings ``[start, end)`` of a text, each as its number among the different ones."""
    sizes = end - start
    ends = np.cumsum(sizes)
    letters = data[np.repeat(start - ends + sizes, sizes) + np.arange(sizes.sum())]
    places = np.concatenate([[0], ends]).astype(np.int32)
    return pa.BinaryArray.from_buffers(pa.binary(), len(start), [None, pa.py_buffer(places), pa.py_buffer(letters)]).dictionary_encode()


class PhraseCounter:
    """Counts the phrases of ``size`` words in a task's texts; ``known`` is the bitmap of frequent ones with a word less."""

    def __init__(self, size: int, known: np.ndarray | None):
        self.size, self.known = size, known
        self.trie = PhraseTrie()
        self.numbers: dict[bytes, int] = {}
        self.names: list[bytes] = []

    def number(self, words: list[bytes]) -> np.ndarray:
        """The task's number of each of some different words."""
        found = np.array([self.numbers.setdefault(w, len(self.numbers)) for w in words], dtype=np.int32)
        new = [w for w, i in zip(words, found.tolist()) if i >= len(self.names)]
        self.names += new
        return found

    def add(self, lang: str, texts: list[bytes]) -> None:
        """Count the phrases of some texts of one language."""
        data = np.frombuffer(b".".join(texts).translate(LOWER), dtype=np.uint8)
        edges = np.flatnonzero(np.diff(IN_WORD[data], prepend=np.int8(0), append=np.int8(0)))
        start, end = edges[::2], edges[1::2]
        own = self.number([b"lang " + lang.encode()])[0]  # no word has a blank in it
        n = max(len(start) - self.size + 1, 0)
        piece = np.searchsorted(np.flatnonzero(data == ord(".")), start)
        wanted = piece[self.size - 1 :] == piece[:n]
        if self.known is not None and n:
            words = rolling.stretches(rolling.prefixes(rolling.BYTE_VALUES[data]), start, end)
            bit = (phrase_hashes(words, self.size - 1) ^ lang_hash(lang)) >> np.uint64(64 - BITS)
            frequent = self.known[bit >> np.uint64(3)] >> (bit & np.uint64(7)).astype(np.uint8) & 1 > 0
            wanted &= frequent[:n] & frequent[1 : n + 1]
        at = np.flatnonzero(wanted)
        if not len(at):
            return
        used = np.zeros(len(start), dtype=bool)
        for i in range(self.size):
            used[at + i] = True
        words = different(data, start[used], end[used])
        numbers = np.empty(len(start), dtype=np.int32)
        numbers[used] = self.number(words.dictionary.to_pylist())[words.indices.to_numpy()]
        node = numbers[at].astype(np.int64)
        for i in range(1, self.size - 1):  # nodes are numbered anew for each word, so that two numbers fit 64 bits
            node = np.unique(node << 32 | numbers[at + i], return_inverse=True)[1]
        if self.size > 1:
            node = node << 32 | numbers[at + self.size - 1]
        _, first, count = np.unique(node, return_index=True, return_counts=True)
        keys = np.empty((len(first), self.size + 1), dtype=np.int32)
        keys[:, 0] = own
        keys[:, 1:] = numbers[at[first][:, None] + np.arange(self.size)]
        data, width = keys.tobytes(), keys.shape[1] * 4
        self.trie.add([data[i : i + width] for i in range(0, len(data), width)], count.tolist())

    def spill(self, left: int) -> Iterator[pa.RecordBatch]:
        """Rows of the phrases that leave the trie, in order within a container: the phrase with its language, and n."""
        rows: list[tuple[bytes, int]] = []
        for keys, counts in self.trie.spill(left):
            numbers = np.frombuffer(b"".join(keys), dtype=np.int32).reshape(len(keys), -1)
            names = self.names
            phrases = [b" ".join([names[i] for i in row]) for row in numbers[:, 1:].tolist()]
            rows += sorted((phrase + b"\n" + names[i][5:], n) for phrase, i, n in zip(phrases, numbers[:, 0].tolist(), counts))
            if len(rows) >= ROWS:
                yield batch_of(rows)
                rows = []
        if rows:
            yield batch_of(rows)


def batch_of(rows: list[tuple[bytes, int]]) -> pa.RecordBatch:
    key, n = zip(*rows)
    return pa.RecordBatch.from_arrays([pa.array(key, pa.binary()).cast(pa.string()), pa.array(n, pa.int64())], ["key", "n"])


def count_phrases(docs: DataFrame, size: int, known: np.ndarray | None) -> DataFrame:
    """lang, phrase and n of all phrases of ``size`` words that may be frequent."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = PhraseCounter(size, known)
        waiting: dict[str, list[bytes]] = {}
        held = 0
        for batch in batches:
            for lang, value in zip(batch.column(0), batch.column(1).cast(pa.binary())):
                text = value.as_py()
                waiting.setdefault(lang.as_py(), []).append(text)
                held += len(text)
                if held >= GROUP:
                    for name, texts in waiting.items():
                        counter.add(name, texts)
                    waiting, held = {}, 0
                    if counter.trie.size > FULL:
                        yield from counter.spill(FULL // 2)
        for name, texts in waiting.items():
            counter.add(name, texts)
        yield from counter.spill(0)
        pa.default_memory_pool().release_unused()

    # One string takes less room in the shuffle than two.  No phrase has a line break in it, so the first one ends it.
    counts = docs.mapInArrow(run, "key string, n long").groupBy("key").agg(F.sum("n").alias("n"))
    return counts.select(F.expr("substr(key, instr(key, '\n') + 1)").alias("lang"), F.substring_index("key", "\n", 1).alias("phrase"), "n")


def lang_hash(lang: str) -> np.uint64:
    """A hash that tells languages apart, whatever characters their names have."""
    return rolling.word_hashes(np.frombuffer(b"lang" + lang.encode().hex().encode(), dtype=np.uint8))[0]


def bitmap(phrases: DataFrame, size: int) -> np.ndarray:
    """The bitmap in which the bits of phrases of ``size`` words are set; no more than that reaches the driver."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                langs = batch.column(0).dictionary_encode()
                own = np.array([lang_hash(name) for name in langs.dictionary.to_pylist()])[langs.indices.to_numpy()]
                text = " ".join(batch.column(1).to_pylist()).encode()
                data = np.frombuffer(text, dtype=np.uint8)
                edges = np.flatnonzero(np.diff(IN_WORD[data], prepend=np.int8(0), append=np.int8(0)))
                words = rolling.stretches(rolling.prefixes(rolling.BYTE_VALUES[data]), edges[::2], edges[1::2])
                bits = (phrase_hashes(words.reshape(-1, size), size)[:, 0] ^ own) >> np.uint64(64 - BITS)
                yield pa.RecordBatch.from_arrays([pa.array(bits.astype(np.int64))], ["bit"])

    place = F.col("bit") + 1  # Spark counts these from 1
    phrases = phrases.select("lang", "phrase").mapInArrow(run, "bit long")
    parts = phrases.groupBy(F.bitmap_bucket_number(place).alias("part")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("bits"))
    out = np.zeros(1 << BITS - 3, dtype=np.uint8)
    for r in parts.collect():
        bits = np.frombuffer(r["bits"], dtype=np.uint8)
        out[(r["part"] - 1) * len(bits) :][: len(bits)] = bits
    return out


def mine_phrases(
    docs: DataFrame, longest: int = 5, least: int = 100, top: int = 2000, text: str = "text", lang: str = "lang"
) -> DataFrame:
    """Each language's ``top`` phrases of 2 to ``longest`` words by how much their parts attract each other.

    Words are separated by blanks and tabs, in lower case (A-Z only); phrases
    don't go across punctuation or line breaks.  A phrase is a candidate if it
    occurs ``a >= least`` times.  Cut in two, its parts occur ``l`` and ``r``
    times; with ``n`` words in the language, the cut has the score
    ``1000 * a * n / (l * r)``, rounded down, and a phrase the score of its
    lowest cut, the first one on a tie.  A candidate that only occurs inside a
    longer one is left out.

    Returns lang, rank, phrase, a, l, r, n and score.  Ties go to the more
    frequent phrase, then to the first in byte order.  A NULL language counts
    as ``und``; rows with a NULL text, and an empty table, have no phrases.
    Repeated rows count each time; further columns are ignored.
    """
    source = docs.select(F.coalesce(lang, F.lit(UNKNOWN)).alias("lang"), F.col(text).alias("text")).where("text is not null")
    words = stored(count_phrases(source, 1, None), "words")
    totals = words.groupBy("lang").agg(F.sum("n").alias("total"))
    levels = [words.where(F.col("n") >= least)]
    for size in range(2, longest + 1):
        known = bitmap(levels[-1], size - 1)
        if not known.any():
            break
        levels.append(stored(count_phrases(source, size, known).where(F.col("n") >= least), f"phrases{size}"))
    frequent = reduce(DataFrame.unionByName, [d.select("lang", "phrase", "n", F.lit(i + 1).alias("words")) for i, d in enumerate(levels)])
    candidates = frequent.where("words > 1").withColumnRenamed("n", "a")

    without_first = F.expr("substr(phrase, instr(phrase, ' ') + 1)")
    without_last = F.expr("substring_index(phrase, ' ', words - 1)")
    inside = candidates.where("words > 2").select("lang", F.explode(F.array(without_first, without_last)).alias("phrase"), "a")
    inside = inside.groupBy("lang", "phrase").agg(F.max("a").alias("longer"))
    open_ = candidates.join(inside, ["lang", "phrase"], "left").where("longer is null or longer < a")

    cuts = open_.select("lang", "phrase", "a", F.explode(F.expr("sequence(1, words - 1)")).alias("k"))
    cuts = cuts.withColumn("first", F.expr("substring_index(phrase, ' ', k)")).withColumn("rest", F.expr("substr(phrase, length(first) + 2)"))
    part = lambda name, count: frequent.select("lang", F.col("phrase").alias(name), F.col("n").alias(count))
    cuts = cuts.join(part("first", "l"), ["lang", "first"]).join(part("rest", "r"), ["lang", "rest"]).join(totals, "lang")
    score = F.expr("(1000 * cast(a as decimal(16,0)) * cast(total as decimal(16,0))) div (cast(l as decimal(18,0)) * cast(r as decimal(18,0)))")
    scored = cuts.withColumn("score", score).groupBy("lang", "phrase", "a", "total").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))
    order = W.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
    ranked = scored.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    return ranked.select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "cut.l", "cut.r", F.col("total").alias("n"), "cut.score")


def document_phrases(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The 2000 strongest collocations of each language in the documents."""
    return mine_phrases(read_table(spark, sf_dir, "documents"))
