"""SentencePiece encoding and decoding for models of the merge (BPE) type.

The encoder gives the same ids as merging the best pair again and again, but
works from left to right: Aho-Corasick finds every vocabulary piece in a word,
the longest one at each place is tried first, and a piece is taken only if
merging it together with the piece before it would give back these two.  A
place from which no piece leads on is marked in a bit field and never tried
again.  Pieces hold word marks only at their start, so words are encoded on
their own and their ids are kept for the next occurrence.
"""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Iterator
from functools import lru_cache
from itertools import groupby

import ahocorasick
import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.sources.tables import read_table

MARK = "▁"
WORDS = re.compile(f"{MARK}*[^{MARK}\n]+|{MARK}+|\n")

# Words and piece pairs remembered by a task; a full table is emptied.
REMEMBERED = 600_000


class PieceCodec:
    """Encoder and decoder of one SentencePiece model of the merge type with byte fallback."""

    def __init__(self, model: bytes):
        vocabulary = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.ids: dict[str, int] = {}
        self.ranks: dict[str, float] = {}  # the smaller, the earlier a merge makes the piece
        self.made_of: dict[str, list[str]] = {}
        self.bytes = [0] * 256
        self.texts: list[bytes] = []
        self.controls: set[int] = set()
        self.automaton = ahocorasick.Automaton()
        for i in range(vocabulary.get_piece_size()):
            piece = vocabulary.id_to_piece(i)
            if vocabulary.is_byte(i):
                self.bytes[int(piece[1:-1], 16)] = i
                self.texts.append(bytes([int(piece[1:-1], 16)]))
            elif vocabulary.is_control(i):
                self.controls.add(i)
                self.texts.append(b"")
            elif vocabulary.is_unknown(i):
                self.texts.append(" ⁇ ".encode())
            else:
                self.ids[piece] = i
                self.ranks[piece] = -vocabulary.get_score(i)
                self.texts.append(piece.replace(MARK, " ").encode())
                self.automaton.add_word(piece, (piece, len(piece) - 1))
        # The next shorter piece that begins a piece, empty if there is none.
        self.shorter = {p: next((p[:n] for n in range(len(p) - 1, 0, -1) if p[:n] in self.ids), "") for p in self.ids}
        self.automaton.make_automaton()
        self.characters = {p for p in self.ids if len(p) == 1}
        self.spaced = {i for p, i in self.ids.items() if p.startswith(MARK)}
        self.pairs: dict[tuple[str, str], bool] = {}
        self.words: dict[str, bytes] = {}

    def merge(self, text: str, parts_left: int = 1) -> list[str]:
        """Pieces of a short text by merging the best-scored pair, the leftmost of equals, while more are left."""
        parts = list(text)
        while len(parts) > parts_left:
            scored = [(r, i) for i in range(len(parts) - 1) if (r := self.ranks.get(parts[i] + parts[i + 1])) is not None]
            if not scored:
                break
            i = min(scored)[1]
            parts[i : i + 2] = [parts[i] + parts[i + 1]]
        return parts

    def halves(self, piece: str) -> list[str]:
        """The two pieces whose merge makes ``piece``."""
        known = self.made_of.get(piece)
        if known is None:
            known = self.made_of[piece] = self.merge(piece, 2)
        return known

    def compatible(self, left: str, right: str) -> bool:
        """Whether merging both pieces' text anew gives these two pieces.

        The merges are undone from the last to the first.  If the parts that
        met at the border at some time make a piece of an earlier rank than
        the merge that took one of them away, they would have merged instead.
        Of equal ranks the leftmost merge comes first.
        """
        known = self.pairs.get((left, right))
        if known is not None:
            return known
        ranks, a, b, before, good = self.ranks, left, right, float("inf"), True
        while True:
            met = ranks.get(a + b)
            if met is not None and met < before:
                good = False
                break
            if len(a) == len(b) == 1:
                break
            if len(b) == 1 or len(a) > 1 and ranks[a] > ranks[b]:
                before = ranks[a]
                a = self.halves(a)[1]
            else:
                before = ranks[b] + 0.5
                b = self.halves(b)[0]
        if len(self.pairs) >= REMEMBERED:
            self.pairs.clear()
        self.pairs[left, right] = good
        return good

    def split(self, text: str) -> list[str]:
        """Pieces of a text whose characters are all in the vocabulary."""
        longest = [""] * len(text)
        for end, (piece, reach) in self.automaton.iter(text):
            longest[end - reach] = piece  # longer pieces end, and so come, later
        taken: list[str] = []
        at, size, failed, pairs = 0, len(text), 0, self.pairs
        piece = longest[0]
        while True:
            end = at + len(piece)
            if not failed >> end & 1:
                good = not taken or pairs.get((taken[-1], piece))
                if good is None:
                    good = self.compatible(taken[-1], piece)
                if good:
                    taken.append(piece)
                    if end == size:
                        return taken
                    at, piece = end, longest[end]
                    continue
            piece = self.shorter[piece]
            while not piece:
                failed |= 1 << at
                piece = taken.pop()
                at -= len(piece)
                piece = self.shorter[piece]

    def word(self, word: str) -> bytes:
        """Ids of one word as 32-bit integers; characters that the vocabulary lacks become their bytes."""
        if self.characters.issuperset(word):
            return array("i", [self.ids[p] for p in self.split(word)]).tobytes()
        ids: list[int] = []
        for known, run in groupby(word, self.characters.__contains__):
            run = "".join(run)
            ids += [self.ids[p] for p in self.split(run)] if known else [self.bytes[b] for b in run.encode()]
        return array("i", ids).tobytes()

    def encode(self, text: str) -> np.ndarray:
        """Ids of a text, without begin and end ids."""
        if not text:
            return np.empty(0, dtype=np.int32)
        words = WORDS.findall(MARK + text.replace(" ", MARK))
        known = self.words
        try:
            return np.frombuffer(b"".join([known[w] for w in words]), dtype=np.int32)
        except KeyError:
            if len(known) >= REMEMBERED:
                known.clear()
            parts = []
            for w in words:
                ids = known.get(w)
                if ids is None:
                    ids = self.word(w)
                    if len(w) <= 64:
                        known[w] = ids
                parts.append(ids)
            return np.frombuffer(b"".join(parts), dtype=np.int32)

    def decode(self, ids: list[int]) -> str:
        """The text of a list of ids, without the space that encoding puts first."""
        first = next((i for i in ids if i not in self.controls), None)
        data = b"".join(map(self.texts.__getitem__, ids))
        if first in self.spaced:
            data = data[1:]
        return data.decode("utf-8", "replace")


@lru_cache(maxsize=1)
def codec_of(model: bytes) -> PieceCodec:
    """The codec of a model, kept by a Python worker from task to task with the words it knows."""
    return PieceCodec(model)


def encode_documents(docs: DataFrame, model: bytes, id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per input row: its id, ``ids`` (all piece ids) and ``decoded`` (their text).

    A NULL or empty text has no ids and decodes to the empty text.  Texts are
    encoded whole, whatever their length; repeated rows and NULL ids are rows
    like any other, and further columns are ignored.
    """
    kind = docs.schema[id].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = codec_of(model)
        for batch in batches:
            ids = [codec.encode(t or "") for t in batch.column(1).to_pylist()]
            ends = np.cumsum([0, *map(len, ids)], dtype=np.int32)
            values = np.concatenate(ids) if ids else np.empty(0, dtype=np.int32)
            decoded = [codec.decode(x.tolist()) for x in ids]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.ListArray.from_arrays(pa.array(ends), pa.array(values)), pa.array(decoded, pa.string())],
                ["id", "ids", "decoded"],
            )

    out = docs.select(F.col(id).alias("id"), F.col(text).alias("text")).mapInArrow(run, f"id {kind}, ids array<int>, decoded string")
    return out.withColumnRenamed("id", id)


def encoded_documents(spark: SparkSession, sf_dir: str, model: str | None = None) -> DataFrame:
    """Token counts and digests of every document's piece ids and of the text decoded from them.

    ``model`` is the path of a SentencePiece model; by default the 32,000-piece
    model in the folder that the environment variable TOKENIZER_DIR names.
    """
    with open(model or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as f:
        done = encode_documents(read_table(spark, sf_dir, "documents"), f.read())
    return done.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(",", F.col("ids").cast("array<string>")).cast("binary"), 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"),
    )
