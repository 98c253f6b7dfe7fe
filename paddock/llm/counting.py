"""Counting a byte-level BPE tokenizer's tokens without making them.

The tokenizer is compiled into two deterministic transducers.  The first reads
characters and marks where its words begin; it has eight states, so the map
that a stretch of text makes of them is a row of eight numbers, and the maps of
all stretches are composed by a parallel prefix scan.  The second reads the
bytes of a word; each of its transitions is annotated with the number of tokens
that it adds to (or takes from) the count so far.  It is compiled as far as the
texts need it.  Both run over thousands of stretches at the same time.
"""

from __future__ import annotations

import json
from collections.abc import Sequence
from functools import lru_cache

import numpy as np
import pandas as pd
import regex
import tokenizers
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.llm.packing import read_definition
from paddock.sources.tables import read_table

SLICE = 1 << 21  # characters that are worked on at a time
STRETCH = 256  # length of the stretches that run side by side
REMEMBERED = 1_500_000  # transitions kept from one batch of texts to the next

# What a character is to the splitter.  The last four look ahead: an apostrophe with one or two letters
# that end a contraction, and white space before a character that isn't white space.
LETTER, DIGIT, OTHER, SPACE_RUN, SHORT, LONG, BLANK, BREAK = range(8)
UNSEEN = 255
FREE = np.uint64(0xFFFFFFFFFFFFFFFF)  # a slot without an entry

# States of the splitter: at the end of a word, in a word of letters, digits, others or white space,
# after a blank that the next word begins with, and one or two letters before the end of a contraction.
DONE, LETTERS, DIGITS, OTHERS, SPACES, AHEAD, ONE_MORE, TWO_MORE = range(8)


def splitter() -> tuple[np.ndarray, np.ndarray]:
    """The next state and whether a word begins, for every symbol and state.

    Symbols from 8 on are the same characters at the start of a text.
    """
    goes = np.empty((16, 8), dtype=np.uint8)
    begins = np.ones((16, 8), dtype=bool)
    alone = {LETTER: LETTERS, DIGIT: DIGITS, OTHER: OTHERS, SPACE_RUN: SPACES, SHORT: ONE_MORE, LONG: TWO_MORE, BLANK: AHEAD, BREAK: DONE}
    for symbol, state in alone.items():
        goes[[symbol, symbol + 8]] = state
    joined = [(LETTER, LETTERS, LETTERS), (DIGIT, DIGITS, DIGITS), (SPACE_RUN, SPACES, SPACES), (LETTER, ONE_MORE, DONE), (LETTER, TWO_MORE, ONE_MORE)]
    joined += [(symbol, state, OTHERS) for symbol in (OTHER, SHORT, LONG) for state in (OTHERS, AHEAD)]
    for symbol, state, then in [*joined, (LETTER, AHEAD, LETTERS), (DIGIT, AHEAD, DIGITS)]:
        goes[symbol, state], begins[symbol, state] = then, False
    return goes, begins


def compose(maps: np.ndarray) -> np.ndarray:
    """The maps of all first ``n`` stretches together, for every ``n``, by a parallel prefix scan."""
    maps, reach = maps.copy(), 1
    while reach < len(maps):
        maps[reach:] = np.take_along_axis(maps[reach:], maps[:-reach], axis=1)
        reach *= 2
    return maps


class TokenCounter:
    """Counts the tokens that a byte-level BPE tokenizer makes of texts."""

    def __init__(self, definition: str):
        self.tokenizer = tokenizers.Tokenizer.from_str(definition)
        parts = json.loads(definition)
        before = parts["pre_tokenizer"] or {}
        if parts["model"]["type"] != "BPE" or before.get("type") != "ByteLevel" or before.get("add_prefix_space") or parts["normalizer"]:
            raise ValueError("only byte-level BPE tokenizers without a normalizer or a prefix can be compiled")
        special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.special = regex.compile("|".join(map(regex.escape, special))) if special else None
        self.vocabulary = {t: i for t, i in parts["model"]["vocab"].items() if t not in special}
        self.tokens = {i: t for t, i in self.vocabulary.items()}
        self.begun = {t[:n] for t in self.vocabulary for n in range(1, len(t))}  # what a token can begin with
        # The vocabulary writes bytes as characters: printable ones as themselves, the others from 256 on.
        printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
        hidden = iter(range(256, 512))
        self.symbols = [chr(b if b in printable else next(hidden)) for b in range(256)]
        self.goes, self.begins = splitter()
        self.kinds = np.full(0x110000, UNSEEN, dtype=np.uint8)
        self.pairs: dict[tuple[int, int], bool] = {}
        self.tails: dict[str, list[str]] = {}
        self.shared: dict[tuple[int, int], tuple[int, int]] = {}  # equal parts of states are kept once
        self.forget()

    # -- the transducer of words

    def forget(self) -> None:
        """Start again from the state at the beginning of a word, number 0."""
        self.states: list[tuple[str, tuple[tuple[int, int], ...]]] = [("", ((-1, 0),))]
        self.numbers = {self.states[0]: 0}
        self.made = 0
        self.table = np.full(1 << 16, FREE, dtype=np.uint64)

    def fits(self, last: int, token: int) -> bool:
        """Whether the tokenizer leaves two tokens side by side as they are; -1 is the beginning of a word."""
        known = self.pairs.get((last, token))
        if known is None:
            tokens = [t for t in (last, token) if t >= 0]
            made = self.tokenizer.model.tokenize("".join(self.tokens[t] for t in tokens))
            known = self.pairs[last, token] = [t.id for t in made] == tokens
        return known

    def transition(self, state: int, byte: int) -> tuple[int, int]:
        """The state after one more byte of a word, and the change in its number of tokens.

        A state knows what of the word a token could begin with (``open``), and
        for each place where such a token would start, the last token before it
        and how many tokens fewer there are up to it.
        """
        open_, starts = self.states[state]
        if open_ not in self.tails:
            self.tails[open_] = [open_[n:] for n in range(len(open_)) if open_[n:] in self.begun] + [""]
        gained, token, longest, kept = None, -1, "", []
        for tail, (last, fewer) in zip(self.tails[open_], starts):
            text = tail + self.symbols[byte]
            if gained is None and text in self.vocabulary and self.fits(last, self.vocabulary[text]):
                gained, token = fewer + 1, self.vocabulary[text]
            if text in self.begun:
                longest = longest or text
                kept.append((last, fewer))
        if gained is None:
            raise ValueError("the tokenizer's merges don't cover every byte")
        before = [(last, fewer - gained) for last, fewer in kept] + [(token, 0)]
        then = (longest, tuple([self.shared.setdefault(b, b) for b in before]))
        if then not in self.numbers:
            self.numbers[then] = len(self.states)
            self.states.append(then)
        return self.numbers[then], gained

    def slots(self, keys: np.ndarray) -> np.ndarray:
        return (keys * np.uint32(2654435769)) >> np.uint32(33 - len(self.table).bit_length())

    def compile(self, keys: np.ndarray) -> None:
        """Add transitions, given as state * 256 + byte, to the hash table."""
        entries = []
        for key in keys.tolist():
            state, gained = self.transition(key >> 8, key & 255)
            entries.append(key << 32 | state << 8 | gained + 128)
        self.made += len(entries)
        new = np.array(entries, dtype=np.uint64)
        if self.made * 2 > len(self.table):
            old = self.table[self.table != FREE]
            self.table = np.full(1 << (self.made * 3).bit_length(), FREE, dtype=np.uint64)
            new = np.concatenate([old, new])
        slot = self.slots((new >> np.uint64(32)).astype(np.uint32)).astype(np.int64)
        while len(new):
            free = np.flatnonzero(self.table[slot] == FREE)
            self.table[slot[free]] = new[free]  # of several with one slot, the last stays
            left = self.table[slot] != new
            new, slot = new[left], (slot[left] + 1) % len(self.table)

    def entries(self, keys: np.ndarray) -> np.ndarray:
        """The table's entries for transitions, compiled if they are new."""
        slot = self.slots(keys)
        found = self.table[slot]
        wrong = np.flatnonzero((found >> np.uint64(32)).astype(np.uint32) != keys)
        while len(wrong):
            missing = wrong[found[wrong] == FREE]
            if len(missing):
                self.compile(np.unique(keys[missing]))
                found[wrong] = self.entries(keys[wrong])
                break
            slot[wrong] = (slot[wrong] + np.uint32(1)) & np.uint32(len(self.table) - 1)
            found[wrong] = self.table[slot[wrong]]
            wrong = wrong[(found[wrong] >> np.uint64(32)).astype(np.uint32) != keys[wrong]]
        return found

    def step(self, state: np.ndarray, byte: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Next states and changes of the count, for many words at the same time."""
        low = self.entries(state << np.uint32(8) | byte).astype(np.uint32)
        return low >> np.uint32(8), (low & np.uint32(255)).astype(np.int16) - np.int16(128)

    def run(self, data: np.ndarray, fresh: np.ndarray, begin: np.ndarray, end: np.ndarray, state: np.ndarray, gained: np.ndarray) -> np.ndarray:
        """Read the stretches ``[begin, end)`` from the given states on; fills ``gained`` and returns the last states."""
        order = np.argsort(begin - end, kind="stable")  # the longest first, so that those still running lie together
        at, length, state = begin[order], (end - begin)[order], state[order]
        for n in range(int(length[0]) if len(length) else 0):
            running = int(np.searchsorted(-length, -n, side="left"))
            here = at[:running] + n
            state[:running], gained[here] = self.step(state[:running] * ~fresh[here], data[here].astype(np.uint32))
        out = np.empty_like(state)
        out[order] = state
        return out

    def count_words(self, data: np.ndarray, fresh: np.ndarray, state: int) -> tuple[np.ndarray, int]:
        """The change of the count at every byte, and the state after the last one.

        ``fresh`` marks the first bytes of words; the text before has ended in
        ``state``.  Stretches begin with a word where they can.  One inside a
        long word is read from the state it is expected to be entered in, and
        again if the stretch before it turns out to end in another one.
        """
        gained = np.zeros(len(data), dtype=np.int16)
        words = np.append(np.flatnonzero(fresh), len(data))
        grid = np.arange(0, len(data), STRETCH)
        first = words[np.searchsorted(words, grid)]
        begin = np.where(first < grid + STRETCH, np.minimum(first, len(data)), grid)
        begin[0] = 0
        begin = begin[begin < len(data)]
        end = np.append(begin[1:], len(data))
        entered = np.zeros(len(begin), dtype=np.uint32)
        entered[0] = state
        left = self.run(data, fresh, begin, end, entered, gained)
        while True:
            before = np.concatenate([np.array([state], dtype=np.uint32), left[:-1]])
            again = np.flatnonzero((before != entered) & ~fresh[begin])
            if not len(again):
                return gained, int(left[-1])
            entered[again] = before[again]
            left[again] = self.run(data, fresh, begin[again], end[again], entered[again], gained)

    # -- the transducer that finds words

    def kind(self, character: str) -> int:
        """A character's class, as the tokenizer's own way to split texts shows it."""
        split = self.tokenizer.pre_tokenizer.pre_tokenize_str
        return next((k for k, c in ((LETTER, "a"), (DIGIT, "1"), (OTHER, "!")) if len(split(c + character)) == 1), SPACE_RUN)

    def word_starts(self, text: str, size: int, first: np.ndarray, state: int) -> tuple[np.ndarray, int]:
        """Which of the first ``size`` characters begin a word, and the state after them.

        ``first`` marks where texts begin; what follows the ``size`` characters
        is only looked at to tell how they go on.
        """
        chars = np.frombuffer(text.encode("utf-32-le"), dtype=np.uint32)
        kinds = self.kinds[chars]
        if (kinds == UNSEEN).any():
            for c in np.unique(chars[kinds == UNSEEN]).tolist():
                self.kinds[c] = self.kind(chr(c))
            kinds = self.kinds[chars]
        ahead = np.concatenate([chars[1:], np.zeros(3, dtype=np.uint32)])
        follows = np.append(~first[1:], False)  # whether the next character is of the same text
        blank = kinds == SPACE_RUN
        symbols = kinds.copy()
        before_word = blank & follows & ~np.append(blank[1:], True)
        symbols[before_word] = np.where(chars[before_word] == 0x20, BLANK, BREAK)
        quotes = np.flatnonzero((chars == 0x27) & follows)
        one, two = ahead[quotes], ahead[quotes + 1] * np.append(follows, False)[quotes + 1]
        is_ = lambda c, letters: np.isin(c, np.frombuffer(letters.encode("utf-32-le"), dtype=np.uint32))
        symbols[quotes[is_(one, "stmd")]] = SHORT
        symbols[quotes[(is_(one, "rv") & is_(two, "e")) | (is_(one, "l") & is_(two, "l"))]] = LONG
        symbols = (symbols + np.uint8(8) * first)[:size]

        lanes = -(-size // STRETCH)
        grid = np.full(lanes * STRETCH, SPACE_RUN, dtype=np.uint8)
        grid[:size] = symbols
        grid = np.ascontiguousarray(grid.reshape(lanes, STRETCH).T)
        # All states go to one at white space, so a stretch's map is made from its last white space on.
        settled = (self.goes == self.goes[:, :1]).all(axis=1)[grid[::-1]]
        from_end = np.where(settled.any(axis=0), settled.argmax(axis=0) + 1, STRETCH)
        maps = np.tile(np.arange(8, dtype=np.uint8), (lanes, 1))
        for n in range(int(from_end.max()), 0, -1):
            running = np.flatnonzero(from_end >= n)
            maps[running] = self.goes[grid[STRETCH - n, running, None], maps[running]]
        state_at = np.append(state, compose(maps)[:-1, state]).astype(np.uint8)
        begins = np.empty((STRETCH, lanes), dtype=bool)
        for n, row in enumerate(grid):
            begins[n] = self.begins[row, state_at]
            state_at = self.goes[row, state_at]
            if n == (size - 1) % STRETCH:
                last = int(state_at[-1])
        return begins.T.ravel()[:size], last

    def count(self, texts: Sequence[str]) -> np.ndarray:
        """The number of tokens of each text, as the tokenizer's ``encode`` without special tokens gives them."""
        if self.made > REMEMBERED:
            self.forget()
        total = np.zeros(len(texts), dtype=np.int64)
        parts, owner = [], []
        for i, text in enumerate(texts):
            pieces = [text]
            if self.special and self.special.search(text):
                pieces = self.special.split(text)
                total[i] = len(pieces) - 1
            parts += pieces
            owner += [i] * len(pieces)
        sizes = np.array([len(p) for p in parts], dtype=np.int64)
        owners = np.array(owner, dtype=np.int64)[sizes > 0]
        starts = (np.cumsum(sizes) - sizes)[sizes > 0]
        joined = "".join(parts)
        split, inside = DONE, 0
        for at in range(0, len(joined), SLICE):
            text = joined[at : at + SLICE + 3]
            size = min(SLICE, len(joined) - at)
            here = slice(*np.searchsorted(starts, [at, at + len(text)]))
            first = np.zeros(len(text), dtype=bool)
            first[starts[here] - at] = True
            begins, split = self.word_starts(text, size, first, split)
            data = np.frombuffer(text[:size].encode(), dtype=np.uint8)
            places = np.flatnonzero(data & 0xC0 != 0x80)  # the first byte of every character
            fresh = np.zeros(len(data), dtype=bool)
            fresh[places[begins]] = True
            gained, inside = self.count_words(data, fresh, inside)
            # The first text may have begun in an earlier slice.
            text_numbers = np.arange(np.searchsorted(starts, at, side="right") - 1, np.searchsorted(starts, at + size))
            edges = places[np.maximum(starts[text_numbers] - at, 0)]
            np.add.at(total, owners[text_numbers], np.add.reduceat(gained, edges, dtype=np.int64))
        return total


@lru_cache(maxsize=1)
def counter_of(definition: str) -> TokenCounter:
    """The compiled tokenizer of a definition, kept by a Python worker from task to task."""
    return TokenCounter(definition)


def count_tokens(docs: DataFrame, definition: str, text: str = "text") -> DataFrame:
    """All rows and columns of ``docs`` with ``n_tokens`` added, or replaced.

    Whole texts are counted, as the tokenizer's library would encode them
    without adding special tokens; their strings inside a text count as one.  A
    NULL or empty text has no tokens.  Rows are independent, so repeated ones,
    and an empty table, need no care.
    """

    @F.pandas_udf("long")
    def count(texts: pd.Series) -> pd.Series:
        return pd.Series(counter_of(definition).count(texts.fillna("").tolist()), dtype="int64")

    return docs.withColumn("n_tokens", count(F.col(text)))


def document_token_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The size of every document in bytes and tokens, and whether it has more than 1024 tokens."""
    docs = read_table(spark, sf_dir, "documents").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    counted = count_tokens(docs, read_definition())
    return counted.select("doc_id", F.octet_length("text").cast("long").alias("n_bytes"), "n_tokens", (F.col("n_tokens") > 1024).alias("over_limit"))
