"""SentencePiece codec and best-fit packing against the tokenizer libraries."""

import math
import os
import random
from collections import Counter, defaultdict

import numpy as np
import sentencepiece
import tokenizers

from paddock.llm.packing import WordTokenizer, best_fit, pack, places, read_definition, reduce_lengths, token_pieces
from paddock.llm.pieces import PieceCodec, encode_documents

# Made up for the test: fragments that meet in odd ways when joined at random.
BITS = [
    "a", "b", " ", "  ", "\n", "\t", "\r", "é", "ß", "中", "▁", "<s>", "<|endoftext|>", "😀", "ing", "the", "'s", "'", "0", "12", "½",
    ".", "...", "　", "\x00", "\x1c", "\x85", "ﬁ", "fi", "AAAA", "don't",
]


def odd_texts(n, seed=3):
    rng = random.Random(seed)
    texts = ["".join(rng.choices(BITS, k=rng.randrange(40))) for _ in range(n)]
    return [*texts, "", "a" * 5000, " " * 3000, "=-" * 2000, "word " * 9000]


def model():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as f:
        return f.read()


def test_pieces_equal_the_library():
    codec, library = PieceCodec(model()), sentencepiece.SentencePieceProcessor(model_proto=model())
    for text in odd_texts(1500):
        ids = library.encode(text)
        assert codec.encode(text).tolist() == ids, text[:80]
        assert codec.decode(ids) == library.decode(ids), text[:80]


def test_encoded_table(spark):
    rows = [(1, "ab  c", "x"), (1, "ab  c", "x"), (None, None, "x"), (2, "", "x"), (3, "ab " * 20000, "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, ids string")
    got = encode_documents(docs, model()).collect()
    assert Counter((r.doc_id, r.decoded) for r in got) == Counter((i, t or "") for i, t, _ in rows)
    assert {len(r.ids) for r in got if not r.decoded} == {0}
    assert encode_documents(docs.limit(0), model()).count() == 0


def test_word_tokenizer_equals_the_library():
    own, library = WordTokenizer(read_definition()), tokenizers.Tokenizer.from_str(read_definition())
    for text in odd_texts(1500, seed=4):
        assert np.frombuffer(own.encode(text), dtype=np.int32).tolist() == library.encode(text, add_special_tokens=False).ids, text[:80]


def test_pieces_of_documents_and_their_places(spark):
    texts = [None, "", *odd_texts(300, seed=5), *["same text"] * 200]
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "doc_id long, text string, sequence_id int")
    size = 64
    pieces = token_pieces(docs, read_definition(), size)
    got = pack(pieces, size, parts=3).collect()
    library, by_doc, by_sequence = tokenizers.Tokenizer.from_str(read_definition()), defaultdict(list), defaultdict(list)
    for r in got:
        by_doc[r.doc_id].append(r)
        by_sequence[r.sequence_id].append(r)
    for i, text in enumerate(texts):
        rows = sorted(by_doc[i], key=lambda r: r.piece)
        ids = [x for r in rows for x in np.frombuffer(r.tokens, dtype=np.int32).tolist()]
        assert ids == [*library.encode(text or "", add_special_tokens=False).ids, 0]
        assert [r.start for r in rows] == np.cumsum([0, *(r.length for r in rows[:-1])]).tolist()
        assert all(r.length == size for r in rows[1:])
    for rows in by_sequence.values():
        rows.sort(key=lambda r: r.offset)
        assert [r.offset for r in rows] == np.cumsum([0, *(r.length for r in rows[:-1])]).tolist()
        assert sum(r.length for r in rows) <= size
    assert len(by_sequence) <= math.ceil(sum(r.length for r in got) / size * 1.02) + 1
    assert pack(pieces.limit(0), size).count() == 0


def fewest(lengths, size):
    """The smallest number of sequences, by trying everything."""
    def fits(rest, rooms):
        if not rest:
            return True
        return any(fits(rest[1:], rooms[:i] + (r - rest[0],) + rooms[i + 1 :]) for i, r in enumerate(rooms) if r >= rest[0] and r not in rooms[:i])

    return next(n for n in range(len(lengths) + 1) if fits(sorted(lengths, reverse=True), (size,) * n))


def test_reduction_keeps_the_best_number_of_sequences():
    rng = random.Random(9)
    for _ in range(150):
        size = rng.choice([10, 17, 30])
        lengths = [rng.randint(1, size) for _ in range(rng.randint(1, 9))]
        left = Counter(lengths)
        fixed = reduce_lengths(left, size)
        used = Counter(n for count, filling in fixed for n in filling * count)
        assert used + left == Counter(lengths) and all(sum(f) <= size for _, f in fixed)
        assert sum(c for c, _ in fixed) + fewest(list(left.elements()), size) == fewest(lengths, size)


def test_best_fit_places_every_piece_once():
    lengths = {2048: 3, 2000: 5, 1000: 70001, 47: 900000, 1: 12}
    filled = best_fit(lengths, 2048)
    used = Counter()
    for count, filling in filled:
        assert count > 0 and sum(filling) <= 2048
        for n in filling:
            used[n] += count
    assert used == Counter(lengths)
    assert places({}, 2048).empty
