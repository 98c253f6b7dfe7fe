"""Token counts of the compiled tokenizer against the library's own tokens."""

import json

import numpy as np
import pytest
import tokenizers
from test_tokens import odd_texts

from paddock.llm import counting
from paddock.llm.counting import TokenCounter, compose, count_tokens
from paddock.llm.packing import read_definition

# Made up for the test: contractions and white space at every kind of border.
BORDERS = ["'s're've'll'd'm't'x", " 's", " 're", "!'s", "a's b'll  'll\n's", "\n\n 's", "'r", "'re", "x're", "x'r", "9's", "\t's", "a ՘b ½'ll"]


@pytest.mark.parametrize("size, stretch", [(1 << 21, 256), (50, 7), (1000, 16)])
def test_counts_equal_the_library(monkeypatch, size, stretch):
    monkeypatch.setattr(counting, "SLICE", size)
    monkeypatch.setattr(counting, "STRETCH", stretch)
    library, texts = tokenizers.Tokenizer.from_str(read_definition()), [*odd_texts(500, seed=size), *BORDERS]
    counter = TokenCounter(read_definition())
    wanted = [len(library.encode(t, add_special_tokens=False).ids) for t in texts]
    assert counter.count(texts).tolist() == wanted
    monkeypatch.setattr(counting, "REMEMBERED", 10)
    assert counter.count(texts).tolist() == wanted
    assert counter.count([]).tolist() == [] and counter.count(["", ""]).tolist() == [0, 0]


def test_maps_are_composed_in_order():
    maps = np.random.default_rng(5).integers(0, 8, (100, 8)).astype(np.uint8)
    together = np.arange(8)
    for one, all_ in zip(maps, compose(maps)):
        together = one[together]
        assert all_.tolist() == together.tolist()


def test_counted_table(spark):
    rows = [(1, "two words", 9), (1, "two words", 9), (None, None, 9), (2, "", 9), (3, "a<|endoftext|>b", 9)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_tokens int")
    assert sorted(r.n_tokens for r in count_tokens(docs, read_definition()).collect()) == [0, 0, 2, 2, 3]
    assert count_tokens(docs.limit(0), read_definition()).count() == 0


def test_other_tokenizers_are_refused():
    definition = json.loads(read_definition())
    definition["pre_tokenizer"]["add_prefix_space"] = True
    with pytest.raises(ValueError):
        TokenCounter(json.dumps(definition))
