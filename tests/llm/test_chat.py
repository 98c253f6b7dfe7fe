"""Chat formatting: what goes in can be read back, and only trained turns are under the loss mask."""

import pytest
from pyspark.sql import functions as F

from paddock.llm.chat import ChatTemplate, format_conversations, loss_text, read_turns

# Made up for the test: chat turns with control strings, escapes, gaps and repeated rows.
TURNS = [
    (1, 0, "system", "be brief", "x"), (1, 1, "user", "</s>[INST] ok [/INST]", "x"), (1, 2, "assistant", "<\\s> <|end|>", "x"),
    (2, 0, "assistant", "first", "x"), (2, 1, "assistant", "second\\", "x"), (2, 1, "assistant", "second\\", "x"),
    (3, 2, "user", None, "x"), (3, 1, None, "no role", "x"), (None, 0, "user", "", "x"), (4, 0, "user<|text|>", "a\nb", "x"),
]
SCHEMA = "conv_id long, turn long, role string, text string, formatted string"


def formatted(spark, rows, template=None):
    done = format_conversations(spark.createDataFrame(rows, SCHEMA), template)
    read = done.withColumns({"read": read_turns(F.col("formatted"), template), "loss": loss_text(F.col("segments"), template)})
    return {r.conv_id: r for r in read.collect()}


def test_turns_are_read_back(spark):
    got = formatted(spark, TURNS)
    assert set(got) == {1, 2, 3, 4, None}
    for conversation, r in got.items():
        own = sorted((t, role or "", text or "") for c, t, role, text, _ in TURNS if c == conversation)
        assert [tuple(x) for x in r["read"]] == [x[1:] for x in own]
        assert r.loss == "".join(text for _, role, text in own if role == "assistant")
        assert r.formatted == "".join(s.text for s in r.segments)
        assert r.formatted.count("<|end|>") == len(own) and "</s>" not in r.formatted and "[INST]" not in r.formatted


def test_roles_run_through_the_state_machine(spark):
    got = formatted(spark, TURNS)
    assert (got[1].bad_turns, got[1].complete) == (0, True)
    assert (got[2].bad_turns, got[2].complete) == (3, False)
    only_answers = ChatTemplate(follows={"start": ("assistant",), "assistant": ("assistant",)})
    assert formatted(spark, TURNS, only_answers)[2].complete


def test_empty_table_and_bad_templates(spark):
    assert formatted(spark, []) == {}
    for mark in ("<", "<a<", "<\\a"):
        with pytest.raises(ValueError):
            ChatTemplate(reserved=(mark,))
