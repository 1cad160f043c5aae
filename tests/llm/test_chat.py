"""Formatted chats parse back to exactly their turns. All turns are made up for the test."""

from __future__ import annotations

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from fxspark.llm.chat import conversation_digests, parse, write_turn

PARTS = st.lists(st.sampled_from(["\\", "</turn>", "### ", "</turn>\n### user: ", "\n", ": ", "a", "é", "<", "#"]), max_size=8)


@settings(max_examples=300, deadline=None)
@given(PARTS, PARTS)
def test_turns_round_trip(role, text):
    role, text = "".join(role), "".join(text)
    assert [t[:2] for t in parse(write_turn(role, text) * 2)] == [(role, text)] * 2


@pytest.mark.parametrize("broken", ["x", "### user: a", "### user: a</turn>", "### user: ### b</turn>\n"])
def test_other_texts_are_not_in_the_grammar(broken):
    assert parse(broken) is None


def test_null_and_repeated_rows(spark):
    rows = [(1, 0, "user", None), (1, 1, "assistant", "ab"), (1, 1, "assistant", "ab"), (None, 0, None, "x")]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    got = {r.conv_id: (r.n_turns, r.loss_chars) for r in conversation_digests(turns).collect()}
    assert got == {1: (3, 4), None: (1, 0)}
