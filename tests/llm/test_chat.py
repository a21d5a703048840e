"""Tests for chat formatting. All conversation turns in this file are synthetic."""

from __future__ import annotations

import hashlib
import random

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from mastwatch.llm.chat import ChatTemplate, audit_conversations, format_conversations
from mastwatch.session import create_small_df
from tests.llm.corpus import prose, with_conflicting_columns

SCHEMA = "conv_id long, turn long, role string, text string"
TEMPLATE = ChatTemplate()
TEXT_FRAGMENTS = [*TEMPLATE.controls, "\\", "<", "/s>", "[", "\n", "é😀", "ok"]


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


@settings(deadline=None, database=None)
@given(st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=8).map("".join))
def test_escaping_removes_control_strings_and_is_reversible(text):
    escaped = TEMPLATE.escape(pa.array([text]))[0].as_py()
    assert TEMPLATE.unescape(escaped) == text and not any(
        control in escaped for control in TEMPLATE.controls
    )


def test_formats_conversation_with_loss_mask(spark):
    turns_df = create_small_df(
        spark, [(1, 1, "assistant", "é</s>"), (1, 0, "user", "😀[INST]")], SCHEMA
    )
    (row,) = format_conversations(turns_df).collect()
    assert (
        row.formatted
        == r"<|turn|>user<|text|>😀[\INST]</s><|turn|>assistant<|text|>é<\/s></s>"
    )
    assert row.part is None and [
        row.formatted[start:end] for start, end in row.loss_spans
    ] == [r"é<\/s>"]


@pytest.mark.parametrize("turns_per_part", [4, 256])
def test_edge_case_conversations_round_trip(spark, turns_per_part):
    rng = random.Random(0)
    roles = ["user", "assistant", "assistant", "system", "to</s>ol", None]
    rows = [
        (
            rng.choice([None, 1, 1, rng.randrange(40)]),
            rng.choice([None, rng.randrange(-6, 14)]),
            rng.choice(roles),
            rng.choice(
                [None, "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randrange(6)))]
            ),
        )
        for _ in range(200)
    ]
    rows += [
        *rows[:10],
        (99, 0, "assistant", prose(1, 200_000)),
        (100, None, None, None),
    ]
    formatted_df = format_conversations(
        with_conflicting_columns(create_small_df(spark, rows, SCHEMA)),
        TEMPLATE,
        turns_per_part,
    )
    assert (
        max(len(TEMPLATE.parse(row.formatted)) for row in formatted_df.collect())
        <= turns_per_part
    )

    expected = {}
    for conv_id in {row[0] for row in rows}:
        input_turns = (row[1:] for row in rows if row[0] == conv_id)
        sorted_turns = sorted(
            (turn is None, turn or 0, role or "", text or "")
            for turn, role, text in input_turns
        )
        assistant_text = "".join(
            text for *_, role, text in sorted_turns if role == "assistant"
        )
        transcript = "".join(f"{role}\n{text}\n" for *_, role, text in sorted_turns)
        expected[conv_id] = (
            len(sorted_turns),
            sha256(transcript),
            len(assistant_text),
            sha256(assistant_text),
        )
    audit_rows = audit_conversations(formatted_df).collect()
    assert (
        len(audit_rows) == len(expected)
        and {row.conv_id: row[1:5] for row in audit_rows} == expected
    )


@pytest.mark.parametrize(
    ("turn", "text"), [("id * 1000", "id"), ("NULL", "id"), ("7", "0")]
)
def test_splits_large_conversation_into_full_parts_regardless_of_turn_numbering(
    spark, caplog, turn, text
):
    columns = (
        "1L AS conv_id",
        f"{turn} AS turn",
        "'user' AS role",
        f"format_string('%05d', {text}) AS text",
    )
    turns_df = spark.range(20_000).selectExpr(*columns)
    with caplog.at_level("INFO", "mastwatch.operators.skew"):
        parts = (
            format_conversations(turns_df, turns_per_part=100).orderBy("part").collect()
        )
    assert "spreading the hot values" in caplog.text and [
        row.part for row in parts
    ] == list(range(200))
    parsed_texts = [text for row in parts for _, text in TEMPLATE.parse(row.formatted)]
    assert parsed_texts == sorted(row.text for row in turns_df.collect())


def test_handles_empty_input(spark):
    assert (
        audit_conversations(
            format_conversations(create_small_df(spark, [], SCHEMA))
        ).count()
        == 0
    )


@pytest.mark.parametrize("closing", ["#", "<\\>", "<<end>>", "<|turn|>x"])
def test_rejects_forgeable_markers(closing):
    with pytest.raises(ValueError):
        ChatTemplate(closing=closing)
