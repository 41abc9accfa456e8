"""Test chat formatting against a reference parser. All conversation turns are synthetic."""

from __future__ import annotations

import random

import pytest
from pyspark.sql.functions import col

from tests.llm.corpus import table
from wardlens.llm.chat import ChatTemplate, format_conversations, extract_loss_text

TURNS_SCHEMA = "conv_id long, turn long, role string, text string"


def parse_field(remaining: str, markers: tuple[str, ...]) -> tuple[str, str]:
    escapable_chars = {"\\", *(marker[0] for marker in markers)}
    content = []
    pos = 0
    while not remaining.startswith(markers, pos):
        pos += remaining[pos] == "\\" and remaining[pos + 1] in escapable_chars
        content.append(remaining[pos])
        pos += 1
    return "".join(content), remaining[pos:]


def parse_turns(remaining: str, template: ChatTemplate) -> list[tuple[str, str]]:
    def consume_marker(marker: str, text: str) -> str:
        assert text.startswith(marker)
        return text[len(marker) :]

    turns = []
    while remaining:
        role, remaining = parse_field(
            consume_marker(template.opening, remaining), template.role.markers
        )
        text, remaining = parse_field(
            consume_marker(template.separator, remaining), template.text.markers
        )
        remaining = consume_marker(template.closing + "\n", remaining)
        turns.append((role, text))
    return turns


@pytest.mark.parametrize(
    "template", [ChatTemplate(), ChatTemplate("##", "\n", "\n\n😀")]
)
def test_adversarial_turns_round_trip(spark, template):
    rng = random.Random(1)
    fragments = [*template.role.markers, *"\\\\#<:\n x😀", "</tu", "assistant"]

    def make_fuzz_text() -> str:
        return "".join(rng.choices(fragments, k=rng.randrange(7)))

    conversations = [
        [
            (rng.choice(["user", "assistant", make_fuzz_text()]), make_fuzz_text())
            for _ in range(1 + n % 5)
        ]
        for n in range(300)
    ]
    rows = [
        (n, i, *turn)
        for n, turns in enumerate(conversations)
        for i, turn in enumerate(turns)
    ]
    formatted_df = format_conversations(table(spark, rows, TURNS_SCHEMA), template)
    examples = formatted_df.withColumn("loss", extract_loss_text(template)).collect()
    assert len(examples) == len(conversations)
    for example in examples:
        turns = conversations[example.conv_id]
        assert parse_turns(example.formatted, template) == turns
        assert example.loss == "".join(
            text for role, text in turns if role == "assistant"
        )


def test_escapes_only_what_marker_conflicts_require(spark):
    texts = [r"C:\dir #1 <b>", "see </turn> <b>", r"\### x <b>"]
    rows = [(1, i, "assistant", text) for i, text in enumerate(texts)]
    example = format_conversations(table(spark, rows, TURNS_SCHEMA)).first()
    escaped_texts = [
        example.formatted[span.start : span.end] for span in example.loss_spans
    ]
    assert escaped_texts == [r"C:\dir #1 <b>", r"see \</turn> <b>", r"\\\#\#\# x \<b>"]
    assert example.n_escaped_turns == 2


def test_handles_nulls_ties_duplicates_and_long_texts(spark):
    long_text = "#<\\ " * 50_000
    rows = [
        (1, None, "user", "last"),
        (1, 0, "user", "b"),
        (1, 0, "user", "a"),
        (1, 0, "user", "a"),
        (1, 1, None, None),
        (None, 0, "assistant", long_text),
    ]
    examples = format_conversations(table(spark, rows, TURNS_SCHEMA)).collect()
    assert {e.conv_id: parse_turns(e.formatted, ChatTemplate()) for e in examples} == {
        1: [("user", "a"), ("user", "a"), ("user", "b"), ("", ""), ("user", "last")],
        None: [("assistant", long_text)],
    }
    assert format_conversations(table(spark, [], TURNS_SCHEMA)).count() == 0


def test_splits_long_conversation_into_parts(spark):
    turns_df = table(spark, [(1, i, "user", str(i)) for i in range(25)], TURNS_SCHEMA)
    parsed_texts = ChatTemplate().parse(col("formatted"))["text"]
    parts = (
        format_conversations(turns_df, turns_per_part=10)
        .select("part", parsed_texts)
        .collect()
    )
    texts = list(map(str, range(25)))
    assert dict(parts) == {0: texts[:10], 1: texts[10:20], 2: texts[20:]}


def test_loss_mask_covers_each_assistant_turn_once_in_long_conversation(spark):
    texts = [f"😀é### {i}" * (i % 40) for i in range(3000)]
    rows = [(1, i, ("user", "assistant")[i % 2], text) for i, text in enumerate(texts)]
    formatted_df = format_conversations(table(spark, rows, TURNS_SCHEMA))
    assert formatted_df.select(extract_loss_text()).first()[0] == "".join(texts[1::2])


def test_replaces_invalid_utf8_bytes(spark):
    # The role and text intentionally contain invalid UTF-8.
    turns_df = spark.sql(
        "SELECT 1 conv_id, 0 turn, string(X'75FF') role, string(X'61C3') text"
    )
    example = format_conversations(turns_df).first()
    assert parse_turns(example.formatted, ChatTemplate()) == [("u\ufffd", "a\ufffd")]
