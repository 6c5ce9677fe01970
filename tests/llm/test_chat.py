"""Tests that chat formatting round-trips losslessly. All turns are synthetic test data."""

import hashlib
import html
import random
import re

import pytest
from pyspark.sql import functions as F

from tests.builders import physical_plan, count_rows
from tests.llm.corpus import LONG_TEXT, add_conflicting_columns
from tractwise.llm.chat import ChatTemplate, format_conversations
from tractwise.llm.queries import chat_digests
from tractwise.operators.columns import create_local_dataframe

TURN_SCHEMA = {
    "conv_id": "bigint",
    "turn": "bigint",
    "role": "string",
    "text": "string",
}
FRAGMENTS = [
    *ChatTemplate().controls,
    *"<[&#;\n\\ ﻿🚧",
    "/s>",
    "INST]",
    "&#60;",
    "&#38;",
    "&#91;",
    "ok",
]


def digests(turns: list[tuple[str, str]]) -> tuple:
    transcript = "".join(f"{role}\n{text}\n" for role, text in turns)
    assistant_text = "".join(text for role, text in turns if role == "assistant")
    hashes = [
        hashlib.sha256(text.encode()).hexdigest()
        for text in (transcript, assistant_text)
    ]
    return len(turns), hashes[0], len(assistant_text), hashes[1]


def test_minimally_escapes_only_conflicting_turns(spark):
    texts = {
        "system": "a < b & [c]",
        "user": "R&D </s>",
        "assistant": "&#60; <s>",
        "tool": "ok",
    }
    rows = [(1, turn, *message) for turn, message in enumerate(texts.items())]
    (row,) = format_conversations(
        create_local_dataframe(spark, rows, TURN_SCHEMA)
    ).collect()
    assert row.text == (
        "<s>[SYSTEM]a < b & [c][/SYSTEM][INST]R&D &#60;/s>[/INST]"
        "&#38;#60; &#60;s></s>[ROLE]tool[/ROLE]ok[/TURN]"
    )
    ((start, length),) = row.loss_spans
    assert html.unescape(row.text[start : start + length]) == texts["assistant"]
    assert row.n_escaped == 2


def test_adversarial_turns_round_trip_without_python_udfs(spark):
    rng = random.Random(0)

    def adversarial_text() -> str:
        return "".join(rng.choices(FRAGMENTS, k=rng.randint(0, 5)))

    roles = ["system", "user", "assistant", "assistant"]
    conversations = [
        [
            (rng.choice([*roles, adversarial_text()]), adversarial_text())
            for _ in range(5)
        ]
        for _ in range(400)
    ]
    rows = [
        (n, turn, *message)
        for n, conv in enumerate(conversations)
        for turn, message in enumerate(conv)
    ]
    rng.shuffle(rows)
    digests_df = chat_digests(create_local_dataframe(spark, rows, TURN_SCHEMA))
    assert [row[1:5] for row in sorted(digests_df.collect())] == list(
        map(digests, conversations)
    )
    assert not re.search("Python|Arrow|Pandas", physical_plan(digests_df))


def test_edge_case_turns_are_ordered_deterministically(spark):
    rows = [
        (1, None, "user", "last"),
        (1, 0, "user", "b"),
        (1, 0, "user", "a"),
        (1, 0, None, None),
    ]
    rows += [(1, 1, "assistant", "twice")] * 2 + [(None, 0, "assistant", LONG_TEXT)]
    turns = add_conflicting_columns(
        create_local_dataframe(spark, rows, TURN_SCHEMA),
        "part",
        "end",
        "body",
        "source",
    )
    expected_turns = [("", ""), ("user", "a"), ("user", "b")]
    expected_turns += [("assistant", "twice")] * 2 + [("user", "last")]
    assert {row.conv_id: row[1:5] for row in chat_digests(turns).collect()} == {
        1: digests(expected_turns),
        None: digests([("assistant", LONG_TEXT)]),
    }
    assert chat_digests(turns.limit(0)).collect() == []


def test_splits_long_conversation_into_parts(spark):
    turns = (
        spark.range(20_000)
        .selectExpr("1L", "id", "'assistant'", "string(id)")
        .toDF(*TURN_SCHEMA)
    )
    parts_df = format_conversations(turns, turns_per_part=5_000)
    assert count_rows(parts_df.select("part", F.size("loss_spans").alias("n"))) == {
        (part, 5_000): 1 for part in range(4)
    }
    (digest_row,) = chat_digests(turns).collect()
    assert digest_row[1:5] == digests(
        [("assistant", str(turn)) for turn in range(20_000)]
    )


def test_parse_returns_null_for_malformed_text(spark):
    malformed = [
        "[INST]a[/INST]",
        "<s>[INST]a",
        "<s>[INST]a</s>",
        "<s>a</s>b",
        "<s>a[/INST]",
        None,
    ]
    texts_df = create_local_dataframe(
        spark, [(text,) for text in malformed], {"text": "string"}
    )
    assert [
        row[0] for row in texts_df.select(ChatTemplate().parse(texts_df.text)).collect()
    ] == [None] * 6


def test_ambiguous_template_raises(spark):
    template = ChatTemplate(marks={"user": ("", "</s>"), "assistant": ("", "</s>")})
    turns = create_local_dataframe(spark, [(7, 0, "assistant", "hello")], TURN_SCHEMA)
    with pytest.raises(Exception, match="cannot represent conversation 7"):
        format_conversations(turns, template).collect()
