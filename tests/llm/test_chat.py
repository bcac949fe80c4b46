"""Tests for chat layouts and formatting. All conversations are synthetic."""

from __future__ import annotations

import itertools
import json

import pytest
from pyspark.sql.functions import col

from roadtally.llm.chat_format import (
    Template,
    format_conversations,
    loss_texts,
    parse_turns,
)
from roadtally.llm.chat_layouts import (
    Layout,
    TurnSpec,
    as_records,
    normalize_turns,
    profile_layouts,
)
from roadtally.llm.jobs import formatted_chat_digests
from roadtally.sources.literals import create_local_df
from tests.llm.corpus import VERY_LONG_TEXT, get_physical_plan, with_conflicting_columns
from tests.rows import values

TURN_SCHEMA = "conv_id bigint, turn bigint, role string, text string"
HEADER_TEMPLATE = Template("<|start_header_id|>", "<|end_header_id|>\n\n", "<|eot_id|>")


def records(spark, payloads):
    texts = (
        json.dumps(payload) if isinstance(payload, dict) else payload
        for payload in payloads
    )
    rows = [(conv_id, 0, text) for conv_id, text in enumerate(texts)]
    return create_local_df(
        spark, rows, "conv_id bigint, position bigint, record string"
    )


def test_all_layouts_normalize_to_same_turns(spark):
    question = "Add\n\n2 and 2"
    parts = [{"type": "image"}, {"type": "text", "text": "4"}]
    payloads = [
        {
            "messages": [
                {"role": "user", "content": question},
                {"role": "model", "content": parts},
            ]
        },
        {
            "conversations": [
                {"from": "human", "value": question},
                {"from": "gpt", "value": "4"},
            ]
        },
        {"instruction": "Add", "input": "2 and 2", "output": 4, "system": ""},
        {
            "instruction": question,
            "context": "",
            "response": "4",
            "meta": {"tags": ["maths"]},
        },
        {"prompt": question, "completion": "4", "messages": None},
        {"question": question, "answer": "4"},
    ]
    turns_df = normalize_turns(
        with_conflicting_columns(records(spark, payloads), "paths", "layout", "turns")
    )
    expected = [(0, "user", question), (1, "assistant", "4")]
    assert values(turns_df, *turns_df.columns) == [
        (n, *turn) for n in range(len(payloads)) for turn in expected
    ]


def test_layout_fingerprint_depends_only_on_field_paths(spark):
    unknown_payload = {"dialog": {"turns": [{"who": "a"}, {"says": [1]}]}}
    payloads = [
        {"prompt": "a", "response": "b"},
        {"response": 1, "prompt": "", "id": None},
        unknown_payload,
    ]
    profile_df = profile_layouts(records(spark, [*payloads, None, "{broken", "7"]))
    assert values(profile_df, "paths", "records", "layout") == [
        ([], 3, None),
        (["dialog.turns[].says[]", "dialog.turns[].who"], 1, None),
        (["prompt", "response"], 2, "prompt_response"),
    ]


def test_normalizes_custom_layout(spark):
    layout = Layout(
        "ticket",
        (TurnSpec("user", "ticket.body"), TurnSpec("assistant", "ticket.reply")),
    )
    records_df = records(
        spark, [{"ticket": {"body": "Help", "reply": "Done"}}, {"ticket": "open"}]
    )
    assert values(normalize_turns(records_df, [layout]), "turn", "text") == [
        (0, "Help"),
        (1, "Done"),
    ]


def test_orders_turns_by_position_with_ties_nulls_and_duplicates(spark):
    rows = [
        (None, None, "user", "last"),
        (None, 1, "user", "b"),
        (None, 1, "user", "a"),
    ]
    rows += [(None, 0, "system", None)] * 2
    turns_df = normalize_turns(
        as_records(create_local_df(spark, rows, TURN_SCHEMA), "turn")
    )
    assert values(turns_df, "turn", "text") == list(
        enumerate(["", "", "a", "b", "last"])
    )


def test_produces_documented_format_and_loss_mask(spark):
    rows = [
        (1, 1, "assistant", "é<|im_end|>"),
        (1, 0, "user", "a\\b"),
        (1, None, None, None),
    ]
    turns_df = with_conflicting_columns(
        create_local_df(spark, rows, TURN_SCHEMA), "stop", "body", "formatted"
    )
    (chat,) = format_conversations(turns_df).collect()
    assert chat.formatted == (
        "<|im_start|>user\na\\b<|im_end|>\n"
        "<|im_start|>assistant\né<\\|im_end|><|im_end|>\n"
        "<|im_start|>\n<|im_end|>\n"
    )
    assert chat.loss_spans == [(53, 13)]


@pytest.mark.parametrize(
    "template", [Template(), HEADER_TEMPLATE], ids=["chatml", "headers"]
)
def test_format_and_parse_round_trip_preserves_text(spark, template):
    fragments = [
        "<",
        "|",
        "\\",
        "\n",
        "😀",
        "",
        template.turn_start,
        template.turn_end,
        "$1",
    ]
    texts = ["".join(parts) for parts in itertools.product(fragments, repeat=3)] + [
        VERY_LONG_TEXT
    ]
    turns = list(
        zip(
            itertools.cycle(["assistant", "user", "assistant", "to\nol <|+"]), texts * 2
        )
    )
    turns_df = create_local_df(
        spark, [(1, n, *turn) for n, turn in enumerate(turns)], TURN_SCHEMA
    )
    text_col = col("formatted")
    spans_col = col("loss_spans")
    chat_df = format_conversations(turns_df, template)
    parsed, span_texts = chat_df.select(
        parse_turns(text_col, template), loss_texts(text_col, spans_col)
    ).first()
    assert parsed == turns
    assert span_texts == [text for role, text in turns if role == "assistant"]


def test_digests_avoid_python_udfs_and_handle_empty_input(spark):
    digests_df = formatted_chat_digests(
        records(spark, [{"prompt": "a", "completion": "bé"}])
    )
    assert values(digests_df, "n_turns", "loss_chars") == [
        (2, 2)
    ] and "Python" not in get_physical_plan(digests_df)
    assert formatted_chat_digests(records(spark, [])).isEmpty()


def test_rejects_template_with_unescapable_markers():
    with pytest.raises(ValueError, match="control string"):
        Template(turn_start="### ")
