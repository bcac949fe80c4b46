"""Render conversations as training text with a loss mask, and parse them back.

Special tokens begin with ``<|``. In message text, every ``<|`` is escaped by inserting a backslash
between the two characters, including when backslashes already separate them. This prevents text
from injecting a turn delimiter and leaves all other text unchanged. Removing one backslash restores
the original.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    asc_nulls_last,
    coalesce,
    col,
    collect_list,
    concat,
    lit,
    octet_length,
    regexp_replace,
    sort_array,
    split,
    struct,
    substr,
    transform,
    url_decode,
    url_encode,
    when,
)

from roadtally.functions.expressions import alias_columns


@dataclass(frozen=True)
class Template:
    """Chat turn template: ``turn_start``, URL-encoded role, ``role_end``, text, ``turn_end``."""

    turn_start: str = "<|im_start|>"
    role_end: str = "\n"
    turn_end: str = "<|im_end|>\n"

    def __post_init__(self) -> None:
        if not (self.turn_start.startswith("<|") and self.turn_end.startswith("<|")):
            raise ValueError(
                "turns must start and end with a control string, beginning with <|"
            )
        if not self.role_end.startswith(("<|", "\n")):
            raise ValueError("a role must end with a control string or a line feed")


def escape(text: Column) -> Column:
    return regexp_replace(text, r"<(\\*+)\|", r"<\\$1|")


def unescape(text: Column) -> Column:
    return regexp_replace(text, r"<\\(\\*+)\|", "<$1|")


def format_conversations(
    turns_df: DataFrame,
    template: Template = Template(),
    loss_roles: Sequence[str] = ("assistant",),
) -> DataFrame:
    """Apply the chat template and return ``conv_id``, ``formatted`` and ``loss_spans``.

    Reads ``conv_id``, ``turn``, ``role`` and ``text``; other columns are ignored. Each span gives
    the zero-based ``start`` and the ``length``, in UTF-8 bytes, of a text whose role is in
    ``loss_roles``. Null roles and texts are treated as empty. Turns are ordered by number, nulls
    last, with ties broken by role and text. Duplicate turns are kept.

    Each conversation becomes one string, so like a document it must fit in a single row. The cost
    is linear in its length.
    """
    role, text = (coalesce(name, lit("")) for name in ("role", "text"))
    header = concat(lit(template.turn_start), url_encode(role), lit(template.role_end))
    parts_df = turns_df.select(
        "conv_id", "turn", *alias_columns(role=role, head=header, text=text)
    )
    parts_df = parts_df.withColumn("body", escape(col("text")))

    rendered = concat("head", "body", lit(template.turn_end))
    turn_window = Window.partitionBy("conv_id").orderBy(
        asc_nulls_last("turn"), "role", "text"
    )
    running_window = turn_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    offsets_df = parts_df.withColumn(
        "stop", F.sum(octet_length(rendered)).over(running_window)
    )

    length = octet_length("body")
    start = (col("stop") - len(template.turn_end.encode()) - length).cast("int")
    span = when(
        col("role").isin(*loss_roles),
        struct(*alias_columns(start=start, length=length)),
    )
    sorted_turns = sort_array(collect_list(struct("stop", rendered.alias("rendered"))))
    return offsets_df.groupBy("conv_id").agg(
        array_join(sorted_turns.rendered, "").alias("formatted"),
        sort_array(collect_list(span)).alias("loss_spans"),
    )


def parse_turns(formatted: Column, template: Template = Template()) -> Column:
    """Parse a formatted conversation back into an array of ``role`` and ``text`` structs."""

    def parse_turn(turn: Column) -> Column:
        parts = split(turn, re.escape(template.role_end), 2)
        role = url_decode(substr(parts[0], lit(len(template.turn_start) + 1)))
        return struct(*alias_columns(role=role, text=unescape(parts[1])))

    turns = split(formatted, re.escape(template.turn_end))
    return transform(F.filter(turns, lambda turn: turn != ""), parse_turn)


def loss_texts(formatted: Column, spans: Column) -> Column:
    """Return an array of the unescaped texts covered by the loss mask."""

    def extract_spans(data: Column) -> Column:
        return transform(
            spans,
            lambda span: unescape(
                data.substr(span.start + 1, span.length).cast("string")
            ),
        )

    # Pass the text as a lambda argument so it is cast to binary once rather than once per span.
    return transform(array(formatted.cast("binary")), extract_spans)[0]
