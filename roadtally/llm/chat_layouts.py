"""Normalize chat records from different layouts into canonical turns using DataFrame expressions.

A record's fingerprint is the hash of its nested field paths, such as ``messages[].role``. Even a
very large dataset mixture has few distinct fingerprints. Each is matched against the declared
layouts once, which selects the mapping for all its records. To support a new source, add a
``Layout``.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_except,
    array_join,
    coalesce,
    col,
    concat,
    concat_ws,
    flatten,
    is_variant_null,
    lit,
    map_entries,
    nullif,
    size,
    sort_array,
    struct,
    to_json,
    transform,
    try_variant_get,
    when,
    xxhash64,
)

from roadtally.functions.expressions import alias_columns, over, quoted_name
from roadtally.operators.joins import broadcast_if_small
from roadtally.sources.folders import ScratchSpace

# Values nested deeper than this are treated as a single field.
PATH_DEPTH = 5


def _string_at(value: Column, path: str) -> Column:
    return try_variant_get(value, f"$.{path}", "string")


def _list_at(value: Column, path: str) -> Column:
    return try_variant_get(value, f"$.{path}", "array<variant>")


def _turn(role: Column, text: Column) -> Column:
    return struct(
        *alias_columns(role=coalesce(role, lit("")), text=coalesce(text, lit("")))
    )


@dataclass(frozen=True)
class TurnSpec:
    """A turn with a fixed ``role``, joining the text at ``path`` and ``more`` with blank lines."""

    role: str
    path: str
    more: tuple[str, ...] = ()
    optional: bool = False

    @property
    def needs(self) -> list[str]:
        return [] if self.optional else [self.path]

    def turns(self, record: Column) -> Column:
        texts = (
            nullif(_string_at(record, path), lit(""))
            for path in (self.path, *self.more)
        )
        turns = array(_turn(lit(self.role), concat_ws("\n\n", *texts)))
        return F.filter(turns, lambda turn: turn.text != "") if self.optional else turns


@dataclass(frozen=True)
class MessageListSpec:
    """Turns read from the message array at ``path``. Without a path, the record is a single turn.

    ``role`` and ``text`` are field names within a message. The text may also be an array of parts,
    each with a ``text`` field. Roles are mapped through ``aliases``; unmapped roles are unchanged.
    """

    path: str | None
    role: str
    text: str
    aliases: Mapping[str, str] = field(default_factory=dict)

    @property
    def needs(self) -> list[str]:
        return [f"{self.path}[].{self.role}" if self.path else self.role]

    def turns(self, record: Column) -> Column:
        messages = _list_at(record, self.path) if self.path else array(record)
        return transform(messages, lambda message: self._turn(message))

    def _turn(self, message: Column) -> Column:
        role = _string_at(message, self.role)
        alias_cases = (
            when(role == alias, name) for alias, name in self.aliases.items()
        )
        parts = transform(
            _list_at(message, self.text), lambda part: _string_at(part, "text")
        )
        text = coalesce(array_join(parts, ""), _string_at(message, self.text))
        return _turn(coalesce(*alias_cases, role), text)


@dataclass(frozen=True)
class Layout:
    """The ordered turn sources of a record format. Matches records that have all required paths."""

    name: str
    sources: tuple[TurnSpec | MessageListSpec, ...]

    def fits(self, paths: Column) -> Column:
        required_paths = [path for source in self.sources for path in source.needs]
        return size(array_except(lit(required_paths), paths)) == 0

    def turns(self, record: Column) -> Column:
        return concat(*(source.turns(record) for source in self.sources))


_SYSTEM_TURN = TurnSpec("system", "system", optional=True)
_ROLE_ALIASES = {
    "human": "user",
    "gpt": "assistant",
    "bot": "assistant",
    "model": "assistant",
}
_INSTRUCTION_TURN = TurnSpec("user", "instruction", more=("input", "context"))

# Layouts of common chat and instruction datasets. The first matching layout is used.
LAYOUTS = (
    Layout(
        "messages",
        (_SYSTEM_TURN, MessageListSpec("messages", "role", "content", _ROLE_ALIASES)),
    ),
    Layout(
        "speakers",
        (
            _SYSTEM_TURN,
            MessageListSpec("conversations", "from", "value", _ROLE_ALIASES),
        ),
    ),
    Layout(
        "instruction_output",
        (_SYSTEM_TURN, _INSTRUCTION_TURN, TurnSpec("assistant", "output")),
    ),
    Layout(
        "instruction_response",
        (_SYSTEM_TURN, _INSTRUCTION_TURN, TurnSpec("assistant", "response")),
    ),
    Layout(
        "prompt_completion",
        (_SYSTEM_TURN, TurnSpec("user", "prompt"), TurnSpec("assistant", "completion")),
    ),
    Layout(
        "prompt_response",
        (_SYSTEM_TURN, TurnSpec("user", "prompt"), TurnSpec("assistant", "response")),
    ),
    Layout(
        "question_answer",
        (_SYSTEM_TURN, TurnSpec("user", "question"), TurnSpec("assistant", "answer")),
    ),
    Layout("row_per_turn", (MessageListSpec(None, "role", "text"),)),
)


def as_records(df: DataFrame, position: str | None = None) -> DataFrame:
    """Convert a table with a ``conv_id`` to a common schema so different layouts can be unioned.

    Each row has ``conv_id``, its ``position`` in the conversation, and the remaining columns
    serialized as JSON in ``record``.
    """
    fields = (
        quoted_name(name) for name in df.columns if name not in ("conv_id", position)
    )
    position_col = col(position) if position else lit(0)
    return df.select(
        "conv_id",
        *alias_columns(
            position=position_col.cast("bigint"), record=to_json(struct(*fields))
        ),
    )


def field_paths(record: Column) -> Column:
    """Return the sorted, distinct paths of a variant's non-null values."""

    def make_node(path: Column, value: Column) -> Column:
        return struct(*alias_columns(path=path, value=value))

    def expand_node(parent: Column) -> Column:
        fields = map_entries(parent.value.try_cast("map<string, variant>"))
        items = parent.value.try_cast("array<variant>")
        return coalesce(
            transform(
                fields,
                lambda entry: make_node(
                    concat_ws(".", parent.path, entry.key), entry.value
                ),
            ),
            transform(
                items,
                lambda item: make_node(concat_ws("", parent.path, lit("[]")), item),
            ),
            array(parent),
        )

    nodes = array(make_node(lit(None).cast("string"), record))
    for _ in range(PATH_DEPTH):
        nodes = flatten(transform(nodes, expand_node))
    non_null_leaves = F.filter(
        nodes, lambda leaf: leaf.value.isNotNull() & ~is_variant_null(leaf.value)
    )
    return sort_array(array_distinct(array_compact(non_null_leaves.path)))


def profile_layouts(
    records: DataFrame, layouts: Sequence[Layout] = LAYOUTS
) -> DataFrame:
    """Return the ``paths``, count of ``records`` and matching ``layout`` for each ``fingerprint``.

    ``layout`` is null if no layout matches. Null records and invalid JSON have no paths.
    """
    grouped = _with_fingerprint(records).groupBy("fingerprint", "paths")
    layout_cases = (when(layout.fits(col("paths")), layout.name) for layout in layouts)
    return grouped.agg(*alias_columns(records="count(*)")).withColumn(
        "layout", coalesce(*layout_cases)
    )


def normalize_turns(
    records: DataFrame,
    layouts: Sequence[Layout] = LAYOUTS,
    layout_profile: DataFrame | None = None,
) -> DataFrame:
    """Convert ``as_records`` output to ``conv_id``, ``turn`` (0-based), ``role`` and ``text``.

    Records in a conversation are ordered by ``position``, nulls last, with ties broken by role and
    text. Duplicate records are kept, missing text becomes an empty string, and a null ``conv_id``
    is treated as a regular key. Records with no matching layout produce no turns, but are counted
    by ``profile_layouts``. Pass its result as ``layout_profile`` if it is already materialized.
    Other columns are ignored.
    """
    if layout_profile is None:
        layout_profile = ScratchSpace(records.sparkSession).store(
            profile_layouts(records, layouts)
        )
    layout_lookup = layout_profile.filter("layout IS NOT NULL").select(
        "fingerprint", "layout"
    )
    turn_cases = (
        when(col("layout") == layout.name, layout.turns(col("record")))
        for layout in layouts
    )
    running_window = over(
        ["conv_id"], "position NULLS LAST, turns", "ROWS UNBOUNDED PRECEDING"
    )
    return (
        _with_fingerprint(records)
        .join(broadcast_if_small(layout_lookup), "fingerprint")
        .select("conv_id", "position", coalesce(*turn_cases).alias("turns"))
        .selectExpr(
            "conv_id",
            "turns",
            f"sum(size(turns)) {running_window} - size(turns) AS before",
        )
        .selectExpr("conv_id", "before", "posexplode(turns) AS (place, said)")
        .selectExpr("conv_id", "before + place AS turn", "said.role", "said.text")
    )


def _with_fingerprint(records: DataFrame) -> DataFrame:
    parsed = records.selectExpr(
        "conv_id", "position", "try_parse_json(record) AS record"
    )
    with_paths = parsed.withColumn("paths", field_paths(col("record")))
    return with_paths.withColumn("fingerprint", xxhash64("paths"))
