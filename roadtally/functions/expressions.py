"""Shorthand for writing expressions as SQL text.

Wide aggregates are written as SQL text, which reaches the JVM in one call per column. Built from
``Column`` operators, each takes dozens of calls.
"""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import expr


def alias_columns(**expressions: Column | str) -> list[Column]:
    """Alias each column or SQL expression with its keyword."""
    return [
        expr(f"{value} AS `{name}`") if isinstance(value, str) else value.alias(name)
        for name, value in expressions.items()
    ]


def over(keys: Iterable[str], order: str = "", frame: str = "") -> str:
    """SQL window clause, to be put behind a window function."""
    ordering = f" ORDER BY {order}" if order else ""
    return f"OVER (PARTITION BY {', '.join(keys)}{ordering} {frame})"


def normalize_negative_zeros(*columns: str) -> dict[str, Column]:
    """Each column with minus zero turned into zero, as grouping by it would."""
    return {name: expr(f"if({name} = 0, abs({name}), {name})") for name in columns}


def quoted_name(name: str) -> str:
    """Any name or path as one SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def sql_string_literal(text: str) -> str:
    """Any text as an SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def sql_date_list(dates: Iterable[date]) -> str:
    """The dates as comma-separated SQL literals."""
    return ", ".join(f"DATE '{day.isoformat()}'" for day in sorted(dates))


def date_in(column: str, dates: Iterable[date]) -> str:
    """SQL condition: ``column`` is one of ``dates``, which may be none."""
    literals = sql_date_list(dates)
    return f"{column} IN ({literals})" if literals else "false"
