"""Window operations on ordered rows: run IDs and running aggregates."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import spark_partition_id

from roadtally.functions.expressions import alias_columns, over
from roadtally.sources.folders import materialize

PRECEDING_ROWS_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"


def assign_run_ids(
    rows: DataFrame, keys: Sequence[str], order_by: str, continues_run: str
) -> DataFrame:
    """Add ``stretch``, a run ID that increments at each row where ``continues_run`` is not true.

    ``continues_run`` may contain window functions. All rows for a key are processed in one task,
    so callers should first reduce them to a row count bounded by the date range.
    """
    flagged_df = rows.selectExpr("*", f"({continues_run}) IS NOT TRUE AS opens_stretch")
    run_id = f"count_if(opens_stretch) {over(keys, order_by)} AS stretch"
    return flagged_df.selectExpr(*rows.columns, run_id)


def with_running_aggregates(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    **aggregates: tuple[str, str],
) -> DataFrame:
    """Add running aggregates over preceding rows, without sending all of a key's rows to one task.

    Each aggregate is a function (``sum``, ``min`` or ``max``) and a SQL expression; the result is
    null if no preceding row has a value. ``keys`` must be non-null, and ``order_by`` must be unique
    within a key.

    Rows are range-partitioned into roughly equal sizes. Each range computes its own window, then
    combines it with the totals of earlier ranges, using a window over one row per key and range.
    """
    partitioned_df = rows.repartitionByRange(*keys, *order_by).withColumn(
        "range_id", spark_partition_id()
    )
    partitioned_df = materialize(partitioned_df)
    range_keys = (*keys, "range_id")
    totals_df = partitioned_df.groupBy(*range_keys).agg(
        *alias_columns(
            **{
                name: f"{agg_func}({value})"
                for name, (agg_func, value) in aggregates.items()
            }
        )
    )
    preceding_ranges = over(keys, "range_id", PRECEDING_ROWS_FRAME)
    preceding_rows = over(range_keys, ", ".join(order_by), PRECEDING_ROWS_FRAME)
    carry_exprs, running_exprs = [], []
    for name, (agg_func, value) in aggregates.items():
        carry_column = f"carried_{name}"
        local_expr = f"{agg_func}({value}) {preceding_rows}"
        carry_exprs.append(f"{agg_func}({name}) {preceding_ranges} AS {carry_column}")
        merge_exprs = {
            "sum": f"coalesce({carry_column} + {local_expr}, {carry_column}, {local_expr})",
            "min": f"least({carry_column}, {local_expr})",
            "max": f"greatest({carry_column}, {local_expr})",
        }
        running_exprs.append(f"{merge_exprs[agg_func]} AS {name}")
    joined_df = partitioned_df.join(
        totals_df.selectExpr(*range_keys, *carry_exprs), list(range_keys)
    )
    return joined_df.selectExpr(*rows.columns, *running_exprs)
