"""Partition readings by row count, so that more input produces more tasks rather than larger ones.

A reading takes a few bytes in Parquet and over a hundred in memory. Partitions that are sized by
bytes, or fixed in number, quickly become too large for a task that has to sort or hash their rows.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Mapping
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, expr, xxhash64

from roadtally.columns import SITE_COLUMNS, SITE_DAY_COLUMNS
from roadtally.functions.expressions import alias_columns
from roadtally.operators.joins import BROADCAST_ROWS
from roadtally.operators.tally import WORD_BITS
from roadtally.sources.folders import ScratchSpace
from roadtally.sources.literals import create_local_df

ROWS_PER_PARTITION = 1_000_000


def count_rows_per_date(df: DataFrame) -> Counter[date]:
    """Count rows per service date. Only one row per date is collected to the driver."""
    return Counter(dict(df.groupBy("service_date").count().collect()))


def repartition_records(
    records: DataFrame,
    row_counts: Mapping[date, int],
    rows_per_portion: int = ROWS_PER_PARTITION,
) -> DataFrame:
    """Add a ``portion`` partition ID and repartition by it, using the row counts per date.

    Each partition holds whole site-hours of a single date, so grouping by ``portion``, site and
    timestamp needs no further shuffle.
    """
    partition_ranges, total_partitions = [], 0
    for day, row_count in sorted(row_counts.items()):
        partition_ranges.append(
            (
                day,
                total_partitions,
                num_partitions := math.ceil(row_count / rows_per_portion),
            )
        )
        total_partitions += num_partitions
    schema = "service_date date, first_portion int, portions int"
    ranges_df = broadcast(
        create_local_df(records.sparkSession, partition_ranges, schema)
    )
    partition_offset = (
        f"pmod(hash({', '.join(SITE_COLUMNS)}, hour(timestamp)), portions)"
    )
    partition_id = expr(f"coalesce(first_portion + {partition_offset}, 0) AS portion")
    assigned_df = records.join(ranges_df, "service_date", "left").select(
        *records.columns, partition_id
    )
    return assigned_df.repartitionById(max(total_partitions, 1), "portion")


def split_duplicate_candidates(
    records: DataFrame,
    scratch: ScratchSpace,
    wanted: str = "true",
    most_stretches: int = BROADCAST_ROWS,
    rows_per_portion: int = ROWS_PER_PARTITION,
) -> tuple[DataFrame, DataFrame]:
    """Split records into possible duplicates by site and timestamp, and records known to be unique.

    Candidates go through ``repartition_records``, and exact duplicates among them may be dropped.
    Unique records are not shuffled. Records that fail the SQL predicate ``wanted`` are returned
    only if they may duplicate a record that satisfies it.

    As in ``SlotAggregator``, each record sets its slot's bit in a bitmap, one per block of slots
    (``stretch``) in the site-day. Only a block with more records than set bits can hold duplicates.
    Hash collisions merge blocks but never hide a duplicate. If there are too many such blocks to
    broadcast, all records are treated as candidates.
    """
    block_hash = xxhash64(
        *SITE_DAY_COLUMNS, "slot_offset", expr(f"slot div {WORD_BITS}")
    )
    slot_bitmap = f"bit_or(shiftleft(1L, slot % {WORD_BITS}))"
    blocks_df = records.groupBy("service_date", block_hash.alias("stretch")).agg(
        *alias_columns(
            records="count(*)", seen=slot_bitmap, wanted=f"bool_or({wanted})"
        )
    )
    candidate_blocks_df = scratch.store(
        blocks_df.filter("wanted AND records > bit_count(seen)")
    )
    agg_exprs = alias_columns(
        stretches="count(*)", records="sum(records)", largest="max(records)"
    )
    date_stats = candidate_blocks_df.groupBy("service_date").agg(*agg_exprs).collect()
    if sum(row.stretches for row in date_stats) <= most_stretches:
        hashes_df = broadcast(candidate_blocks_df.select("stretch"))
        join_condition = block_hash == col("stretch")
        candidates_df, unique_df = (
            records.join(hashes_df, join_condition, how) for how in ("semi", "anti")
        )
        row_counts = {row.service_date: row.records for row in date_stats}
    else:
        candidates_df = records
        unique_df = records.limit(0)
        row_counts = count_rows_per_date(records)
    if any(row.largest > rows_per_portion for row in date_stats):
        candidates_df = candidates_df.distinct()
    return repartition_records(
        candidates_df, row_counts, rows_per_portion
    ), unique_df.filter(wanted)


def batch_dates(row_counts: Mapping[date, int], max_rows: int) -> list[list[date]]:
    """Group dates into batches of at most ``max_rows`` rows. A larger date gets its own batch."""
    batches, remaining_capacity = [], 0
    for day, row_count in sorted(row_counts.items()):
        if not batches or row_count > remaining_capacity:
            batches.append([])
            remaining_capacity = max_rows
        batches[-1].append(day)
        remaining_capacity -= row_count
    return batches
