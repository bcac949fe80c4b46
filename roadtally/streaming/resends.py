"""Streaming deduplication of re-sent records."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import bool_and, lit
from pyspark.sql.streaming import StreamingQuery

from roadtally.columns import RECORD_COLUMNS
from roadtally.functions.expressions import normalize_negative_zeros
from roadtally.functions.validity import is_identified
from roadtally.operators.calendar import distinct_dates
from roadtally.operators.portions import split_duplicate_candidates
from roadtally.operators.records import with_slots
from roadtally.sources.folders import ScratchSpace
from roadtally.sources.tables import StoredTable
from roadtally.streaming.runner import is_batch_committed, start_table_stream


def follow_distinct_readings(
    readings: DataFrame, table: StoredTable, every: str | None = None
) -> StreamingQuery:
    """Append each distinct reading to the table once, however late its duplicates arrive.

    A streaming ``dropDuplicates`` without a watermark would hold every reading ever seen in the
    state store. The table already contains them, and duplicates share a site-day, so each batch is
    deduplicated against only the stored rows for its own site-days.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if not is_batch_committed(table, batch_id):
            with ScratchSpace(batch_df.sparkSession) as scratch:
                table.append(
                    deduplicate_new_readings(batch_df, table, scratch),
                    {"batch": batch_id},
                )

    dated_df = with_slots(readings.filter(is_identified())).select(
        *RECORD_COLUMNS, "service_date"
    )
    return start_table_stream(dated_df, table, process_batch, every=every)


def deduplicate_new_readings(
    batch_df: DataFrame, table: StoredTable, scratch: ScratchSpace
) -> DataFrame:
    """Return the distinct rows of the batch that are not already in the table.

    Rows with a unique site and timestamp, whether new or stored, are not shuffled. A single shuffle
    groups the remaining rows with their duplicates in the batch and in the table.
    """
    df = batch_df.withColumn("new", lit(True))
    if table.exists():
        df = df.unionByName(
            table.read(distinct_dates(batch_df)).withColumn("new", lit(False))
        )
    candidates, unique_rows = split_duplicate_candidates(
        with_slots(df.drop("service_date")), scratch, wanted="new"
    )
    deduplicated = candidates.groupBy("portion", *batch_df.columns).agg(
        bool_and("new").alias("new")
    )
    new_rows = (
        deduplicated.filter("new")
        .select(batch_df.columns)
        .unionByName(unique_rows.select(batch_df.columns))
    )
    return new_rows.withColumns(
        normalize_negative_zeros("station_length", "percent_observed", "total_flow")
    )
