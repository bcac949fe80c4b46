"""The default holiday list and a reader for custom lists."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from roadtally.sources.literals import create_local_df
from roadtally.study import AUTUMN_2025, Study

HOLIDAY_LIST_SCHEMA = (
    "holiday_date_string string, holiday_name string, holiday_type string"
)

# California holidays for 2025, plus surrounding days with atypical traffic (Residual).
HOLIDAYS_2025 = """\
2025-01-01,New Years,Actual
2025-01-02,New Years,Residual
2025-01-03,New Years,Residual
2025-01-20,Martin Luther King Jr. Day,Actual
2025-01-21,Martin Luther King Jr. Day,Residual
2025-02-17,Washingtons Birthday,Actual
2025-02-18,Washingtons Birthday,Residual
2025-03-31,Cesar Chavez Day,Actual
2025-04-01,Cesar Chavez Day,Residual
2025-04-18,Good Friday,Residual
2025-04-18,Good Friday,Actual
2025-05-23,Memorial Day,Residual
2025-05-26,Memorial Day,Actual
2025-05-27,Memorial Day,Residual
2025-06-18,Juneteenth,Residual
2025-06-19,Juneteenth,Actual
2025-06-20,Juneteenth,Residual
2025-06-30,Independence Day,Residual
2025-07-01,Independence Day,Residual
2025-07-02,Independence Day,Residual
2025-07-03,Independence Day,Residual
2025-07-04,Independence Day,Actual
2025-09-01,Labor Day,Actual
2025-09-02,Labor Day,Residual
2025-10-13,Columbus Day,Actual
2025-10-14,Columbus Day,Residual
2025-11-10,Veterans Day,Residual
2025-11-11,Veterans Day,Actual
2025-11-12,Veterans Day,Residual
2025-11-24,Thanksgiving,Residual
2025-11-25,Thanksgiving,Residual
2025-11-26,Thanksgiving,Residual
2025-11-27,Thanksgiving,Residual
2025-11-28,Thanksgiving,Actual
2025-12-22,Christmas Eve,Residual
2025-12-23,Christmas Eve,Residual
2025-12-24,Christmas Eve,Actual
2025-12-25,Christmas,Actual
2025-12-26,Christmas,Observed
2025-12-29,New Years,Residual
2025-12-30,New Years,Residual
2025-12-31,New Years,Residual
"""


def built_in_holiday_list(
    spark: SparkSession, covering: Study = AUTUMN_2025
) -> DataFrame:
    """Return the built-in holidays in the holiday list schema. The study must be within 2025."""
    if {covering.first_date.year, covering.last_date.year} != {2025}:
        raise ValueError(
            f"{covering.label} needs a holiday list: the built-in one is for 2025"
        )
    rows = [tuple(line.split(",")) for line in HOLIDAYS_2025.splitlines()]
    return create_local_df(spark, rows, HOLIDAY_LIST_SCHEMA)


def read_holiday_list(spark: SparkSession, path: str) -> DataFrame:
    """Read a custom holiday list: CSV with a header if the path ends in ``.csv``, else Parquet."""
    reader = spark.read.schema(HOLIDAY_LIST_SCHEMA)
    if path.endswith(".csv"):
        return reader.csv(
            path, header=True, enforceSchema=False, escape='"', mode="FAILFAST"
        )
    return reader.parquet(path)
