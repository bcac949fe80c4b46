"""Schema merging for Parquet files with different columns or numeric types."""

from __future__ import annotations

import re
from collections.abc import Iterable, Sequence
from functools import reduce

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DataType, NullType, NumericType, StructType


def read_with_merged_schema(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Read Parquet files with the union of their columns, widening numeric types as needed.

    Spark's ``mergeSchema`` job rejects conflicting types, so on a conflict the paths are bisected
    until each group merges. Files from the same delivery have adjacent paths and stay together.
    """
    paths = sorted(paths)
    escaped_paths = (re.sub(r"[][*?{}\\]", r"\\\g<0>", path) for path in paths)
    try:
        return spark.read.parquet(
            *escaped_paths, mergeSchema=True, recursiveFileLookup=True
        )
    except (Py4JJavaError, PySparkException) as error:
        if len(paths) == 1 or "CANNOT_MERGE_SCHEMAS" not in str(error):
            raise
    mid = len(paths) // 2
    return union_with_type_widening(
        [
            read_with_merged_schema(spark, paths[:mid]),
            read_with_merged_schema(spark, paths[mid:]),
        ]
    )


def union_with_type_widening(dfs: Sequence[DataFrame]) -> DataFrame:
    """Union by column name, filling missing columns with nulls and widening numeric types."""
    validate_schema_compatibility(df.schema for df in dfs)
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), dfs)


def validate_schema_compatibility(schemas: Iterable[StructType]) -> None:
    """Raise on conflicting column types unless both are numeric, as a cast would alter values."""
    column_types: dict[str, DataType] = {}
    for field in (field for schema in schemas for field in schema.toNullable()):
        if not isinstance(field.dataType, NullType):
            dtypes = column_types.setdefault(field.name, field.dataType), field.dataType
            if dtypes[0] != dtypes[1] and not all(
                isinstance(dtype, NumericType) for dtype in dtypes
            ):
                type_names = " and ".join(dtype.simpleString() for dtype in dtypes)
                raise ValueError(f"column {field.name} comes as both {type_names}")
