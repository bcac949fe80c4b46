"""Register stored datasets as views in a Spark catalog namespace, for SQL users and tools."""

from __future__ import annotations

from functools import reduce
from typing import Any, Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from roadtally.functions.expressions import (
    alias_columns,
    quoted_name,
    sql_string_literal,
)
from roadtally.sources.tables import Dataset, TableSlice

DATASET_PROPERTY = "roadtally.kind"


class PublishedDataset(Protocol):
    """A stored dataset that exposes the storage locations of its current rows."""

    dataset: Dataset

    def describe(self) -> dict[str, Any]: ...

    def read(self) -> DataFrame: ...

    def parts(self) -> list[TableSlice]: ...


class Namespace:
    """A database such as ``traffic`` or ``catalog.traffic`` that contains only views."""

    def __init__(self, spark: SparkSession, name: str) -> None:
        self._spark = spark
        self._name = ".".join(map(quoted_name, name.split(".")))

    def create(self, location: str) -> None:
        """Create the database if it does not exist. No data is written to ``location``."""
        statement = f"CREATE NAMESPACE IF NOT EXISTS {self._name} LOCATION {sql_string_literal(location)}"
        self._spark.sql(statement)

    def register(self, table: PublishedDataset) -> None:
        """Create or replace a view of the dataset's current rows, with comment and properties."""
        metadata = table.describe()
        properties = {DATASET_PROPERTY: metadata["kind"], **metadata["properties"]}
        pairs = ", ".join(
            f"{sql_string_literal(k)} = {sql_string_literal(v)}"
            for k, v in properties.items()
        )
        self._spark.sql(
            f"CREATE OR REPLACE VIEW {self._qualified(table.dataset.name)} "
            f"COMMENT {sql_string_literal(metadata['comment'])} TBLPROPERTIES ({pairs}) "
            f"AS {_union_sql(table.parts(), table.read().schema)}"
        )

    def table(self, dataset_name: str) -> DataFrame:
        return self._spark.table(self._qualified(dataset_name))

    def listing(self) -> DataFrame:
        """Return one row per registered dataset, with its size, querying only the catalog."""
        summary_dfs = []
        for view in self._spark.sql(f"SHOW VIEWS IN {self._name}").collect():
            if view.isTemporary:
                continue
            name = self._qualified(view.viewName)
            properties = dict(self._spark.sql(f"SHOW TBLPROPERTIES {name}").collect())
            if DATASET_PROPERTY not in properties:
                continue
            details = self._spark.sql(f"DESCRIBE EXTENDED {name}").collect()
            view_df = self._spark.table(name)
            summary_columns = alias_columns(
                dataset=lit(view.viewName),
                kind=lit(properties[DATASET_PROPERTY]),
                quality=lit(properties.get("quality")).cast("string"),
                description=lit({key: value for key, value, _ in details}["Comment"]),
                column_count=lit(len(view_df.columns)),
                row_count="count(*)",
            )
            summary_dfs.append(view_df.agg(*summary_columns))
        if not summary_dfs:
            raise LookupError(f"no dataset is registered in {self._name}")
        return reduce(DataFrame.unionByName, summary_dfs)

    def _qualified(self, dataset_name: str) -> str:
        return f"{self._name}.{quoted_name(dataset_name)}"


def _union_sql(parts: list[TableSlice], schema: StructType) -> str:
    """Build a UNION ALL query over the table slices, filling missing columns with null."""

    def build_select(available_columns: list[str]) -> str:
        columns = []
        for field in schema:
            value = (
                quoted_name(field.name) if field.name in available_columns else "NULL"
            )
            columns.append(
                f"CAST({value} AS {field.dataType.simpleString()}) AS {quoted_name(field.name)}"
            )
        return f"SELECT {', '.join(columns)}"

    queries = []
    for part in parts:
        options = ", ".join(
            f"{sql_string_literal(option)} = 'true'" for option in part.options
        )
        source = f"parquet.{quoted_name(part.path)}" + (
            f" WITH ({options})" if options else ""
        )
        queries.append(f"{build_select(part.columns)} FROM {source} WHERE {part.where}")
    return " UNION ALL ".join(queries) or f"{build_select([])} WHERE false"
