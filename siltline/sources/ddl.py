"""DDL helpers that escape data-derived identifiers and paths to prevent SQL injection."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import SparkSession
from pyspark.sql.types import StructField

from siltline.functions.columns import quoted
from siltline.sources.filesystem import Location


def build_location_clause(spark: SparkSession, path: str) -> str:
    """Build an absolute ``LOCATION`` clause, as the catalog and Spark's writers resolve relative paths differently."""
    escaped_path = (
        Location(spark, path).absolute().replace("\\", "\\\\").replace("'", "\\'")
    )
    return f"LOCATION '{escaped_path}'"


def build_column_definitions(fields: Iterable[StructField]) -> str:
    """Build the comma-separated column definitions for a DDL statement."""
    return ", ".join(
        f"{quoted(field.name)} {field.dataType.simpleString()}" for field in fields
    )


def drop_external_table(spark: SparkSession, table_name: str) -> None:
    """Drop an external table if it exists. Raise for a managed table, since dropping it would delete its files."""
    if spark.catalog.tableExists(table_name):
        if spark.catalog.getTable(table_name).tableType != "EXTERNAL":
            raise ValueError(
                f"{table_name} is not an external table, and will not be replaced"
            )
        spark.sql(f"DROP TABLE {table_name}")
