"""Tables in the session catalog, and the working directories that a job stores alongside them."""

from __future__ import annotations

from dataclasses import dataclass
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from siltline.functions.columns import quoted
from siltline.sources.batch_table import BatchTable
from siltline.sources.ddl import (
    build_column_definitions,
    drop_external_table,
    build_location_clause,
)
from siltline.sources.schema_log import conform_to_schema
from siltline.sources.snapshot_table import SnapshotTable
from siltline.sources.workspace import make_scratch_path


@dataclass(frozen=True)
class Namespace:
    """A catalog namespace and the storage ``root`` for its tables, landing directories and streaming state."""

    spark: SparkSession
    name: str
    root: str

    @classmethod
    def scratch(cls, spark: SparkSession, prefix: str) -> Namespace:
        """Return a unique namespace for a single run, under the shared scratch directory."""
        return cls(
            spark, f"{prefix}_{uuid4().hex[:12]}", make_scratch_path(spark, prefix)
        )

    def create_if_absent(self) -> None:
        self.spark.sql(
            f"CREATE NAMESPACE IF NOT EXISTS {quoted(self.name)} {build_location_clause(self.spark, self.root)}"
        )

    def table_name(self, table: str) -> str:
        return f"{quoted(self.name)}.{quoted(table)}"

    def table_path(self, table: str) -> str:
        return f"{self.root}/tables/{table}"

    def landing_path(self, feed_name: str) -> str:
        return f"{self.root}/landing/{feed_name}"

    def checkpoint_path(self, stream_name: str) -> str:
        return f"{self.root}/state/checkpoints/{stream_name}"

    def schema_path(self, stream_name: str) -> str:
        return f"{self.root}/state/schemas/{stream_name}"

    def batch_table(self, table: str) -> BatchTable:
        """Return an append-only table in this namespace, creating the namespace if needed."""
        self.create_if_absent()
        return BatchTable(self.spark, self.table_path(table), self.table_name(table))

    def read(self, table: str) -> DataFrame:
        return self.spark.table(self.table_name(table))

    def overwrite(
        self, table: str, df: DataFrame, replace_schema: bool = False
    ) -> DataFrame:
        """Overwrite a table and return it as read from the catalog.

        ``df`` must conform to the existing table's schema unless ``replace_schema`` is set. The catalog entry is
        updated only after the new files are fully written, so a failed load leaves the previous table intact.
        """
        self.create_if_absent()
        qualified_name = self.table_name(table)
        preserve_schema = not replace_schema and self.spark.catalog.tableExists(
            qualified_name
        )
        if preserve_schema:
            df = conform_to_schema(df, self.read(table).schema)
        snapshot_table = SnapshotTable(self.spark, self.table_path(table))
        location = build_location_clause(
            self.spark,
            f"{snapshot_table.path}/{snapshot_table.overwrite(df).folders[0]}",
        )
        if preserve_schema:
            self.spark.sql(f"ALTER TABLE {qualified_name} SET {location}")
        else:
            drop_external_table(self.spark, qualified_name)
            self.spark.sql(
                f"CREATE TABLE {qualified_name} ({build_column_definitions(df.schema)}) USING parquet {location}"
            )
        return self.read(table)
