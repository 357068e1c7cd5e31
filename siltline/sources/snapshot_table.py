"""A snapshot-based Parquet table that can be overwritten while it is being read.

Spark cannot overwrite a folder that the same query reads, and a failed overwrite loses the table. Each write
therefore goes to a new folder, and a numbered manifest file then lists the folders that make up the table. Earlier
manifests describe earlier versions. Only one writer per table is supported.
"""

from __future__ import annotations

from collections.abc import Collection, Mapping
from dataclasses import dataclass, field, replace
from datetime import datetime
from threading import Lock
from typing import Any

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from siltline.functions.columns import evaluate_once
from siltline.functions.times import clock_or_now
from siltline.sources.filesystem import Location, UniqueFolder
from siltline.sources.records import from_records
from siltline.sources.schema_log import (
    get_added_fields,
    conform_to_schema,
    require_same_types,
)

DATA_FOLDER = "data"
PARTITION = "_partition"
CONSTRAINTS = "constraints"
LAST_BATCH = "last_batch"


@dataclass(frozen=True)
class Change:
    """Metadata for a commit. ``properties`` carry over to later versions; the rest applies to this version only."""

    operation: str = "WRITE"
    clock: datetime | None = None
    parameters: Mapping[str, Any] = field(default_factory=dict)
    properties: Mapping[str, Any] = field(default_factory=dict)
    metrics: Observation | None = None

    def keeping(self, **properties: Any) -> Change:
        """Return a copy with the given table properties merged in."""
        return replace(self, properties={**self.properties, **properties})


@dataclass(frozen=True)
class Version:
    """Metadata for one table snapshot. ``folders`` are relative to the table's path."""

    number: int
    committed_at: datetime
    operation: str
    parameters: dict[str, Any]
    metrics: dict[str, Any]
    properties: dict[str, Any]
    schema: StructType
    partition_by: str | None
    folders: list[str]


def partition_of(folder: str) -> str:
    """Return the partition value in a folder path, or an empty string for an unpartitioned table."""
    return folder.partition(f"/{PARTITION}=")[2]


class SnapshotTable:
    """A versioned folder of Parquet files.

    ``partition_by`` is a SQL expression that evaluates to a non-null date, integer or boolean, and is fixed when the
    table is created. It lets a write replace some partitions without rewriting the others. Partitions are identified
    by their value cast to a string.
    """

    def __init__(self, spark: SparkSession, path: str, partition_by: str | None = None):
        self.spark = spark
        self.path = path.rstrip("/")
        self.written_folders: list[UniqueFolder] = []
        self._log = Location(spark, f"{self.path}/_versions")
        self._known: dict[int, Version] = {}
        self._committing = Lock()
        self.partition_by = (
            self.version().partition_by if self.exists() else partition_by
        )
        if partition_by not in (None, self.partition_by):
            raise ValueError(
                f"{self.path} is partitioned by {self.partition_by}, not by {partition_by}"
            )

    def exists(self) -> bool:
        return self._version_file(0).exists()

    def version(self, number: int | None = None) -> Version:
        """Return the version with the given number, or the latest by default."""
        number = self._newest_number() if number is None else number
        if number not in self._known:
            if not self._version_file(number).exists():
                raise LookupError(f"{self.path} has no version {max(number, 0)}")
            manifest = self._version_file(number).read_json()
            manifest["committed_at"] = datetime.fromisoformat(manifest["committed_at"])
            self._known[number] = Version(
                **{**manifest, "schema": StructType.fromJson(manifest["schema"])}
            )
        return self._known[number]

    def versions(self) -> list[Version]:
        """Return all versions, oldest first."""
        return [self.version(number) for number in range(self._newest_number() + 1)]

    def version_at(self, timestamp: datetime) -> Version:
        """Return the latest version committed at or before ``timestamp``."""
        for version in map(self.version, range(self._newest_number(), -1, -1)):
            if version.committed_at <= timestamp:
                return version
        raise LookupError(f"{self.path} did not exist at {timestamp}")

    @property
    def properties(self) -> dict[str, Any]:
        return self.version().properties if self.exists() else {}

    @property
    def last_batch(self) -> int:
        """The ID of the last micro-batch applied to the table, or -1 if there is none."""
        return self.properties.get(LAST_BATCH, -1)

    def read(
        self, version: int | None = None, partitions: Collection[str] | None = None
    ) -> DataFrame:
        """Read a version (the latest by default), optionally limited to the given partitions."""
        snapshot = self.version(version)
        folders = self._folders_of(snapshot, partitions)
        if not folders:
            return from_records(self.spark, [], snapshot.schema)
        return self.spark.read.schema(snapshot.schema).parquet(
            *(f"{self.path}/{folder}" for folder in folders)
        )

    def partitions_of(self, df: DataFrame) -> list[str] | None:
        """Return the partitions ``df`` would be written to, or None (the whole table) if it is unpartitioned."""
        if self.partition_by is None:
            return None
        return sorted(
            row[0]
            for row in self._with_partition(df).select(PARTITION).distinct().collect()
        )

    def gathered(self, df: DataFrame) -> DataFrame:
        """Rebalance by partition value to avoid writing many small files. Large partitions are still split."""
        if self.partition_by is None:
            return df
        return self._with_partition(df).hint("rebalance", PARTITION).drop(PARTITION)

    def partitions_since(self, batch_id: int) -> set[str]:
        """Return the partitions whose files have changed since the given micro-batch was applied."""
        return set(
            map(
                partition_of,
                set(self.version().folders) ^ set(self.version_after(batch_id).folders),
            )
        )

    def version_after(self, batch_id: int) -> Version:
        """Return the latest version that includes no micro-batch later than ``batch_id``."""
        version = self.version()
        while version.number > 0 and version.properties.get(LAST_BATCH, -1) > batch_id:
            version = self.version(version.number - 1)
        return version

    def create_if_absent(
        self, schema: StructType, clock: datetime | None = None
    ) -> None:
        """Create an empty table if it does not exist."""
        if not self.exists():
            self._commit(schema, [], Change("CREATE", clock))

    def overwrite(
        self, df: DataFrame, commit: Change = Change(), rows_per_file: int = 0
    ) -> Version:
        """Overwrite the data and the schema. A positive ``rows_per_file`` caps the number of rows in each file."""
        return self._commit(df.schema, self._write(df, commit, rows_per_file), commit)

    def append(
        self, df: DataFrame, commit: Change = Change("APPEND"), rows_per_file: int = 0
    ) -> Version:
        """Append rows. New columns and type changes are rejected before anything is written."""
        return self.replace_partitions(
            [], conform_to_schema(df, self.version().schema), commit, rows_per_file
        )

    def replace_partitions(
        self,
        partitions: Collection[str] | None,
        df: DataFrame,
        commit: Change = Change(),
        rows_per_file: int = 0,
    ) -> Version:
        """Atomically drop the given partitions (all if None) and append ``df``, which may add columns.

        The new rows may belong to any partition. Threads sharing this instance may write disjoint partitions concurrently.
        """
        require_same_types(self.version().schema, df.schema)
        removed = set(self._folders_of(self.version(), partitions))
        added = self._write(df, commit, rows_per_file)
        with self._committing:
            snapshot = self.version()
            schema = StructType(
                [*snapshot.schema, *get_added_fields(snapshot.schema, df.schema)]
            )
            return self._commit(
                schema,
                [folder for folder in snapshot.folders if folder not in removed]
                + added,
                commit,
            )

    def record(self, commit: Change) -> Version:
        """Commit a metadata-only version that updates the table properties."""
        snapshot = self.version()
        return self._commit(snapshot.schema, snapshot.folders, commit)

    def restore(self, number: int, clock: datetime | None = None) -> Version:
        """Commit an earlier version's files and properties as the latest version. No data is copied."""
        snapshot = self.version(number)
        if not all(
            Location(self.spark, f"{self.path}/{folder}").exists()
            for folder in snapshot.folders
        ):
            raise LookupError(
                f"the files of version {number} of {self.path} have been cleared"
            )
        metadata = {
            "operation": "RESTORE",
            "parameters": {"version": number},
            "metrics": {},
        }
        return self._publish(
            replace(
                snapshot,
                number=self._newest_number() + 1,
                committed_at=clock_or_now(clock),
                **metadata,
            )
        )

    def _write(self, df: DataFrame, commit: Change, rows_per_file: int) -> list[str]:
        for name, predicate in (
            {**self.properties, **commit.properties}.get(CONSTRAINTS, {}).items()
        ):
            # Prevent predicate pushdown, which would check rows that a join later removes.
            checked_df = evaluate_once(
                df, "_holds", F.coalesce(F.expr(predicate), F.lit(True))
            )
            assertion = F.assert_true(
                "_holds", f"constraint {name} is violated: {predicate}"
            )
            df = checked_df.filter(assertion.isNull()).drop("_holds")
        folder = UniqueFolder(self.spark, self.path, DATA_FOLDER)
        self.written_folders.append(folder)
        if self.partition_by is None:
            df.write.option("maxRecordsPerFile", rows_per_file).parquet(folder.path)
            return [folder.name]
        writer = self._with_partition(df).write.option(
            "maxRecordsPerFile", rows_per_file
        )
        writer.partitionBy(PARTITION).parquet(folder.path)
        return [
            f"{folder.name}/{name}"
            for name in folder.names()
            if name.startswith(f"{PARTITION}=")
        ]

    def _with_partition(self, df: DataFrame) -> DataFrame:
        return df.withColumn(PARTITION, F.expr(f"string({self.partition_by})"))

    def _commit(
        self, schema: StructType, folders: list[str], commit: Change
    ) -> Version:
        return self._publish(
            Version(
                number=self._newest_number() + 1,
                committed_at=clock_or_now(commit.clock),
                operation=commit.operation,
                parameters=dict(commit.parameters),
                metrics=commit.metrics.get if commit.metrics else {},
                properties={**self.properties, **commit.properties},
                schema=schema.toNullable(),
                partition_by=self.partition_by,
                folders=folders,
            )
        )

    def _publish(self, version: Version) -> Version:
        serialized_fields = {
            "committed_at": version.committed_at.isoformat(),
            "schema": version.schema.jsonValue(),
        }
        self._version_file(version.number).publish_json(
            {**vars(version), **serialized_fields}
        )
        self._known[version.number] = version
        return version

    def _folders_of(
        self, snapshot: Version, partitions: Collection[str] | None
    ) -> list[str]:
        if partitions is None:
            return snapshot.folders
        if partitions and self.partition_by is None:
            raise ValueError(f"{self.path} is not partitioned")
        selected_partitions = set(partitions)
        return [
            folder
            for folder in snapshot.folders
            if partition_of(folder) in selected_partitions
        ]

    def _newest_number(self) -> int:
        number = (
            max(self._known)
            if self._known
            else sum(name.endswith(".json") for name in self._log.names()) - 1
        )
        while self._version_file(number + 1).exists():
            number += 1
        return number

    def _version_file(self, number: int) -> Location:
        return self._log / f"{number:08d}.json"
