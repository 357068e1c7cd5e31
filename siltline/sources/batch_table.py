"""An append-only Parquet table with one directory per micro-batch and compaction of small adjacent batches."""

from __future__ import annotations

import hashlib
import re
from collections.abc import Callable, Iterable, Sequence
from datetime import datetime
from functools import reduce
from typing import Any, NamedTuple
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from siltline.sources.ddl import (
    build_column_definitions,
    drop_external_table,
    build_location_clause,
)
from siltline.sources.filesystem import (
    SUCCESS_MARKER_CONF,
    Location,
    UniqueFolder,
    is_complete,
    mark_complete,
    write_once,
)
from siltline.sources.records import to_parquet_bytes, from_records
from siltline.sources.schema_log import SchemaLog, get_added_fields

BATCH_ID = "_batch_id"

_FOLDER_NAME_PATTERN = re.compile(rf"{BATCH_ID}=(\d+)|batches-(\d+)-(\d+)")
_MERGE_MANIFEST_FILE = "_merged.json"


class BatchFolder(NamedTuple):
    """A directory holding either a single appended batch or the compacted batches ``first..last``."""

    first: int
    last: int
    is_merged: bool = False

    @property
    def name(self) -> str:
        return (
            f"batches-{self.first}-{self.last}"
            if self.is_merged
            else f"{BATCH_ID}={self.last}"
        )


class BatchTable:
    """A table of ``_batch_id=N`` and ``batches-M-N`` directories, optionally registered in the catalog as ``name``.

    A directory is active from when its commit marker is written until a compacted directory supersedes it. Appends
    are idempotent, which turns the at-least-once calls of ``foreachBatch`` into exactly-once writes. Batches may add
    columns, which are null in earlier rows. When read through the catalog, compacted rows report the last batch ID
    of their directory.
    """

    def __init__(self, spark: SparkSession, path: str, name: str | None = None):
        self.spark = spark
        self.path = path
        self.name = name
        self._folder = Location(spark, path)
        self._schemas = SchemaLog(spark, f"{path}/_schema")
        self._next_batch: int | None = None

    def folders(self) -> list[BatchFolder]:
        """Return the active directories in batch order."""
        active_folders: list[BatchFolder] = []
        for folder in self._all_folders():
            if (
                not active_folders or folder.last > active_folders[-1].last
            ) and self._is_complete(folder):
                active_folders.append(folder)
        return active_folders

    def replaced_folders(self) -> dict[BatchFolder, BatchFolder]:
        """Map each superseded directory still in storage to the compacted directory that replaced it."""
        replacements, enclosing_folders = {}, []
        for folder in self._all_folders():
            while enclosing_folders and enclosing_folders[-1].last < folder.last:
                enclosing_folders.pop()
            if enclosing_folders:
                replacements[folder] = enclosing_folders[-1]
            if folder.is_merged and self._is_complete(folder):
                enclosing_folders.append(folder)
        return replacements

    def merged_at(self, folder: BatchFolder) -> datetime:
        return datetime.fromisoformat(
            (self._folder / folder.name / _MERGE_MANIFEST_FILE).read_json()["merged_at"]
        )

    @property
    def last_batch(self) -> int:
        """The ID of the latest committed batch, or -1 if there is none."""
        newest_first = sorted(self._all_folders(), key=lambda folder: -folder.last)
        return next(
            (folder.last for folder in newest_first if self._is_complete(folder)), -1
        )

    def growth_since(self, batch_id: int) -> float:
        """Return the ratio of bytes added after ``batch_id`` to bytes up to and including it, or 0 with no baseline."""
        folder_sizes = {
            folder: (self._folder / folder.name).total_bytes()
            for folder in self.folders()
        }
        baseline_bytes = sum(
            size for folder, size in folder_sizes.items() if folder.first <= batch_id
        )
        return (
            sum(folder_sizes.values()) / baseline_bytes - 1 if baseline_bytes else 0.0
        )

    def create_if_absent(self, schema: StructType) -> None:
        """Record the schema and register the table so that it can be read while still empty."""
        self._schemas.extend(schema)
        self.register()

    def register(self) -> None:
        """Sync the catalog with storage, since a new session may be unaware of data written by earlier runs."""
        if self.name is None or not (schema := self._schemas.latest()):
            return
        folders = self.folders()
        catalog = self.spark.catalog
        if not catalog.tableExists(self.name) or catalog.getTable(
            self.name
        ).description == _get_layout_id(folders):
            self._register(self.name, schema, folders)
            return
        # Add all partitions to a staging table before the swap, so readers never see duplicate or missing rows.
        staging_table = re.sub(r"(`?)$", rf"_{uuid4().hex}\1", self.name, count=1)
        self._register(staging_table, schema, folders)
        drop_external_table(self.spark, self.name)
        self.spark.sql(f"ALTER TABLE {staging_table} RENAME TO {self.name}")

    def append(self, df: DataFrame, batch_id: int) -> None:
        """Append a batch unless it is already committed."""
        self._store(df.schema, batch_id, lambda target: write_once(df, target))

    def append_if(
        self, df: DataFrame, batch_id: int, should_commit: Callable[[], bool]
    ) -> bool:
        """Write a batch to a staging directory, then :meth:`append` it only if ``should_commit`` returns true.

        Returns whether this call committed the batch.
        """
        staging_dir = UniqueFolder(self.spark, self.path, ".draft")
        try:
            df.write.option(SUCCESS_MARKER_CONF, "false").parquet(staging_dir.path)
            return should_commit() and self._store(
                df.schema, batch_id, staging_dir.move_to
            )
        finally:
            staging_dir.delete()

    def append_records(
        self, records: Iterable[Sequence[Any]], schema: StructType, batch_id: int
    ) -> None:
        """Like :meth:`append`, but write a few tuples, such as a log entry, without the overhead of a Spark job."""
        self._store(
            schema,
            batch_id,
            lambda target: (target / "part-0.parquet").publish(
                to_parquet_bytes(records, schema)
            ),
        )

    def backfill(self, df: DataFrame) -> None:
        """Write rows partitioned by their ``_batch_id`` in one pass, skipping IDs up to the latest committed batch."""
        self._schemas.extend(df.drop(BATCH_ID).schema)
        staging_dir = (self._folder / BATCH_ID).hidden_sibling("draft")
        df.filter(F.col(BATCH_ID) > self.last_batch).write.partitionBy(
            BATCH_ID
        ).parquet(staging_dir.path)
        for folder in _list_batch_folders(staging_dir):
            mark_complete(staging_dir / folder.name)
            (self._folder / folder.name).set_aside()
            (staging_dir / folder.name).move_to(self._folder / folder.name)
        self.register()

    def merge(
        self, folders: Sequence[BatchFolder], num_files: int, clock: datetime
    ) -> None:
        """Compact adjacent directories into one with up to ``num_files`` files. The originals are not deleted."""
        target = (
            self._folder
            / BatchFolder(folders[0].first, folders[-1].last, is_merged=True).name
        )
        if (target / _MERGE_MANIFEST_FILE).exists():
            return
        target.set_aside()
        self._read(folders).coalesce(num_files).write.parquet(target.path)
        (target / _MERGE_MANIFEST_FILE).publish_json({"merged_at": clock.isoformat()})

    def read(self, after: int = -1) -> DataFrame:
        """Read the committed batches with IDs greater than ``after``, including the ``_batch_id`` column."""
        folders = [folder for folder in self.folders() if folder.last > after]
        df = self._read(folders)
        return (
            df.filter(F.col(BATCH_ID) > after)
            if folders and folders[0].first <= after
            else df
        )

    def read_batch(self, batch_id: int) -> DataFrame:
        """Read a single batch, scanning only its own directory if that is still available."""
        folder = BatchFolder(batch_id, batch_id)
        if self._is_complete(folder):
            return self._read([folder])
        return self.read(after=batch_id - 1).filter(F.col(BATCH_ID) == batch_id)

    def _store(
        self, schema: StructType, batch_id: int, write_batch: Callable[[Location], None]
    ) -> bool:
        """Create the batch directory with ``write_batch`` unless already committed, and return whether it was new."""
        schema = self._schemas.extend(schema)
        folder = BatchFolder(batch_id, batch_id)
        if self._was_merged(folder):
            return False
        target = self._folder / folder.name
        if is_new := not is_complete(target):
            target.set_aside()
            write_batch(target)
            mark_complete(target)
        self._next_batch = max(self._next_batch, batch_id + 1)
        if self.name is not None:
            self._register(self.name, schema, [folder])
        return is_new

    def _was_merged(self, batch: BatchFolder) -> bool:
        # A table has a single writer, so a stream appending the next batch in sequence can skip the directory listing.
        if batch.last == self._next_batch and not (self._folder / batch.name).exists():
            return False
        folders = self._all_folders()
        self._next_batch = max((folder.last for folder in folders), default=-1) + 1
        merged_folders = (folder for folder in folders if folder.is_merged)
        return any(
            folder.first <= batch.last <= folder.last and self._is_complete(folder)
            for folder in merged_folders
        )

    def _read(self, folders: Sequence[BatchFolder]) -> DataFrame:
        data_fields = [
            field for field in self._schemas.latest() if field.name != BATCH_ID
        ]
        schema = StructType([*data_fields, StructField(BATCH_ID, LongType())])
        dfs = []
        if merged_paths := [
            f"{self.path}/{folder.name}" for folder in folders if folder.is_merged
        ]:
            dfs.append(self.spark.read.schema(schema).parquet(*merged_paths))
        if batch_paths := [
            f"{self.path}/{folder.name}" for folder in folders if not folder.is_merged
        ]:
            dfs.append(
                self.spark.read.schema(schema)
                .option("basePath", self.path)
                .parquet(*batch_paths)
            )
        return (
            reduce(DataFrame.union, dfs)
            if dfs
            else from_records(self.spark, [], schema)
        )

    def _all_folders(self) -> list[BatchFolder]:
        return _list_batch_folders(self._folder)

    def _is_complete(self, folder: BatchFolder) -> bool:
        location = self._folder / folder.name
        return (
            (location / _MERGE_MANIFEST_FILE).exists()
            if folder.is_merged
            else is_complete(location)
        )

    def _register(
        self, name: str, schema: StructType, folders: Sequence[BatchFolder]
    ) -> None:
        if not self.spark.catalog.tableExists(name):
            self.spark.sql(
                f"CREATE TABLE {name} ({build_column_definitions(schema)}, {BATCH_ID} bigint) USING parquet "
                f"PARTITIONED BY ({BATCH_ID}) {build_location_clause(self.spark, self.path)} COMMENT '{_get_layout_id(folders)}'"
            )
        elif added_fields := get_added_fields(self.spark.table(name).schema, schema):
            self.spark.sql(
                f"ALTER TABLE {name} ADD COLUMNS ({build_column_definitions(added_fields)})"
            )
        partition_clauses = (
            f"PARTITION ({BATCH_ID} = {folder.last}) {build_location_clause(self.spark, f'{self.path}/{folder.name}')}"
            for folder in folders
        )
        if folders:
            self.spark.sql(
                f"ALTER TABLE {name} ADD IF NOT EXISTS {' '.join(partition_clauses)}"
            )


def _get_layout_id(folders: Sequence[BatchFolder]) -> str:
    """Return a fingerprint that changes with every compaction, used to detect stale catalog entries."""
    merged_names = " ".join(folder.name for folder in folders if folder.is_merged)
    return f"layout {hashlib.sha256(merged_names.encode()).hexdigest()[:16]}"


def _list_batch_folders(parent: Location) -> list[BatchFolder]:
    """List all batch directories, committed or not, with each compacted one before those it supersedes."""
    folders = [
        (
            BatchFolder(int(match[1]), int(match[1]))
            if match[1]
            else BatchFolder(int(match[2]), int(match[3]), True)
        )
        for match in map(_FOLDER_NAME_PATTERN.fullmatch, parent.names())
        if match
    ]
    return sorted(
        folders, key=lambda folder: (folder.first, -folder.last, not folder.is_merged)
    )
