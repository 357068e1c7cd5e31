"""End-to-end seismic pipeline: landing to bronze, quarantine, current state and history, then table maintenance.

Each table records the last bronze batch it processed and reads only later batches. No stage reprocesses old
bronze rows, and a run interrupted after any stage is completed by the next run. Merges write only changed rows,
as a new layer of the target table.
"""

from __future__ import annotations

import logging
from collections.abc import Collection
from dataclasses import dataclass, field
from datetime import UTC, datetime, timedelta
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from siltline.functions.columns import any_of, quoted
from siltline.functions.times import EPOCH, clock_or_now
from siltline.operators.dedup import latest_per_key
from siltline.operators.history import (
    LAST_OPENED_AT,
    chain_versions,
    open_versions,
    find_new_versions,
)
from siltline.operators.layers import COMPACTION_RATIO_THRESHOLD, LayeredTable
from siltline.operators.layout import compact_batches
from siltline.operators.quality import add_quarantine_metadata, split_by_contract
from siltline.operators.rescue import RESCUED_DATA
from siltline.operators.retention import RETENTION, expired_batch_files, expired_files
from siltline.operators.upsert import get_upserted_rows
from siltline.plans.quakes.bronze import ingest_lines
from siltline.plans.quakes.events import (
    APPROVED_SCHEMA,
    CLUSTER_BY,
    EVENT_KEY,
    MAGNITUDE_RANGE,
    MIGRATED_FIELDS,
    QUERY_CLOCK,
    RISK_SCORE,
    SEQUENCE_COLUMNS,
    SILVER_MIGRATION,
    TRACKED_COLUMNS,
)
from siltline.plans.quakes.landing import TRACE_FIELDS
from siltline.session import run_concurrently
from siltline.sources.batch_table import BATCH_ID, BatchTable
from siltline.sources.datasets import load
from siltline.sources.records import from_records
from siltline.sources.schema_log import SchemaLog
from siltline.sources.snapshot_table import LAST_BATCH, Change
from siltline.sources.workspace import passing_stages, make_scratch_path
from siltline.streaming.replay import Replay

log = logging.getLogger(__name__)

_RETENTION_CLOCK = datetime(2026, 3, 24, tzinfo=UTC)


@dataclass(frozen=True)
class RunReport:
    """Run summary: table row counts, the number of current events with a magnitude outside 0..10, and expired files."""

    bronze: int
    quarantine: int
    current: int
    history: int
    out_of_range: int
    expired_files: DataFrame | None = field(default=None, compare=False, repr=False)


class Medallion:
    """Manages the seismic tables under one root path. ``staged`` holds the latest valid record for each event.

    A row with a value in any unapproved field is quarantined. Fields in ``tolerated`` are exempt, but are kept
    in bronze only. Files expire once they have been unreferenced for longer than ``retention``.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        tolerated: Collection[str] = TRACE_FIELDS,
        retention: timedelta = RETENTION,
    ):
        self.spark = spark
        self.tolerated = set(tolerated)
        self.retention = retention
        self.bronze = BatchTable(spark, f"{root}/bronze")
        self.quarantine = BatchTable(spark, f"{root}/quarantine")
        keep_latest = partial(latest_per_key, keys=EVENT_KEY, order=[BATCH_ID])
        self.staged = LayeredTable(spark, f"{root}/staged", EVENT_KEY, keep_latest)
        self.current = LayeredTable(
            spark, f"{root}/current", EVENT_KEY, keep_latest, CLUSTER_BY
        )
        self.history = LayeredTable(
            spark, f"{root}/history", EVENT_KEY, partial(chain_versions, keys=EVENT_KEY)
        )
        self._layered = {
            "staged": self.staged,
            "current": self.current,
            "history": self.history,
        }
        self._checkpoint = f"{root}/state/checkpoint"
        self._schema_location = f"{root}/state/schema"

    def run(
        self,
        lines: DataFrame,
        clock: datetime | None = None,
        expire_as_of: datetime | None = None,
    ) -> RunReport:
        """Run every stage on the stream's new lines. Retention is evaluated at ``expire_as_of`` (default ``clock``)."""
        clock = clock_or_now(clock)
        self.ingest(lines)
        run_concurrently(
            self.spark,
            lambda: self.quarantine_violations(clock),
            lambda: self.stage(clock),
        )
        run_concurrently(
            self.spark,
            lambda: self.update_current_state(clock),
            lambda: self.update_history(clock),
        )

        def run_maintenance() -> DataFrame:
            self.compact(clock)
            return self.expired_files(expire_as_of or clock)

        counts, expired = run_concurrently(self.spark, self.row_counts, run_maintenance)
        report = RunReport(**counts, expired_files=expired)
        log.info("seismic run at %s: %s", clock, report)
        return report

    def ingest(self, lines: DataFrame) -> None:
        ingest_lines(lines, self.bronze, self._checkpoint, self._schema_location)

    def quarantine_violations(self, clock: datetime) -> None:
        """Quarantine new rows that have rescued data, an unapproved field or a null key."""
        rejected = add_quarantine_metadata(
            self._split_new_rows(self.quarantine.last_batch)[1], clock
        ).drop(BATCH_ID)
        self.quarantine.create_if_absent(rejected.schema)
        if self.quarantine.last_batch < self.bronze.last_batch:
            self.quarantine.append(rejected, self.bronze.last_batch)

    def stage(self, clock: datetime) -> None:
        """Deduplicate new valid rows against the staged table, writing only those that are the latest per event."""
        if not self._is_behind(self.staged, self.bronze):
            return
        candidates = SILVER_MIGRATION.apply(
            self._split_new_rows(self.staged.last_batch)[0]
        )
        # Rows read from plain files have no line_id, so a hash breaks ties deterministically across retries.
        fallback_order = ["landed_at", "_source_file", F.xxhash64(*MIGRATED_FIELDS)]
        order = [
            "event_time",
            *(["line_id"] if "line_id" in candidates.columns else fallback_order),
        ]
        with passing_stages(self.spark):
            if self.staged.has_layers():
                candidates = candidates.unionByName(
                    self.staged.read_matching(candidates.select(*EVENT_KEY).distinct())
                )
            updates = latest_per_key(candidates, EVENT_KEY, order).filter(
                F.col(BATCH_ID) > self.staged.last_batch
            )
            self.staged.add(updates, self._up_to(self.bronze, clock))

    def update_current_state(self, clock: datetime) -> None:
        """Upsert newly staged events into the current-state table."""
        if not self._is_behind(self.current, self.staged):
            return
        with passing_stages(self.spark):
            updates = self._newly_staged(self.current).withColumn(
                "_updated_at", F.lit(clock)
            )
            if self.current.has_layers():
                updates = get_upserted_rows(
                    self.current.read_matching(updates.select(*EVENT_KEY)),
                    updates,
                    EVENT_KEY,
                    SEQUENCE_COLUMNS,
                )
            self.current.add(
                updates.sortWithinPartitions(*CLUSTER_BY),
                self._up_to(self.staged, clock),
            )

    def update_history(self, clock: datetime) -> None:
        """Open an SCD Type 2 version for each newly staged record that adds an event or changes a tracked column.

        New versions are valid from ``clock``, or from just after the previous run's versions if it has not advanced.
        """
        if not self._is_behind(self.history, self.staged):
            return
        last_opened_at = self.history.layers.properties.get(LAST_OPENED_AT)
        valid_from = (
            max(clock, datetime.fromisoformat(last_opened_at) + timedelta.resolution)
            if last_opened_at
            else clock
        )
        with passing_stages(self.spark):
            source = self._newly_staged(self.history).drop(BATCH_ID)
            if self.history.has_layers():
                new_versions = find_new_versions(
                    self.history.read_matching(source.select(*EVENT_KEY)),
                    source,
                    EVENT_KEY,
                    TRACKED_COLUMNS,
                    valid_from,
                )
            else:
                new_versions = open_versions(source, valid_from)
            self.history.add(
                new_versions,
                self._up_to(self.staged, clock).keeping(
                    **{LAST_OPENED_AT: valid_from.isoformat()}
                ),
            )

    def compact(self, clock: datetime) -> None:
        """Compact small bronze files and flatten the layered tables where needed, without changing any rows."""
        flatten_tasks = (
            partial(table.flatten, clock) for table in self._layered.values()
        )
        compact_bronze = partial(
            compact_batches,
            self.bronze,
            clock=clock,
            least_growth=COMPACTION_RATIO_THRESHOLD,
        )
        run_concurrently(self.spark, compact_bronze, *flatten_tasks)

    def expired_files(self, clock: datetime) -> DataFrame:
        """List unreferenced files from any run that are past the retention period, by ``table_name``.

        ``retired_by_batch`` is the last bronze batch of the run that superseded the file. Nothing is deleted.
        """
        files_by_table = {
            name: expired_files(table.layers, clock, self.retention)
            for name, table in self._layered.items()
        }
        files_by_table["bronze"] = expired_batch_files(
            self.bronze, clock, self.retention
        )
        tagged_files = (
            files.select(
                F.lit(name).alias("table_name"),
                "file_path",
                "file_bytes",
                "retired_by_batch",
            )
            for name, files in files_by_table.items()
        )
        return reduce(DataFrame.union, tagged_files)

    def row_counts(self) -> dict[str, int]:
        tables = {
            "bronze": self.bronze,
            "quarantine": self.quarantine,
            "history": self.history.layers,
        }
        counts = (
            table.read().selectExpr(f"'{name}'", "count(*)")
            for name, table in tables.items()
        )
        event_counts = self.current.read(*EVENT_KEY, BATCH_ID, "magnitude").agg(
            F.count("*").alias("current"),
            F.count_if(~MAGNITUDE_RANGE.holds()).alias("out_of_range"),
        )
        return dict(
            reduce(
                DataFrame.union,
                counts,
                event_counts.unpivot([], event_counts.columns, "name", "count"),
            ).collect()
        )

    def _split_new_rows(self, after_batch: int) -> tuple[DataFrame, DataFrame]:
        unapproved = set(
            SchemaLog(self.spark, self._schema_location).latest().names
        ) - set(APPROVED_SCHEMA.names)
        violations = {
            "rescued": F.isnotnull(RESCUED_DATA),
            "unapproved": any_of(
                F.isnotnull(quoted(name))
                for name in sorted(unapproved - self.tolerated)
            ),
            "missing_key": F.isnull("event_id"),
        }
        valid, rejected = split_by_contract(self.bronze.read(after_batch), violations)
        return valid.drop(RESCUED_DATA, *unapproved), rejected

    def _newly_staged(self, target: LayeredTable) -> DataFrame:
        recent = self.staged.read_layers_since(target.last_batch)
        return self.staged.combine(recent.filter(F.col(BATCH_ID) > target.last_batch))

    @staticmethod
    def _is_behind(table: LayeredTable, source: BatchTable | LayeredTable) -> bool:
        return not table.layers.exists() or table.last_batch < source.last_batch

    @staticmethod
    def _up_to(source: BatchTable | LayeredTable, clock: datetime) -> Change:
        return Change("MERGE", clock, properties={LAST_BATCH: source.last_batch})


def quakes_medallion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the pipeline once per landed batch and return each event's current state and version count."""
    landing = Replay(load(spark, data_dir, "quake_lines"), F.col("batch_no"))
    medallion = Medallion(spark, make_scratch_path(spark, "medallion"), tolerated=())
    for run_no, batch_no in enumerate(landing.waiting() or [0]):
        landing.release(batch_no)
        medallion.run(landing.stream(), QUERY_CLOCK + timedelta(hours=run_no))
    version_counts = (
        medallion.history.layers.read()
        .groupBy(*EVENT_KEY)
        .agg(F.count("*").alias("version_count"))
    )
    return (
        medallion.current.read()
        .select(*MIGRATED_FIELDS, RISK_SCORE, "batch_no")
        .join(version_counts, EVENT_KEY)
    )


def quakes_workflow_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return row counts per table and pipeline run, with the count and size of expired files each run superseded."""
    lines = load(spark, data_dir, "quake_lines")
    landing = Replay(lines, F.col("batch_no"))
    medallion = Medallion(spark, make_scratch_path(spark, "medallion"), tolerated=())
    runs = []
    expired = medallion.expired_files(_RETENTION_CLOCK)
    for batch_no, last_landed_micros in sorted(
        lines.groupBy("batch_no").agg(F.max(F.unix_micros("landed_at"))).collect()
    ):
        run_at = EPOCH + timedelta(microseconds=last_landed_micros)
        landing.release(batch_no)
        report = medallion.run(landing.stream(), run_at, expire_as_of=_RETENTION_CLOCK)
        run_metadata = (
            run_at,
            run_at < _RETENTION_CLOCK - medallion.retention,
            medallion.bronze.last_batch,
        )
        runs += [
            (name, batch_no, getattr(report, name), *run_metadata)
            for name in ("bronze", "current", "history")
        ]
        expired = report.expired_files

    join_keys = ["table_name", "retired_by_batch"]
    expired_totals = expired.groupBy(*join_keys).agg(
        F.count("*").alias("expired_files"), F.sum("file_bytes").alias("expired_bytes")
    )
    schema = "table_name string, batch_no int, row_count bigint, run_at timestamp, past_retention boolean"
    run_log = from_records(spark, runs, f"{schema}, retired_by_batch bigint")
    return (
        run_log.join(expired_totals, join_keys, "left")
        .drop("retired_by_batch")
        .fillna(0, ["expired_files", "expired_bytes"])
    )
