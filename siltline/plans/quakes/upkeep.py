"""Table maintenance: clustering, compaction, retention, and file layout reports."""

from __future__ import annotations

import logging
import math
from collections import Counter
from dataclasses import dataclass
from datetime import UTC, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from siltline.functions.columns import null_safe_row_hash
from siltline.functions.times import clock_or_now, epoch_millis
from siltline.operators.layout import (
    TARGET_FILE_BYTES,
    Footprint,
    get_batch_file_stats,
    compact_batches,
    file_ranges,
    get_table_file_stats,
    layout_report,
    optimize,
    read_between,
    write_clustered,
)
from siltline.operators.rescue import RESCUED_DATA, is_corrupt_record
from siltline.operators.retention import RETENTION, clear_expired
from siltline.plans.quakes.bronze import ingest_lines
from siltline.plans.quakes.events import (
    CLUSTER_BY,
    EVENT_FIELDS,
    QUERY_CLOCK,
    RISK_SCORE,
    load_day,
)
from siltline.sources.batch_table import BATCH_ID, BatchTable
from siltline.sources.datasets import load, get_table_size_bytes
from siltline.sources.records import from_records
from siltline.sources.snapshot_table import Change, SnapshotTable
from siltline.sources.workspace import make_scratch_path
from siltline.streaming.drain import allowing_planned_failure, failing_after
from siltline.streaming.replay import Replay

log = logging.getLogger(__name__)

# Maximum number of rows a micro-batch writes to one file.
_SMALL_FILE_ROWS = 100_000
_MIN_SMALL_FILES = 16
_BATCHES_PER_LOAD = 8
# Cluster even a small table into a 4x4 grid of files so that reads can use data skipping.
_MIN_CLUSTERED_FILES = 16


@dataclass(frozen=True)
class MaintenanceReport:
    """Live file statistics before and after maintenance, and the expired files still in storage."""

    before: Footprint
    after: Footprint
    expired_files: DataFrame


def run_maintenance(
    table: SnapshotTable,
    target_file_bytes: int = TARGET_FILE_BYTES,
    retention: timedelta = RETENTION,
    clock: datetime | None = None,
) -> MaintenanceReport:
    """Cluster a table by key and time into files of the target size, and clean up files past the retention period."""
    clock = clock_or_now(clock)
    before = get_table_file_stats(table)
    after = (
        get_table_file_stats(table)
        if optimize(table, CLUSTER_BY, target_file_bytes, clock)
        else before
    )
    log.info("upkeep of %s: %s before, %s after", table.path, before, after)
    return MaintenanceReport(before, after, clear_expired(table, clock, retention))


def create_optimized_copy(
    events: DataFrame, target_file_bytes: int = TARGET_FILE_BYTES
) -> DataFrame:
    """Write events as many small files, run maintenance, and return each row with its file number."""
    table = SnapshotTable(
        events.sparkSession, make_scratch_path(events.sparkSession, "quakes")
    )
    rows_per_file = min(max(events.count() // _MIN_SMALL_FILES, 1), _SMALL_FILE_ROWS)
    table.overwrite(events, Change("CREATE", QUERY_CLOCK), rows_per_file)
    run_maintenance(table, target_file_bytes, clock=QUERY_CLOCK)
    file_no = F.regexp_extract("_metadata.file_name", r"part-(\d+)", 1).cast("int")
    return table.read().select(*EVENT_FIELDS, "_updated_at", file_no.alias("file_no"))


def compact_bronze(
    bronze: BatchTable, target_file_bytes: int = TARGET_FILE_BYTES
) -> tuple[Footprint, Footprint]:
    """Compact the bronze table between ingestion runs and return its live file statistics before and after."""
    before = get_table_file_stats(bronze)
    after = (
        get_table_file_stats(bronze)
        if compact_batches(bronze, target_file_bytes)
        else before
    )
    log.info("compaction of %s: %s before, %s after", bronze.path, before, after)
    return before, after


def quakes_table_optimize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current-state table after small-file compaction, with each row's new file number."""
    return create_optimized_copy(load(spark, data_dir, "quake_current"))


def quakes_compact_bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact bronze micro-batch files and return per-load statistics, reconciling rows to verify that none changed."""
    bronze = load(spark, data_dir, "quake_bronze")
    table = BatchTable(spark, make_scratch_path(spark, "quakes"))
    # Count days from year 1 to keep batch ids non-negative. Each task assigns a day's rows to batches round-robin.
    day_no = F.datediff(load_day(), F.expr("DATE '0001-01-01'")).alias("day_no")
    batch_id = (
        day_no * _BATCHES_PER_LOAD + F.monotonically_increasing_id() % _BATCHES_PER_LOAD
    )
    table.backfill(
        bronze.sortWithinPartitions("_ingested_at").withColumn(BATCH_ID, batch_id)
    )

    def count_files_per_day() -> Counter[int]:
        counts = Counter()
        for folder, stats in get_batch_file_stats(table).items():
            counts[folder.first // _BATCHES_PER_LOAD] += stats.files
        return counts

    def hash_rows(df: DataFrame, stored_flag: int) -> DataFrame:
        columns = {
            "rescued": F.isnotnull(RESCUED_DATA),
            "digest": null_safe_row_hash(bronze.columns),
            "stored": F.lit(stored_flag),
        }
        return df.withColumns(columns).select(
            load_day(), day_no, "arrival_id", *columns
        )

    files_before = count_files_per_day()
    compact_batches(table, load_of=lambda batch_id: batch_id // _BATCHES_PER_LOAD)
    file_counts = [
        (day, files_before[day], files_after)
        for day, files_after in count_files_per_day().items()
    ]

    # Group identical rows, counting compacted rows as +1 and input rows as -1. A nonzero sum indicates a mismatch.
    reconciled = (
        hash_rows(table.read(), 1)
        .union(hash_rows(bronze, 0))
        .groupBy("load_day", "day_no", "arrival_id", "rescued", "digest")
        .agg(
            F.sum("stored").alias("stored"),
            F.expr("abs(sum(2 * stored - 1)) AS changed"),
        )
    )
    load_stats = reconciled.groupBy("load_day", "day_no").agg(
        F.sum("stored").alias("row_count"),
        F.expr("count(DISTINCT if(stored > 0, arrival_id, NULL)) AS distinct_arrivals"),
        F.expr("sum(if(rescued, stored, 0)) AS rescued_rows"),
        F.sum("changed").alias("changed_rows"),
    )
    file_counts_df = from_records(
        spark, file_counts, "day_no int, files_before bigint, files_after bigint"
    )
    return load_stats.join(file_counts_df, "day_no").drop("day_no")


def quakes_bronze_upkeep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-batch bronze statistics, compacting after every ingestion run and then replaying the last batch."""
    root = make_scratch_path(spark, "quakes")
    landing = Replay(load(spark, data_dir, "quake_lines"), F.col("batch_no"))
    bronze = BatchTable(spark, f"{root}/bronze")
    file_counts = []
    state_paths = (f"{root}/checkpoint", f"{root}/schema")
    batch_nos = landing.waiting()
    for batch_no in batch_nos:
        landing.release(batch_no)
        # Inject a failure after the last run's write so the next run replays a batch that is already compacted.
        with allowing_planned_failure():
            ingest_lines(
                landing.stream(),
                bronze,
                *state_paths,
                wrap=failing_after if batch_no == batch_nos[-1] else None,
            )
        file_counts.append(
            (batch_no, *(stats.files for stats in compact_bronze(bronze)))
        )
    ingest_lines(landing.stream(), bronze, *state_paths)

    metrics = {
        "row_count": F.count("*"),
        "distinct_lines": F.count_distinct("line_id"),
        "corrupt_rows": F.count_if(is_corrupt_record()),
        "source_files": F.count_distinct("_source_file"),
        "event_count": F.count_distinct("event_id"),
        "scored_rows": F.count(RISK_SCORE),
    }
    batch_stats = (
        bronze.read()
        .groupBy("batch_no")
        .agg(*(metric.alias(name) for name, metric in metrics.items()))
    )
    file_counts_df = from_records(
        spark, file_counts, "batch_no int, files_before bigint, files_after bigint"
    )
    return (
        file_counts_df.join(batch_stats, "batch_no", "left")
        .select("batch_no", *metrics, "files_before", "files_after")
        .fillna(0)
    )


def quakes_clustered_reads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a point lookup for the minimum event id and a range scan for March 1-3 on a clustered copy of bronze."""
    table = _create_clustered_copy(spark, data_dir, "quake_bronze")
    min_event_id = file_ranges(table).agg(F.min("min_event_id")).first()[0]
    start, end = (epoch_millis(datetime(2026, 3, day, tzinfo=UTC)) for day in (1, 4))
    scans = {
        "by_key": read_between(table, "event_id", min_event_id, min_event_id),
        "by_time": read_between(table, "event_time", start, end - 1),
    }
    results = []
    for name, scan in scans.items():
        log.info(
            "%s: %d of %d files could match", name, scan.files_read, scan.files_total
        )
        results.append(
            scan.rows.select(
                F.lit(name).alias("read_name"), "arrival_id", *CLUSTER_BY, "magnitude"
            )
        )
    return DataFrame.unionByName(*results)


def quakes_layout_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report size, row count, key ranges and overlaps for each file in a clustered copy of the current-state table."""
    report = layout_report(_create_clustered_copy(spark, data_dir, "quake_current"))
    renamed = report.withColumnRenamed("file_path", "file_name")
    return renamed.withColumn("file_name", F.substring_index("file_name", "/", -1))


def _create_clustered_copy(
    spark: SparkSession, data_dir: str, table_name: str
) -> SnapshotTable:
    table = SnapshotTable(spark, make_scratch_path(spark, "quakes"))
    num_files = max(
        _MIN_CLUSTERED_FILES,
        math.ceil(
            get_table_size_bytes(spark, data_dir, table_name) / TARGET_FILE_BYTES
        ),
    )
    write_clustered(table, load(spark, data_dir, table_name), CLUSTER_BY, num_files)
    return table
