"""Per-load table versioning: version history, rollback and version expiration."""

from __future__ import annotations

from datetime import UTC, datetime, timedelta

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from siltline.functions.columns import struct_of
from siltline.functions.times import DAY, clock_or_now, utc_midnight, utc_day
from siltline.operators.retention import expired_files, expired_versions, version_log
from siltline.plans.quakes.events import (
    EVENT_KEY,
    QUERY_CLOCK,
    load_day,
    count_rows_by_load,
    staged_events,
)
from siltline.plans.quakes.silver import (
    SILVER_COLUMNS,
    copy_current_state,
    merge_staged,
)
from siltline.sources.datasets import load
from siltline.sources.snapshot_table import Change, SnapshotTable, Version
from siltline.sources.workspace import materialize, make_scratch_path

# Commit time of the initial table version, which must predate every replayed load.
_INITIAL_VERSION_TIME = datetime(1900, 1, 1, tzinfo=UTC)
_MERGED_LOADS_KEY = "merged_loads"


def merge_loads(bronze: DataFrame, target: SnapshotTable) -> None:
    """Merge pending daily loads in order, committing each as a version timestamped with its load day.

    A day is merged again if its row count or latest ingestion time has changed since its last merge. Bronze is staged
    once for all loads, and each merge reads only its own day's partition.
    """
    merged_loads = target.properties.get(_MERGED_LOADS_KEY, {})
    loads = sorted(
        bronze.groupBy(load_day())
        .agg(F.count("*"), F.max(F.unix_micros("_ingested_at")))
        .collect()
    )
    pending = {
        day: stats
        for day, *stats in loads
        if merged_loads.get(day.isoformat()) != stats
    }
    if not pending:
        return
    reports = bronze.filter(F.col("_ingested_at") >= utc_midnight(min(pending))).select(
        "*", load_day()
    )
    staged = materialize(
        staged_events(reports, SILVER_COLUMNS, per=["load_day"]),
        partition_by="load_day",
    )
    for day, (source_rows, last_ingested) in pending.items():
        merged_loads = {**merged_loads, day.isoformat(): [source_rows, last_ingested]}
        parameters = {"load_day": day.isoformat(), "source_rows": source_rows}
        commit = Change(
            "MERGE",
            utc_midnight(day),
            parameters,
            properties={_MERGED_LOADS_KEY: merged_loads},
        )
        merge_staged(
            staged.filter(F.col("load_day") == day).drop("load_day"), target, commit
        )


def roll_back(
    table: SnapshotTable, to_before: datetime, clock: datetime | None = None
) -> Version:
    """Restore the table's state just before ``to_before`` as a new version. Rolled-back versions stay readable."""
    return table.restore(
        table.version_at(to_before - timedelta(microseconds=1)).number,
        clock_or_now(clock),
    )


def quakes_load_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the bronze loads into the current-state table and return each version with its merge metrics."""
    current = copy_current_state(spark, data_dir, _INITIAL_VERSION_TIME)
    merge_loads(load(spark, data_dir, "quake_bronze"), current)
    merges = version_log(current).filter("operation = 'MERGE'")
    return merges.withColumn(
        "load", F.from_json("parameters", "load_day date, source_rows bigint")
    ).selectExpr(
        "version_no",
        "load.load_day",
        "operation",
        "load.source_rows",
        *(
            f"metrics.{action}_rows AS {action}_rows"
            for action in ("inserted", "updated", "skipped")
        ),
        "metrics.inserted_rows + metrics.updated_rows + metrics.skipped_rows + metrics.kept_rows AS table_rows",
    )


def quakes_restore_version(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll the current-state table back to before the 7 March load and flag the rows that changed."""
    current = copy_current_state(spark, data_dir, _INITIAL_VERSION_TIME)
    merge_loads(load(spark, data_dir, "quake_bronze"), current)
    value_cols = ["magnitude", "place", "event_time", "depth_km", "_source_file"]
    before = current.read().select(*EVENT_KEY, struct_of(value_cols).alias("undone"))
    roll_back(current, datetime(2026, 3, 7, tzinfo=UTC), QUERY_CLOCK)
    rolled_back = ~struct_of(value_cols).eqNullSafe(F.col("undone"))
    return (
        current.read()
        .join(before, EVENT_KEY, "left")
        .select(*EVENT_KEY, *value_cols, rolled_back.alias("rolled_back"))
    )


def quakes_expire_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the files freed by each expired version of a table that is fully overwritten after every load."""
    bronze = load(spark, data_dir, "quake_bronze")
    table = SnapshotTable(spark, make_scratch_path(spark, "quakes"))
    for day in count_rows_by_load(bronze):
        commit = Change("WRITE", utc_midnight(day), metrics=Observation())
        snapshot = bronze.filter(F.col("_ingested_at") < utc_midnight(day) + DAY)
        table.overwrite(
            snapshot.observe(commit.metrics, F.count("*").alias("row_count")), commit
        )

    expired_totals = (
        expired_files(table, QUERY_CLOCK)
        .groupBy("version_no")
        .agg(
            F.count("*").alias("expired_files"),
            F.sum("file_bytes").alias("expired_bytes"),
        )
    )
    return (
        version_log(table)
        .join(expired_totals, "version_no", "left")
        .select(
            utc_day("committed_at").alias("load_day"),
            "metrics.row_count",
            "superseded_at",
            F.col("version_no")
            .isin(expired_versions(table, QUERY_CLOCK))
            .alias("expired"),
            "expired_files",
            "expired_bytes",
        )
        .fillna(0, ["expired_files", "expired_bytes"])
    )
