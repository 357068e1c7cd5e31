"""Point-in-time queries, audits, repairs and backfills for the SCD Type 2 history table."""

from __future__ import annotations

from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from siltline.functions.times import DAY, window_start
from siltline.operators.history import (
    VALID_FROM,
    VALID_TO,
    VALIDITY,
    audit_history,
    changes_between,
    build_daily_snapshots,
    history_table,
    look_up_versions,
    rebuild_history,
    repair_history,
    get_state_as_of,
)
from siltline.plans.quakes.events import (
    EVENT_FIELDS,
    EVENT_KEY,
    REPORT_ORDER,
    TRACKED_COLUMNS,
    has_valid_magnitude,
    is_clean,
)
from siltline.plans.quakes.landing import flatten_features
from siltline.plans.quakes.silver import HISTORY_COLUMNS
from siltline.sources.datasets import load
from siltline.sources.records import from_records
from siltline.sources.snapshot_table import Change, SnapshotTable
from siltline.sources.workspace import make_scratch_path


def backfill_history(bronze: DataFrame, history: SnapshotTable) -> None:
    """Rebuild and overwrite the history table as if a merge had run after every bronze load."""
    reports = bronze.filter(is_clean()).select(*HISTORY_COLUMNS, "arrival_id")
    versions = rebuild_history(
        reports,
        EVENT_KEY,
        REPORT_ORDER,
        TRACKED_COLUMNS,
        window_start("_ingested_at", DAY),
    )
    history.overwrite(versions.drop("arrival_id"), Change("REBUILD"))


def write_repaired_history(corrupt_history: DataFrame, history: SnapshotTable) -> None:
    """Repair gaps, overlaps, redundant versions and duplicate current rows, and overwrite the history table."""
    history.overwrite(
        repair_history(corrupt_history, EVENT_KEY, TRACKED_COLUMNS), Change("REPAIR")
    )


def join_reports_as_of(responses: DataFrame, history: DataFrame) -> DataFrame:
    """Join each fetched report to the version of its event that was valid at fetch time, if any."""
    reports = (
        flatten_features(responses)
        .filter("event_id IS NOT NULL")
        .selectExpr(
            "request_id",
            "feature_no",
            "event_id",
            "magnitude AS fetched_magnitude",
            "fetched_at",
        )
    )
    joined = look_up_versions(reports, history, EVENT_KEY, "fetched_at", ["magnitude"])
    version_columns = (f"version.{VALID_FROM}", "version.magnitude AS stored_magnitude")
    return joined.selectExpr("*", *version_columns).drop("fetched_at", "version")


def daily_catalogue(
    history: DataFrame,
    first_day: date,
    last_day: date,
    min_strong_magnitude: float = 5.0,
) -> DataFrame:
    """Aggregate the event catalogue as of the start of each day in the range, including days with no events."""
    magnitude = F.when(has_valid_magnitude(), F.col("magnitude"))
    daily_stats = (
        build_daily_snapshots(history, EVENT_KEY, "magnitude", first_day, last_day)
        .groupBy("snapshot_day")
        .agg(
            F.count("*").alias("event_count"),
            F.count_if(magnitude >= min_strong_magnitude).alias("strong_count"),
            F.avg(magnitude).alias("avg_magnitude"),
            F.max(magnitude).alias("max_magnitude"),
        )
    )
    days = [
        (first_day + offset * DAY,) for offset in range((last_day - first_day).days + 1)
    ]
    date_spine = from_records(history.sparkSession, days, "snapshot_day date")
    return date_spine.join(daily_stats, "snapshot_day", "left").fillna(
        0, ["event_count", "strong_count"]
    )


def quakes_history_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the state of every event as of 03:00 UTC on 16 February."""
    history = load(spark, data_dir, "quake_history").select(
        *EVENT_FIELDS, VALID_FROM, VALID_TO
    )
    return get_state_as_of(history, EVENT_KEY, datetime(2026, 2, 16, 3, tzinfo=UTC))


def quakes_change_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the net inserts, updates and deletes between 10 and 25 February, for downstream consumers."""
    start = datetime(2026, 2, 10, tzinfo=UTC)
    end = datetime(2026, 2, 25, tzinfo=UTC)
    return changes_between(
        load(spark, data_dir, "quake_history"), EVENT_KEY, TRACKED_COLUMNS, start, end
    ).selectExpr(
        *EVENT_KEY,
        "change_type",
        *(
            f"{side}.{name} AS {side}_{name}"
            for name in TRACKED_COLUMNS
            for side in ("old", "new")
        ),
    )


def quakes_history_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the events whose history fails integrity checks, with a count per violation type."""
    return audit_history(
        load(spark, data_dir, "quake_history"), EVENT_KEY, TRACKED_COLUMNS
    )


def quakes_history_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the repaired history table, with the number of original rows merged into each version."""
    history = history_table(spark, make_scratch_path(spark, "quake-history"))
    write_repaired_history(load(spark, data_dir, "quake_history"), history)
    return history.read().select(*EVENT_FIELDS, *VALIDITY, "merged_rows")


def quakes_history_rebuild(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the history table backfilled from bronze."""
    history = history_table(spark, make_scratch_path(spark, "quake-history"))
    backfill_history(load(spark, data_dir, "quake_bronze"), history)
    return history.read().select(
        *EVENT_KEY, "version_no", *TRACKED_COLUMNS, "place", *VALIDITY
    )


def quakes_point_in_time_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each fetched magnitude with the stored magnitude that was valid at fetch time."""
    return join_reports_as_of(
        load(spark, data_dir, "quake_responses"), load(spark, data_dir, "quake_history")
    )


def quakes_daily_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return event counts and magnitude statistics for each daily snapshot from 1 February to 1 March."""
    return daily_catalogue(
        load(spark, data_dir, "quake_history"), date(2026, 2, 1), date(2026, 3, 1)
    )
