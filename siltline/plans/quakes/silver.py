"""Load bronze events into the two silver tables: current state (SCD Type 1) and history (SCD Type 2)."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from siltline.functions.times import clock_or_now
from siltline.operators.history import (
    VALIDITY,
    get_current_versions,
    compare_by_key,
    history_table,
    merge_scd2,
    open_versions,
)
from siltline.operators.upsert import upsert_into
from siltline.plans.quakes.events import (
    EVENT_FIELDS,
    EVENT_KEY,
    LINEAGE_COLUMNS,
    QUERY_CLOCK,
    RISK_SCORE,
    SENSOR_DATA,
    SEQUENCE_COLUMNS,
    SILVER_MIGRATION,
    TRACKED_COLUMNS,
    staged_events,
)
from siltline.sources.datasets import load
from siltline.sources.snapshot_table import Change, SnapshotTable, Version
from siltline.sources.workspace import materialize, make_scratch_path

SILVER_COLUMNS = [*EVENT_FIELDS, RISK_SCORE, *LINEAGE_COLUMNS]
# The history table is the audit trail, so it also keeps data that is not allowed in the current-state table.
HISTORY_COLUMNS = [*SILVER_COLUMNS, SENSOR_DATA]


def merge_staged(
    staged: DataFrame, current: SnapshotTable, commit_info: Change, evolve: bool = False
) -> Version:
    """Upsert staged events at ``commit_info.clock``, renaming columns to match the target's current schema."""
    source = staged.withColumn("_updated_at", F.lit(commit_info.clock))
    if current.exists():
        source = SILVER_MIGRATION.follow(source, current.version().schema.names)
    return upsert_into(
        current, source, EVENT_KEY, SEQUENCE_COLUMNS, commit_info, evolve
    )


def upsert_current_state(
    bronze: DataFrame, current: SnapshotTable, clock: datetime | None = None
) -> Version:
    """Upsert each event's latest valid record into the current-state table, creating the table if needed."""
    return merge_staged(
        staged_events(bronze, SILVER_COLUMNS),
        current,
        Change("MERGE", clock_or_now(clock)),
    )


def merge_event_history(
    bronze: DataFrame,
    history: SnapshotTable,
    tracked_columns: Sequence[str] = TRACKED_COLUMNS,
    clock: datetime | None = None,
    ignore_stale: bool = False,
) -> Version:
    """Merge each event's latest valid record into the history table, closing changed versions and opening new ones.

    Creates the table if needed. With ``ignore_stale``, records older than the current version are skipped.
    """
    commit_info = Change(
        "MERGE",
        clock_or_now(clock),
        {"tracked": list(tracked_columns), "ignore_stale": ignore_stale},
    )
    staged = staged_events(bronze, HISTORY_COLUMNS)
    return merge_scd2(
        history,
        staged,
        EVENT_KEY,
        tracked_columns,
        commit_info,
        "event_time" if ignore_stale else None,
    )


def create_silver_tables(
    bronze: DataFrame,
    current: SnapshotTable,
    history: SnapshotTable,
    clock: datetime | None = None,
) -> None:
    """Stage bronze once and create any missing silver table from it. Existing tables are left unchanged."""
    commit_info = Change("CREATE", clock_or_now(clock))
    staged = materialize(staged_events(bronze, HISTORY_COLUMNS))
    if not current.exists():
        current.overwrite(
            staged.select(
                *SILVER_COLUMNS, F.lit(commit_info.clock).alias("_updated_at")
            ),
            commit_info,
        )
    if not history.exists():
        history.overwrite(open_versions(staged, commit_info.clock), commit_info)


def detect_pending_changes(bronze: DataFrame, history: DataFrame) -> DataFrame:
    """Preview a history merge: return staged events that differ from their current version, with old and new values."""
    current_versions = get_current_versions(
        history.select(*EVENT_KEY, *TRACKED_COLUMNS, *VALIDITY), EVENT_KEY
    )
    return compare_by_key(
        current_versions,
        staged_events(bronze, TRACKED_COLUMNS),
        EVENT_KEY,
        TRACKED_COLUMNS,
        "inner",
    ).selectExpr(
        *EVENT_KEY,
        *(
            f"{side}.{name} AS {side}_{name}"
            for name in TRACKED_COLUMNS
            for side in ("old", "new")
        ),
        "differing_columns AS changed_columns",
        "coalesce(new.event_time < old.event_time, false) AS is_stale",
    )


def reconcile(current: DataFrame, history: DataFrame) -> DataFrame:
    """Return the events that differ between the current-state table and the history table's current versions."""
    compare_columns = [name for name in EVENT_FIELDS if name not in EVENT_KEY]
    current_versions = get_current_versions(
        history.select(*EVENT_FIELDS, *VALIDITY), EVENT_KEY
    )
    return compare_by_key(
        current_versions, current, EVENT_KEY, compare_columns, "full"
    ).selectExpr(
        *EVENT_KEY,
        "CASE WHEN old IS NULL THEN 'only_current' WHEN new IS NULL THEN 'only_history' ELSE 'differs' END AS finding",
        "differing_columns",
        "new.event_time AS current_event_time",
        "old.event_time AS history_event_time",
    )


def copy_current_state(
    spark: SparkSession, data_dir: str, clock: datetime = QUERY_CLOCK
) -> SnapshotTable:
    """Copy the current-state table in ``data_dir`` to a scratch table that a query can safely modify."""
    table = SnapshotTable(spark, make_scratch_path(spark, "quake-current"))
    table.overwrite(load(spark, data_dir, "quake_current"), Change("CREATE", clock))
    return table


def quakes_silver_first_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each event as stored in the two silver tables after the initial load."""
    root = make_scratch_path(spark, "quakes")
    current = SnapshotTable(spark, f"{root}/current")
    history = history_table(spark, f"{root}/history")
    create_silver_tables(
        load(spark, data_dir, "quake_bronze"), current, history, QUERY_CLOCK
    )
    return (
        current.read()
        .drop(*LINEAGE_COLUMNS)
        .join(history.read().select(*EVENT_KEY, *VALIDITY), EVENT_KEY)
    )


def quakes_scd1_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current-state table after upserting bronze into it."""
    current = copy_current_state(spark, data_dir)
    upsert_current_state(load(spark, data_dir, "quake_bronze"), current, QUERY_CLOCK)
    return current.read().select(*EVENT_FIELDS, "_source_file", "_updated_at")


def quakes_scd2_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the history table after merging bronze into it."""
    return _run_history_merge(spark, data_dir, ignore_stale=False)


def quakes_scd2_merge_fresh_only(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the history table after a merge that skips records older than the current version."""
    return _run_history_merge(spark, data_dir, ignore_stale=True)


def quakes_detect_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the events that a history merge would change, flagging changes that come from stale records."""
    return detect_pending_changes(
        load(spark, data_dir, "quake_bronze"), load(spark, data_dir, "quake_history")
    )


def quakes_silver_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mismatches between the two silver tables."""
    return reconcile(
        load(spark, data_dir, "quake_current"), load(spark, data_dir, "quake_history")
    )


def _run_history_merge(
    spark: SparkSession, data_dir: str, ignore_stale: bool
) -> DataFrame:
    history = history_table(spark, make_scratch_path(spark, "quake-history"))
    history.overwrite(
        load(spark, data_dir, "quake_history"), Change("CREATE", QUERY_CLOCK)
    )
    merge_event_history(
        load(spark, data_dir, "quake_bronze"),
        history,
        TRACKED_COLUMNS,
        QUERY_CLOCK,
        ignore_stale,
    )
    return history.read().select(*EVENT_FIELDS, RISK_SCORE, *VALIDITY)
