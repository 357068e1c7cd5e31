"""Withdraw untrusted source files from the current-state table, as if they had never been ingested."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from siltline.functions.times import clock_or_now
from siltline.operators.joins import join_skewed
from siltline.operators.quality import add_quarantine_metadata
from siltline.plans.quakes.events import (
    EVENT_KEY,
    QUERY_CLOCK,
    SENSOR_DATA,
    SILVER_MIGRATION,
    staged_events,
)
from siltline.plans.quakes.silver import SILVER_COLUMNS
from siltline.sources.datasets import load
from siltline.sources.snapshot_table import Change, SnapshotTable
from siltline.sources.workspace import materialize, passing_stages, make_scratch_path

WITHDRAWAL_REASON = "The source file was withdrawn"

_FILE_KEY = ["_source_file"]
_STORED_COLUMNS = [*SILVER_COLUMNS, "arrival_id"]


def withdraw_files(
    files: DataFrame,
    bronze: DataFrame,
    target: SnapshotTable,
    quarantine: SnapshotTable,
    reason: str = WITHDRAWAL_REASON,
    clock: datetime | None = None,
) -> None:
    """Withdraw each ``_source_file`` in ``files``, reverting affected events to their best remaining report.

    Events with no remaining report are deleted. The files' rows are appended to ``quarantine``, which must be dedicated
    to this job because it also tracks the withdrawn files. As a result, later runs never fall back to those files, an
    interrupted run is completed by the next, and reruns are idempotent. Bronze is not modified.
    """
    commit = Change("WITHDRAW", clock_or_now(clock), {"reason": reason})
    quarantine.create_if_absent(
        add_quarantine_metadata(bronze, commit.clock, reason).schema, commit.clock
    )
    with passing_stages(bronze.sparkSession):
        new_files = materialize(
            files.select(*_FILE_KEY).subtract(
                quarantine.read().select(*_FILE_KEY).distinct()
            )
        )
        new_rows = join_skewed(bronze, new_files, _FILE_KEY, "left_semi")
        if not new_rows.isEmpty():
            quarantine.append(
                add_quarantine_metadata(new_rows, commit.clock, reason), commit
            )

        withdrawn = materialize(quarantine.read().select(*_FILE_KEY).distinct())
        existing = target.read()
        affected_keys = materialize(
            join_skewed(existing, withdrawn, _FILE_KEY, "left_semi").select(*EVENT_KEY)
        )
        if affected_keys.isEmpty():
            return
        candidates = join_skewed(
            join_skewed(bronze, affected_keys, EVENT_KEY, "left_semi"),
            withdrawn,
            _FILE_KEY,
            "left_anti",
        )
        replacements = staged_events(candidates, _STORED_COLUMNS).withColumn(
            "_updated_at", F.lit(commit.clock)
        )
        unaffected = join_skewed(existing, withdrawn, _FILE_KEY, "left_anti")
        target.overwrite(
            SILVER_MIGRATION.follow(replacements, existing.columns)
            .to(existing.schema)
            .unionByName(unaffected),
            commit,
        )


def quakes_withdraw_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Withdraw every file that ever contained unapproved sensor data and return the outcome for each event."""
    root = make_scratch_path(spark, "quakes")
    bronze = load(spark, data_dir, "quake_bronze")
    current = SnapshotTable(spark, f"{root}/current")
    quarantine = SnapshotTable(spark, f"{root}/quarantine")
    current.overwrite(
        staged_events(bronze, _STORED_COLUMNS), Change("CREATE", QUERY_CLOCK)
    )
    before = current.read().selectExpr(
        *EVENT_KEY, "arrival_id AS former_id", "_source_file AS former_file"
    )
    withdraw_files(
        bronze.filter(F.isnotnull(SENSOR_DATA)),
        bronze,
        current,
        quarantine,
        clock=QUERY_CLOCK,
    )
    return before.join(current.read(), EVENT_KEY, "left").selectExpr(
        *EVENT_KEY,
        "if(arrival_id IS NULL, 'deleted', if(arrival_id = former_id, 'kept', 'reverted')) AS outcome",
        "if(arrival_id = former_id, NULL, former_file) AS withdrawn_file",
        *("arrival_id", "magnitude", "place", "event_time", "depth_km", "_source_file"),
    )
