"""Silver tables streamed from bronze. Each run reads only new bronze rows, and micro-batch writes are append-only."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from siltline.functions.times import clock_or_now
from siltline.operators.dedup import latest_per_key
from siltline.operators.history import compare_by_key
from siltline.operators.layers import LayeredTable
from siltline.operators.ordered import collapse_runs
from siltline.operators.quality import add_quarantine_metadata, split_by_contract
from siltline.plans.quakes.events import (
    EVENT_FIELDS,
    EVENT_KEY,
    MAGNITUDE_RANGE,
    REPORT_ORDER,
    RISK_SCORE,
    contract_violations,
    is_clean,
)
from siltline.sources.batch_table import BATCH_ID, BatchTable
from siltline.sources.datasets import load_stream
from siltline.sources.workspace import materialize, make_scratch_path
from siltline.streaming.drain import process_available_batches, kept_for_batch
from siltline.streaming.fold import make_batch_commit_info, append_batch_layer

_MEASUREMENT_COLUMNS = ["magnitude", "depth_km"]
_REPORT_KEY = [*EVENT_KEY, "from_time"]
_VERSION_COLUMNS = ["to_time", "is_current", *_MEASUREMENT_COLUMNS]
_TOMBSTONE = "_removed"


def current_state_table(spark: SparkSession, path: str) -> LayeredTable:
    """Return the table that holds the latest report and the report count for each event."""
    merge_reports = partial(
        latest_per_key,
        keys=EVENT_KEY,
        order=REPORT_ORDER,
        report_count=F.sum("report_count"),
    )
    return LayeredTable(spark, path, EVENT_KEY, merge_reports)


def stream_current_state(
    bronze: DataFrame, current: LayeredTable, quarantine: BatchTable, checkpoint: str
) -> None:
    """Upsert new bronze rows into a :func:`current_state_table`, quarantine invalid rows, then compact if needed."""
    violations = {
        "missing_key": F.isnull("event_id"),
        "missing_time": F.isnull("event_time"),
        **contract_violations(),
        MAGNITUDE_RANGE.name: ~MAGNITUDE_RANGE.holds(),
    }

    def split_by_validity(df: DataFrame) -> tuple[DataFrame, DataFrame]:
        accepted, rejected = split_by_contract(df, violations)
        reports = accepted.select(
            *EVENT_FIELDS,
            RISK_SCORE,
            "arrival_id",
            F.lit(1).cast("bigint").alias("report_count"),
        )
        return reports, add_quarantine_metadata(rejected, clock_or_now(None))

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        reports, rejected = split_by_validity(batch_df)
        quarantine.append(rejected, batch_id)
        append_batch_layer(current, reports, batch_id)

    for table, df in zip((current, quarantine), split_by_validity(bronze)):
        table.create_if_absent(df.schema)
    process_available_batches(
        bronze, checkpoint, write_batch, [current.layers, quarantine]
    )
    current.flatten()


def stream_history(bronze: DataFrame, root: str, checkpoint: str) -> DataFrame:
    """Update the event-time SCD Type 2 history under ``root`` from new bronze rows and return it.

    A late-arriving report can split a version or merge two, which requires earlier reports that did not start a
    version. A second table therefore keeps one row per event and event time. Versions are recomputed from it for each
    event in the batch, and only those that differ from the stored versions are written.
    """
    spark = bronze.sparkSession
    deduplicate_reports = partial(
        latest_per_key, keys=_REPORT_KEY, order=["arrival_id"]
    )
    reports = LayeredTable(spark, f"{root}/reports", _REPORT_KEY, deduplicate_reports)
    history = LayeredTable(spark, f"{root}/history", _REPORT_KEY, _get_live_versions)
    valid_reports = bronze.filter(is_clean() & F.isnotnull("event_time")).selectExpr(
        *EVENT_KEY, "event_time AS from_time", *_MEASUREMENT_COLUMNS, "arrival_id"
    )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        append_batch_layer(reports, batch_df, batch_id)
        if batch_id <= history.last_batch:
            return
        if not history.has_layers():
            history.add(
                _build_versions(reports.read(), batch_id),
                make_batch_commit_info(batch_id),
            )
            return
        affected_keys = materialize(batch_df.select(*EVENT_KEY).distinct())
        with kept_for_batch(reports.read_matching(affected_keys)) as affected_reports:
            stored = history.read_matching(affected_keys)
            recomputed = _build_versions(affected_reports, batch_id)
            revisions = compare_by_key(
                stored, recomputed, _REPORT_KEY, _VERSION_COLUMNS, "full"
            ).selectExpr(
                *_REPORT_KEY,
                "new.*",
                f"{batch_id}L AS {BATCH_ID}",
                f"new IS NULL AS {_TOMBSTONE}",
            )
            history.add(revisions, make_batch_commit_info(batch_id))

    reports.create_if_absent(valid_reports.schema)
    history.create_if_absent(
        _build_versions(reports.layers.read(partitions=[]), 0).schema
    )
    process_available_batches(
        valid_reports, checkpoint, write_batch, [reports.layers, history.layers]
    )
    for table in (reports, history):
        table.flatten()
    return history.read().select(*_REPORT_KEY, *_VERSION_COLUMNS)


def quakes_stream_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all bronze rows and return the resulting current-state table."""
    root = make_scratch_path(spark, "quakes")
    current = current_state_table(spark, f"{root}/current")
    quarantine = BatchTable(spark, f"{root}/quarantine")
    stream_current_state(
        load_stream(spark, data_dir, "quake_bronze"),
        current,
        quarantine,
        f"{root}/checkpoint",
    )
    return current.read()


def quakes_stream_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all bronze rows and return the resulting event-time history."""
    root = make_scratch_path(spark, "quakes")
    return stream_history(
        load_stream(spark, data_dir, "quake_bronze"),
        f"{root}/tables",
        f"{root}/checkpoint",
    )


def _build_versions(reports: DataFrame, batch_id: int) -> DataFrame:
    intervals = collapse_runs(
        reports, EVENT_KEY, _MEASUREMENT_COLUMNS, "from_time", "to_time", "report_count"
    )
    versions = intervals.withColumn("is_current", F.isnull("to_time"))
    return versions.selectExpr(
        *_REPORT_KEY,
        *_VERSION_COLUMNS,
        f"{batch_id}L AS {BATCH_ID}",
        f"false AS {_TOMBSTONE}",
    )


def _get_live_versions(revisions: DataFrame) -> DataFrame:
    return latest_per_key(revisions, _REPORT_KEY, [BATCH_ID]).filter(~F.col(_TOMBSTONE))
