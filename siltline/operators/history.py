"""Slowly changing dimension type 2 (SCD2) history tables, with one row per version of a key.

A version is valid from ``valid_from`` (inclusive) to ``valid_to`` (exclusive, null while the version is open).
Tracked columns use null-safe equality: null equals only null and NaN only NaN. Operators do not assume that the stored
history is consistent: a key may have gaps, overlaps, and multiple or no current rows.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace
from datetime import date, datetime

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from siltline.functions.columns import concat_matching_names, struct_of
from siltline.functions.times import clock_or_now, utc_day
from siltline.operators.dedup import latest_per_key
from siltline.operators.joins import interval_join, join_skewed
from siltline.operators.ordered import collapse_runs, with_lookback_columns
from siltline.operators.upsert import require_unique_keys
from siltline.sources.schema_log import get_added_fields, require_same_types
from siltline.sources.snapshot_table import Change, SnapshotTable, Version
from siltline.sources.workspace import materialize

VALID_FROM, VALID_TO, IS_CURRENT = VALIDITY = ("valid_from", "valid_to", "is_current")
LAST_OPENED_AT = "last_opened_at"


def history_table(spark: SparkSession, path: str) -> SnapshotTable:
    """Return a table partitioned by ``is_current``, so that merges never rewrite closed versions."""
    return SnapshotTable(spark, path, partition_by=IS_CURRENT)


def open_versions(df: DataFrame, clock: datetime) -> DataFrame:
    """Mark every row as a current version, valid from ``clock``."""
    null_timestamp = F.lit(None).cast("timestamp")
    return df.withColumns(
        {VALID_FROM: F.lit(clock), VALID_TO: null_timestamp, IS_CURRENT: F.lit(True)}
    )


def apply_scd2(
    history: DataFrame,
    source: DataFrame,
    keys: Sequence[str],
    tracked: Sequence[str],
    clock: datetime,
    sequence: str | None = None,
) -> DataFrame:
    """Merge a source with unique, non-null keys into an SCD2 history.

    A key has changed if any of its current rows differs from the source in a tracked column. All its current rows
    are then closed at ``clock``. The source row is inserted as an open version only if its key has changed or has no
    current row, so the merge is idempotent. Source-only columns are added. If a ``sequence`` column is given, source
    rows older than a current row are ignored.
    """
    new_versions = materialize(
        find_new_versions(history, source, keys, tracked, clock, sequence)
    )
    return _close_and_open_versions(history, new_versions, keys, clock)


def merge_scd2(
    table: SnapshotTable,
    source: DataFrame,
    keys: Sequence[str],
    tracked: Sequence[str],
    commit: Change,
    sequence: str | None = None,
) -> Version:
    """Run the :func:`apply_scd2` merge on a table at ``commit.clock``, creating the table if it does not exist.

    Closed and new versions are committed atomically. In a :func:`history_table` only current rows are rewritten.
    A merge with no new versions or columns rewrites nothing. Any other merge needs a later timestamp than the previous
    one, to avoid empty or inverted intervals.
    """
    clock = clock_or_now(commit.clock)
    merge_commit = replace(commit, clock=clock).keeping(
        **{LAST_OPENED_AT: clock.isoformat()}
    )
    if not table.exists():
        return table.overwrite(
            open_versions(require_unique_keys(source, keys), clock), merge_commit
        )
    partitions = ["true"] if table.partition_by == IS_CURRENT else None
    target = table.read(partitions=partitions)
    new_versions = materialize(
        find_new_versions(target, source, keys, tracked, clock, sequence)
    )
    if not get_added_fields(target.schema, source.schema) and new_versions.isEmpty():
        return table.record(commit) if commit.properties else table.version()
    if (
        last_merged_at := table.properties.get(LAST_OPENED_AT)
    ) and clock <= datetime.fromisoformat(last_merged_at):
        raise ValueError(
            f"{table.path} was last merged at {last_merged_at}, which is not before {clock}"
        )
    return table.replace_partitions(
        partitions,
        _close_and_open_versions(target, new_versions, keys, clock),
        merge_commit,
    )


def find_new_versions(
    history: DataFrame,
    source: DataFrame,
    keys: Sequence[str],
    tracked: Sequence[str],
    clock: datetime,
    sequence: str | None = None,
) -> DataFrame:
    """Return the open versions that :func:`apply_scd2` inserts."""
    require_same_types(history.schema, source.schema)
    # All of a key's current rows match the source if and only if both their min and max do.
    aggs = {"_least": F.min(struct_of(tracked)), "_greatest": F.max(struct_of(tracked))}
    is_changed = ~(
        struct_of(tracked).eqNullSafe(F.col("_least"))
        & struct_of(tracked).eqNullSafe(F.col("_greatest"))
    )
    if sequence is not None:
        aggs["_newest"] = F.max(sequence)
        is_changed &= ~F.coalesce(F.col(sequence) < F.col("_newest"), F.lit(False))
    current = (
        history.filter(IS_CURRENT)
        .groupBy(*keys)
        .agg(*(expr.alias(name) for name, expr in aggs.items()))
    )
    changed = (
        require_unique_keys(source, keys)
        .join(current, list(keys), "left")
        .filter(is_changed)
        .drop(*aggs)
    )
    return open_versions(changed, clock)


def chain_versions(versions: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Close each version at its key's next ``valid_from``. A key must have no more versions than there were merges."""
    next_start = F.lead(VALID_FROM).over(Window.partitionBy(*keys).orderBy(VALID_FROM))
    return versions.withColumns({VALID_TO: next_start, IS_CURRENT: next_start.isNull()})


def get_current_versions(history: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the current row for each key, taking the latest if there are several."""
    return latest_per_key(history.filter(IS_CURRENT), keys, [VALID_FROM])


def get_state_as_of(
    history: DataFrame, keys: Sequence[str], timestamp: datetime
) -> DataFrame:
    """Return the version valid at ``timestamp`` for each key, taking the latest if there are several."""
    return latest_per_key(history.filter(_valid_at(timestamp)), keys, [VALID_FROM])


def build_daily_snapshots(
    history: DataFrame,
    keys: Sequence[str],
    value_col: str,
    first_day: date,
    last_day: date,
) -> DataFrame:
    """Return each key's ``value_col`` at 00:00 UTC of every ``snapshot_day`` in the range with a valid version."""

    def last_midnight_before(time_col: str) -> Column:
        return utc_day(f"timestamp_micros(unix_micros({time_col}) - 1)")

    in_range = history.withColumns(
        {
            "_first": F.unix_date(
                F.greatest(
                    F.date_add(last_midnight_before(VALID_FROM), 1), F.lit(first_day)
                )
            ),
            "_last": F.unix_date(
                F.least(last_midnight_before(VALID_TO), F.lit(last_day))
            ),
        }
    ).filter("_first <= _last")
    # Deduplication leaves at most one row per key and date range, so it is safe to repartition by key before exploding.
    span_keys = [*keys, "_first", "_last"]
    spans = latest_per_key(
        in_range.select(*span_keys, VALID_FROM, value_col), span_keys, [VALID_FROM]
    )
    return (
        spans.repartition(*keys)
        .withColumn("_day", F.explode(F.sequence("_first", "_last")))
        .groupBy(*keys, F.date_from_unix_date("_day").alias("snapshot_day"))
        .agg(F.max_by(value_col, VALID_FROM).alias(value_col))
    )


def changes_between(
    history: DataFrame,
    keys: Sequence[str],
    tracked: Sequence[str],
    start_time: datetime,
    end_time: datetime,
) -> DataFrame:
    """Return keys whose state differs between two timestamps, with ``change_type`` and ``old`` and ``new`` structs."""

    def state_at(timestamp: datetime) -> Column:
        return F.max_by(
            struct_of(tracked), F.when(_valid_at(timestamp), F.col(VALID_FROM))
        )

    change_type = (
        F.when(F.isnull("old"), "insert")
        .when(F.isnull("new"), "delete")
        .otherwise("update")
    )
    return (
        history.filter(_valid_at(start_time) | _valid_at(end_time))
        .groupBy(*keys)
        .agg(state_at(start_time).alias("old"), state_at(end_time).alias("new"))
        .filter("NOT old <=> new")
        .withColumn("change_type", change_type)
    )


def compare_by_key(
    old: DataFrame,
    new: DataFrame,
    keys: Sequence[str],
    columns: Sequence[str],
    how: str,
) -> DataFrame:
    """Join two tables with unique keys and return the keys whose rows differ.

    The ``old`` and ``new`` structs hold each side's ``columns``, or null if the key is missing from that side. For
    keys on both sides, ``differing_columns`` lists the columns that differ.
    """
    differences = concat_matching_names(
        {name: F.expr(f"NOT old.{name} <=> new.{name}") for name in columns}
    )
    return (
        old.select(*keys, struct_of(columns).alias("old"))
        .join(new.select(*keys, struct_of(columns).alias("new")), list(keys), how)
        .filter("NOT old <=> new")
        .withColumn(
            "differing_columns",
            F.when(F.isnotnull("old") & F.isnotnull("new"), differences),
        )
    )


def look_up_versions(
    probes: DataFrame,
    history: DataFrame,
    keys: Sequence[str],
    time_col: str,
    columns: Sequence[str],
) -> DataFrame:
    """Join each distinct probe row to a ``version`` struct of ``valid_from`` and ``columns`` as of its ``time_col``."""
    versions = history.select(
        *keys, VALID_FROM, VALID_TO, struct_of([VALID_FROM, *columns]).alias("version")
    )
    return interval_join(
        probes, versions, keys, time_col, VALID_FROM, VALID_TO, "version"
    )


def rebuild_history(
    updates: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    tracked: Sequence[str],
    run_at: Column,
) -> DataFrame:
    """Rebuild the history as if each key's latest update so far, by ``order``, had been merged at every ``run_at``.

    All runs are replayed at once. Updates are first deduplicated to one per key and run, which bounds each window
    partition by the number of runs. Versions are numbered from 1 in ``version_no``.
    """
    window = Window.partitionBy(*keys).orderBy(VALID_FROM)
    return (
        latest_per_key(
            updates.withColumn(VALID_FROM, run_at), [*keys, VALID_FROM], order
        )
        .withColumn("_leads", struct_of(order) == F.max(struct_of(order)).over(window))
        .filter("_leads")
        .withColumn(
            "_opens",
            ~F.lag(struct_of(tracked)).over(window).eqNullSafe(struct_of(tracked)),
        )
        .filter("_opens")
        .withColumns(
            {
                "version_no": F.row_number().over(window),
                VALID_TO: F.lead(VALID_FROM).over(window),
            }
        )
        .withColumn(IS_CURRENT, F.isnull(VALID_TO))
        .drop("_leads", "_opens")
    )


def audit_history(
    history: DataFrame, keys: Sequence[str], tracked: Sequence[str]
) -> DataFrame:
    """Return violation counts for keys that fail an SCD2 integrity check or do not have exactly one current row."""
    versions = history.select(*keys, *VALIDITY, struct_of(tracked).alias("tracked"))
    with_previous = with_lookback_columns(
        versions,
        keys,
        [VALID_FROM],
        1,
        lambda window: {"previous": F.lag(F.struct(VALID_TO, "tracked")).over(window)},
    )
    violations = {
        "overlap_count": "previous IS NOT NULL AND (previous.valid_to IS NULL OR previous.valid_to > valid_from)",
        "gap_count": "previous.valid_to < valid_from",
        "unchanged_count": "previous.tracked <=> tracked",
        "empty_count": "valid_to <= valid_from",
        "flag_errors": "is_current != (valid_to IS NULL)",
    }
    return (
        with_previous.groupBy(*keys)
        .agg(
            F.count("*").alias("version_count"),
            F.count_if(IS_CURRENT).alias("current_rows"),
            *(
                F.count_if(F.expr(condition)).alias(name)
                for name, condition in violations.items()
            ),
        )
        .filter((F.col("current_rows") != 1) | (F.greatest(*violations) > 0))
    )


def repair_history(
    history: DataFrame, keys: Sequence[str], tracked: Sequence[str]
) -> DataFrame:
    """Collapse consecutive unchanged versions into the first, counted in ``merged_rows``, and fix gaps and overlaps."""
    collapsed = collapse_runs(
        history, keys, tracked, VALID_FROM, VALID_TO, "merged_rows"
    )
    return collapsed.withColumn(IS_CURRENT, F.isnull(VALID_TO))


def _valid_at(timestamp: datetime) -> Column:
    return (F.col(VALID_FROM) <= timestamp) & (
        F.isnull(VALID_TO) | (F.col(VALID_TO) > timestamp)
    )


def _close_and_open_versions(
    history: DataFrame, new_versions: DataFrame, keys: Sequence[str], clock: datetime
) -> DataFrame:
    flagged = join_skewed(
        history,
        new_versions.select(*keys, F.lit(True).alias("_reopened")),
        keys,
        "left",
    )
    should_close = F.col(IS_CURRENT) & F.isnotnull("_reopened")
    updated = flagged.withColumns(
        {
            VALID_TO: F.when(should_close, F.lit(clock)).otherwise(F.col(VALID_TO)),
            IS_CURRENT: F.col(IS_CURRENT) & ~should_close,
        }
    )
    return updated.drop("_reopened").unionByName(new_versions, allowMissingColumns=True)
