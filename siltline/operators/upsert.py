"""Upserts for slowly changing dimensions (SCD Type 1): keep one row per key and overwrite it with newer records."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, Observation, Window
from pyspark.sql import functions as F

from siltline.functions.columns import all_of, quoted
from siltline.operators.joins import split_affected
from siltline.operators.migration import Migration
from siltline.sources.schema_log import get_added_fields
from siltline.sources.snapshot_table import Change, SnapshotTable, Version

ACTION = "_action"


def upsert(
    target_df: DataFrame,
    source_df: DataFrame,
    keys: Sequence[str],
    sequence_cols: Sequence[str],
    evolve: bool = False,
) -> DataFrame:
    """Merge a source with unique, non-null keys into a target, and record each row's outcome in ``_action``.

    A new key is ``inserted``. A matched row is ``updated`` with all source values, including nulls, if the source's
    ``sequence_cols`` are greater than or equal to the target's. If they are lower, or null on either side, the
    source row is ``skipped``. Unmatched target rows are ``kept``. Target-only columns keep their values, and
    source-only columns are added only if ``evolve`` enables schema evolution. A null or duplicate source key, or a
    type conflict, raises an error.

    Keys are unique on both sides, so the join cannot be skewed.
    """
    affected_df, unaffected_df = split_affected(target_df, source_df, keys)
    merged_df = _merge(affected_df, source_df, keys, sequence_cols, evolve)
    return merged_df.unionByName(
        unaffected_df.withColumn(ACTION, F.lit("kept")), allowMissingColumns=True
    )


def get_upserted_rows(
    target_df: DataFrame,
    source_df: DataFrame,
    keys: Sequence[str],
    sequence_cols: Sequence[str],
) -> DataFrame:
    """Return only the rows that :func:`upsert` inserts or updates."""
    merged_df = _merge(target_df, source_df, keys, sequence_cols, evolve=False)
    return merged_df.filter(F.col(ACTION).isin("inserted", "updated")).drop(ACTION)


def upsert_into(
    table: SnapshotTable,
    source_df: DataFrame,
    keys: Sequence[str],
    sequence_cols: Sequence[str],
    commit_info: Change = Change("MERGE"),
    evolve: bool = False,
    migration: Migration = Migration(),
) -> Version:
    """Commit the result of :func:`upsert` as a new table version, with row counts per action as its metrics.

    If the table does not exist, it is created with the source schema. For a partitioned table, only the partitions
    affected by the source are read and rewritten; the partitioning must be a function of the keys. A pending
    ``migration`` is applied to the existing rows in the same write.
    """
    table.create_if_absent(source_df.schema, commit_info.clock)
    needs_migration = migration.is_due(table.version().schema.names)
    affected_partitions = (
        None
        if needs_migration
        else table.partitions_of(source_df.select(*map(quoted, keys)))
    )
    commit_info = replace(commit_info, metrics=Observation())
    actions = ("inserted", "updated", "skipped", "kept")
    action_counts = (
        F.expr(f"count_if({ACTION} = '{action}') AS {action}_rows")
        for action in actions
    )
    merged_df = upsert(
        migration.apply(table.read(partitions=affected_partitions)),
        source_df,
        keys,
        sequence_cols,
        evolve,
    )
    merged_df = (
        table.gathered(merged_df)
        .observe(commit_info.metrics, *action_counts)
        .drop(ACTION)
    )
    return (
        table.overwrite(merged_df, commit_info)
        if needs_migration
        else table.replace_partitions(affected_partitions, merged_df, commit_info)
    )


def require_unique_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Fail the query on a null or duplicate key. A downstream join on the keys reuses this shuffle and sort."""
    quoted_keys = [quoted(key) for key in keys]
    is_first = (
        F.row_number().over(Window.partitionBy(*quoted_keys).orderBy(*quoted_keys)) == 1
    )
    message = F.concat(
        F.lit("null or repeated merge key: "), F.to_json(F.struct(*quoted_keys))
    )
    return (
        df.withColumn("_sound", is_first & all_of(map(F.isnotnull, quoted_keys)))
        .filter(F.assert_true("_sound", message).isNull())
        .drop("_sound")
    )


def _merge(
    target_df: DataFrame,
    source_df: DataFrame,
    keys: Sequence[str],
    sequence_cols: Sequence[str],
    evolve: bool,
) -> DataFrame:
    added_cols = [
        field.name for field in get_added_fields(target_df.schema, source_df.schema)
    ]
    source_cols = {name.lower() for name in source_df.columns}

    def build_sequence_sql(side: str) -> str:
        col_refs = [f"{side}.{quoted(name)}" for name in sequence_cols]
        return f"if({' AND '.join(f'{col_ref} IS NOT NULL' for col_ref in col_refs)}, struct({', '.join(col_refs)}), NULL)"

    def build_merged_column_sql(name: str) -> str:
        target_value = "NULL" if name in added_cols else f"stored.{quoted(name)}"
        source_value = (
            f"incoming.{quoted(name)}" if name.lower() in source_cols else target_value
        )
        return f"if({ACTION} IN ('inserted', 'updated'), {source_value}, {target_value}) AS {quoted(name)}"

    action_sql = f"""
        CASE WHEN incoming._present IS NULL THEN 'kept'
             WHEN stored._present IS NULL THEN 'inserted'
             WHEN {build_sequence_sql("incoming")} >= {build_sequence_sql("stored")} THEN 'updated'
             ELSE 'skipped' END"""
    join_condition = F.expr(
        " AND ".join(f"stored.{quoted(key)} = incoming.{quoted(key)}" for key in keys)
    )
    stored_df = target_df.withColumn("_present", F.lit(True)).alias("stored")
    incoming_df = (
        require_unique_keys(source_df, keys)
        .withColumn("_present", F.lit(True))
        .alias("incoming")
    )
    return (
        stored_df.join(incoming_df, join_condition, "full")
        .withColumn(ACTION, F.expr(action_sql))
        .selectExpr(
            *map(
                build_merged_column_sql,
                target_df.columns + (added_cols if evolve else []),
            ),
            ACTION,
        )
    )
