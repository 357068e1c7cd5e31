"""Skew-resistant window operations over each key's ordered rows.

A plain window sends all rows of a hot key to a single task. These operators split large groups into slices at
sampled boundaries and run the window per slice. State that crosses a boundary, such as lookback rows or a running
total, is computed from a summary with a few rows per slice. Boundaries affect only load balancing, never the result.

The operators scan their input more than once, so pass a table or a materialized DataFrame. The ``order`` columns
must uniquely identify a row within its key, and are sorted ascending.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from siltline.functions.columns import array_literal, evaluate_once, struct_of
from siltline.operators.dedup import top_per_key
from siltline.session import get_rows_per_slice
from siltline.sources.workspace import checkpoint, materialize

# Slice boundaries are broadcast, so cap the sample at roughly this size regardless of the input size.
MAX_BOUNDARIES = 50_000
# A group with fewer boundaries than this is small enough for one task.
_MIN_BOUNDARIES = 4
_SLICE_COLUMN = "_slice"
# monotonically_increasing_id stores a row's position within its partition in this many low bits.
_POSITION_BITS = 33


def with_lookback_columns(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    lookback: int,
    build_columns: Callable[[WindowSpec], Mapping[str, Column]],
) -> DataFrame:
    """Add window columns that read at most ``lookback`` preceding rows, such as a lag or a rolling statistic."""
    key_window = Window.partitionBy(*keys).orderBy(*order)
    sliced_df = _slice_large_groups(df, keys, order)
    if sliced_df is None:
        return df.withColumns(build_columns(key_window))

    desc_order = [F.desc(name) for name in order]
    tails_df = top_per_key(
        sliced_df.filter(F.isnotnull(_SLICE_COLUMN)),
        [*keys, _SLICE_COLUMN],
        desc_order,
        lookback,
        "_from_end",
    )
    target_slices = F.array_remove(
        F.collect_set(_SLICE_COLUMN).over(key_window.rowsBetween(1, lookback)),
        F.col(_SLICE_COLUMN),
    )
    overlap_df = (
        tails_df.withColumn("_to", target_slices)
        .withColumn(_SLICE_COLUMN, F.explode("_to"))
        .select(*sliced_df.columns)
    )
    return (
        sliced_df.withColumn("_own", F.lit(True))
        .unionByName(overlap_df.withColumn("_own", F.lit(False)))
        .withColumns(
            build_columns(Window.partitionBy(*keys, _SLICE_COLUMN).orderBy(*order))
        )
        .filter("_own")
        .drop("_own", _SLICE_COLUMN)
    )


def with_running_sum(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], **sums: Column | str
) -> DataFrame:
    """Add a per-key running sum, including the current row, for each non-null expression in ``sums``."""
    return _with_running_aggregate(
        df,
        keys,
        order,
        sums,
        F.sum,
        lambda slice_sum, offset: slice_sum + F.coalesce(offset, F.lit(0)),
    )


def with_running_max(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], **maxima: Column | str
) -> DataFrame:
    """Add a per-key running maximum, including the current row, for each expression in ``maxima``."""
    return _with_running_aggregate(df, keys, order, maxima, F.max, F.greatest)


def collapse_runs(
    df: DataFrame,
    keys: Sequence[str],
    value_cols: Sequence[str],
    start_col: str,
    end_col: str,
    length_col: str,
) -> DataFrame:
    """Collapse each run of consecutive rows with equal ``value_cols`` into its first row (gaps and islands).

    Rows are ordered by ``start_col``. ``length_col`` holds the run's row count, and ``end_col`` is set to the next
    run's start. A key's last run keeps the ``end_col`` of its last row, or null if the input has no such column.
    Values are compared with null-safe equality.
    """
    if end_col not in df.columns:
        df = df.withColumn(end_col, F.lit(None).cast(df.schema[start_col].dataType))
    df = df.withColumn(length_col, F.lit(1).cast("bigint"))

    def collapse(
        input_df: DataFrame, partition_cols: Sequence[str], is_adjacent: Column
    ) -> DataFrame:
        window = Window.partitionBy(*partition_cols).orderBy(start_col)
        run_window = Window.partitionBy(*partition_cols, "_run").orderBy(start_col)
        run_frame = run_window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        continues_run = is_adjacent & F.lag(struct_of(value_cols)).over(
            window
        ).eqNullSafe(struct_of(value_cols))
        row_end = F.when(
            F.lead(is_adjacent).over(window), F.lead(start_col).over(window)
        ).otherwise(F.col(end_col))
        return (
            input_df.withColumns({"_opens": ~continues_run, end_col: row_end})
            .withColumn(
                "_run",
                F.count_if("_opens").over(
                    window.rowsBetween(Window.unboundedPreceding, 0)
                ),
            )
            .withColumns(
                {
                    end_col: F.last(end_col).over(run_frame),
                    length_col: F.sum(length_col).over(run_frame),
                }
            )
            .filter("_opens")
            .drop("_opens", "_run")
        )

    sliced_df = _slice_large_groups(df, keys, [start_col])
    if sliced_df is None:
        return collapse(df, keys, F.isnotnull(start_col))

    slice_window = Window.partitionBy(*keys, _SLICE_COLUMN).orderBy(start_col)
    boundary_flags = {
        "_first": F.lag(start_col).over(slice_window).isNull(),
        "_last": F.lead(start_col).over(slice_window).isNull(),
    }
    runs_df = materialize(
        collapse(sliced_df, [*keys, _SLICE_COLUMN], F.isnotnull(start_col)).withColumns(
            boundary_flags
        )
    )
    is_boundary_run = F.isnotnull(_SLICE_COLUMN) & (F.col("_first") | F.col("_last"))
    merged_runs_df = collapse(runs_df.filter(is_boundary_run), keys, F.col("_first"))
    return (
        runs_df.filter(~is_boundary_run)
        .unionByName(merged_runs_df)
        .drop(_SLICE_COLUMN, "_first", "_last")
    )


def number_rows(
    df: DataFrame, order: Sequence[Column | str], output_col: str, first: int = 0
) -> tuple[DataFrame, int]:
    """Sort globally and assign consecutive row numbers from ``first``. Return the sorted rows and the row count.

    The sort is range-partitioned. A row's number is its position in its partition plus the sizes of the preceding
    partitions, so only one count per partition is collected to the driver.
    """
    sorted_df = checkpoint(
        df.orderBy(*order).withColumn("_id", F.monotonically_increasing_id())
    )
    partition_id = F.shiftright("_id", _POSITION_BITS).cast("int")
    partition_sizes = dict(sorted_df.groupBy(partition_id).count().collect())
    offsets = accumulate(
        (
            partition_sizes.get(index, 0)
            for index in range(max(partition_sizes, default=0))
        ),
        initial=first,
    )
    partition_offset = F.get(
        array_literal(list(offsets), "array<bigint>"), partition_id
    )
    row_number = partition_offset + F.col("_id").bitwiseAND((1 << _POSITION_BITS) - 1)
    return sorted_df.withColumn(output_col, row_number).drop("_id"), sum(
        partition_sizes.values()
    )


def with_bucket_index(
    df: DataFrame,
    output_col: str,
    value: Column,
    boundaries: Column,
    max_boundary_count: int,
) -> DataFrame:
    """Add a bucket index: the number of sorted ``boundaries`` at or below ``value``, or null if the array is null.

    The binary search is unrolled into projections, so that it stays in generated code and never copies the array.
    """
    indexed_df = df.withColumn(output_col, F.when(boundaries.isNotNull(), 0))
    for step in (1 << bit for bit in reversed(range(max_boundary_count.bit_length()))):
        should_advance = F.get(boundaries, F.col(output_col) + (step - 1)) <= value
        indexed_df = indexed_df.withColumn(
            output_col, F.col(output_col) + F.when(should_advance, step).otherwise(0)
        )
    return evaluate_once(indexed_df, output_col, F.col(output_col))


def _with_running_aggregate(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    values: Mapping[str, Column | str],
    aggregate: Callable[[Column | str], Column],
    combine: Callable[[Column, Column], Column],
) -> DataFrame:
    def build_running_columns(*partition_cols: str) -> dict[str, Column]:
        cumulative_window = (
            Window.partitionBy(*partition_cols)
            .orderBy(*order)
            .rowsBetween(Window.unboundedPreceding, 0)
        )
        return {
            name: aggregate(value).over(cumulative_window)
            for name, value in values.items()
        }

    sliced_df = _slice_large_groups(df, keys, order)
    if sliced_df is None:
        return df.withColumns(build_running_columns(*keys))

    prior_slices_window = (
        Window.partitionBy(*keys)
        .orderBy(_SLICE_COLUMN)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    prefix_aggregates_df = (
        sliced_df.filter(F.isnotnull(_SLICE_COLUMN))
        .groupBy(*keys, _SLICE_COLUMN)
        .agg(*(aggregate(value).alias(name) for name, value in values.items()))
        .select(
            struct_of([*keys, _SLICE_COLUMN]).alias("_into"),
            F.struct(
                *(
                    aggregate(name).over(prior_slices_window).alias(name)
                    for name in values
                )
            ).alias("_carried"),
        )
    )
    return (
        sliced_df.withColumns(build_running_columns(*keys, _SLICE_COLUMN))
        .join(
            F.broadcast(prefix_aggregates_df),
            struct_of([*keys, _SLICE_COLUMN]) == F.col("_into"),
            "left",
        )
        .withColumns(
            {name: combine(F.col(name), F.col("_carried")[name]) for name in values}
        )
        .drop(_SLICE_COLUMN, "_into", "_carried")
    )


def _slice_large_groups(
    df: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame | None:
    """Add a ``_slice`` index that increases with ``order`` in large groups and is null in the others.

    Return None if no group is large enough to split.
    """
    min_slice_rows = get_rows_per_slice(df.sparkSession)
    row_count = df.count()
    if row_count < 2 * _MIN_BOUNDARIES * min_slice_rows:
        return None
    boundaries_df = materialize(
        df.select(struct_of(keys).alias("_group"), struct_of(order).alias("_position"))
        .sample(min(1 / min_slice_rows, MAX_BOUNDARIES / row_count), seed=0)
        .groupBy("_group")
        .agg(F.sort_array(F.collect_set("_position")).alias("_cuts"))
        .filter(F.size("_cuts") >= _MIN_BOUNDARIES)
    )
    max_boundary_count = boundaries_df.agg(F.max(F.size("_cuts"))).first()[0]
    if max_boundary_count is None:
        return None
    joined_df = df.join(
        F.broadcast(boundaries_df), struct_of(keys) == F.col("_group"), "left"
    )
    return with_bucket_index(
        joined_df, _SLICE_COLUMN, struct_of(order), F.col("_cuts"), max_boundary_count
    ).drop("_group", "_cuts")
