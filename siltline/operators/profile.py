"""Exact summary statistics for numeric columns."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from siltline.functions.columns import finite_or_null
from siltline.operators.joins import join_skewed
from siltline.operators.ordered import with_running_sum
from siltline.sources.workspace import materialize


def profile_columns(
    df: DataFrame, group_cols: Sequence[str], value_cols: Sequence[str]
) -> DataFrame:
    """Compute counts, min, max, mean and exact median for each non-null group and ``column_name``.

    Null, NaN and infinite values count as missing. The median is derived from cumulative value frequencies, because
    Spark's exact percentile buffers all of a group's values in a single task's memory.
    """
    keys = [*group_cols, "column_name"]
    unpivoted_df = df.unpivot(
        list(group_cols), list(value_cols), "column_name", "value"
    )
    frequencies_df = materialize(
        unpivoted_df.groupBy(*keys, finite_or_null("value").alias("value")).count()
    )
    stats_df = materialize(
        frequencies_df.groupBy(*keys).agg(
            F.expr("sum(if(value IS NULL, count, 0)) AS missing_count"),
            F.expr("sum(if(value IS NULL, 0, count)) AS value_count"),
            F.count("value").alias("distinct_count"),
            F.min("value").alias("min_value"),
            F.max("value").alias("max_value"),
            F.expr(
                "try_divide(sum(value * count), sum(if(value IS NULL, 0, count))) AS mean_value"
            ),
        )
    )
    cumulative_df = with_running_sum(
        frequencies_df.filter("value IS NOT NULL"), keys, ["value"], reached="count"
    )
    medians_df = (
        join_skewed(cumulative_df, stats_df.select(*keys, "value_count"), keys)
        .filter("2 * reached >= value_count AND 2 * (reached - count) <= value_count")
        .groupBy(*keys)
        .agg(F.avg("value").alias("median_value"))
    )
    return stats_df.join(medians_df, keys, "left")
