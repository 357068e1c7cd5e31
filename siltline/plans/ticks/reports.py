"""Batch reports over a table of price messages."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession, WindowSpec
from pyspark.sql import functions as F

from siltline.functions.times import window_start
from siltline.operators.dedup import latest_per_key
from siltline.operators.ordered import collapse_runs, number_rows, with_lookback_columns
from siltline.plans.ticks.messages import (
    MESSAGE_ID,
    TICK_ORDER,
    valid_ticks,
    with_payload,
)
from siltline.sources.datasets import load
from siltline.sources.workspace import materialize

LATENCY_QUANTILES = {"p50_us": 0.5, "p95_us": 0.95, "p99_us": 0.99}
_MAX_EXACT_DOUBLE_INT = 1 << 53

_SKETCH_GROUPS = 1024


def sort_newest_first(messages: DataFrame) -> DataFrame:
    """Sort all messages by enqueue time descending, adding a row number and the total count."""
    quotes = with_payload(messages, "symbol string, current_price double")
    columns = [*MESSAGE_ID, "enqueued_at", "symbol", "current_price"]
    order = [F.desc("enqueued_at"), F.asc("msg_partition"), F.desc("msg_offset")]
    numbered, total = number_rows(
        materialize(quotes.select(*columns)), order, "row_no", first=1
    )
    return numbered.select(
        "row_no", *columns, F.lit(total).cast("bigint").alias("total_ticks")
    )


def build_price_history(messages: DataFrame) -> DataFrame:
    """Build each symbol's SCD Type 2 price history in event time. Timestamp ties keep the later message."""
    ticks = valid_ticks(messages).selectExpr(
        "symbol", "event_timestamp AS valid_from", "current_price AS price", *MESSAGE_ID
    )
    deduplicated = materialize(
        latest_per_key(ticks, ["symbol", "valid_from"], MESSAGE_ID).drop(*MESSAGE_ID)
    )
    return collapse_runs(
        deduplicated, ["symbol"], ["price"], "valid_from", "valid_to", "tick_count"
    ).selectExpr(
        "symbol",
        "valid_from",
        "valid_to",
        "valid_to IS NULL AS is_current",
        "price",
        "tick_count",
    )


def audit_offsets(messages: DataFrame) -> DataFrame:
    """Report offset gaps and duplicate payloads per topic partition. Duplicates are detected across all partitions.

    Payloads are compared by SHA-256 digest to avoid shuffling them.
    """

    def compute_offset_gap(window: WindowSpec) -> Mapping[str, Column]:
        return {
            "gap": F.coalesce(
                F.col("msg_offset") - F.lag("msg_offset").over(window) - 1, F.lit(0)
            )
        }

    offsets = messages.select(*MESSAGE_ID, F.isnull("msg_value").alias("is_null"))
    offset_stats = (
        with_lookback_columns(
            offsets, ["msg_partition"], ["msg_offset"], 1, compute_offset_gap
        )
        .groupBy("msg_partition")
        .agg(
            F.count("*").alias("message_count"),
            F.min("msg_offset").alias("first_offset"),
            F.max("msg_offset").alias("last_offset"),
            F.count_if(F.col("gap") > 0).alias("gap_count"),
            F.sum("gap").alias("missing_offsets"),
            F.max("gap").alias("largest_gap"),
            F.count_if("is_null").alias("null_values"),
        )
    )
    first_seen_counts = (
        messages.filter("msg_value IS NOT NULL")
        .groupBy(F.unhex(F.sha2("msg_value", 256)))
        .agg(
            F.min_by("msg_partition", F.struct("enqueued_at", "msg_partition")).alias(
                "msg_partition"
            )
        )
        .groupBy("msg_partition")
        .agg(F.count("*").alias("originals"))
    )
    resent_count = F.expr(
        "message_count - null_values - coalesce(originals, 0) AS resent_count"
    )
    return offset_stats.join(first_seen_counts, "msg_partition", "left").select(
        *offset_stats.columns[:-1], resent_count, "null_values"
    )


def detect_price_outliers(
    messages: DataFrame,
    lookback: int = 20,
    min_periods: int = 5,
    min_ratio: float = 0.8,
    max_ratio: float = 1.2,
) -> DataFrame:
    """Return the ticks priced outside ``min_ratio..max_ratio`` times their symbol's exact rolling median.

    The median covers the preceding ``lookback`` ticks. A tick preceded by fewer than ``min_periods`` is never flagged.
    """

    def collect_recent_prices(window: WindowSpec) -> Mapping[str, Column]:
        return {
            "recent": F.collect_list("current_price").over(
                window.rowsBetween(-lookback, -1)
            )
        }

    ticks = materialize(valid_ticks(messages).drop("enqueued_at"))
    price = F.col("current_price")
    sorted_prices = F.sort_array("recent")
    count = F.size("recent")
    median = (
        F.get(sorted_prices, F.shiftright(count - 1, 1))
        + F.get(sorted_prices, F.shiftright(count, 1))
    ) / 2
    return (
        with_lookback_columns(
            ticks, ["symbol"], TICK_ORDER, lookback, collect_recent_prices
        )
        # Pre-filter to avoid sorting: a price within bounds of both the min and max is within bounds of the median.
        .filter(
            (count >= min_periods)
            & (
                (price > max_ratio * F.array_min("recent"))
                | (price < min_ratio * F.array_max("recent"))
            )
        )
        .withColumn("median_price", median)
        .filter(
            (price > max_ratio * F.col("median_price"))
            | (price < min_ratio * F.col("median_price"))
        )
        .drop("recent")
    )


def estimate_latency_quantiles(messages: DataFrame, accuracy: int = 2000) -> DataFrame:
    """Estimate event-to-enqueue latency percentiles per arrival hour, with rank error of at most ``1 / accuracy``."""
    delays = valid_ticks(messages).select(
        window_start("enqueued_at", timedelta(hours=1)).alias("hour_start"),
        (F.unix_micros("enqueued_at") - F.unix_micros("event_timestamp")).alias(
            "delay"
        ),
    )
    aggregated = delays.groupBy("hour_start").agg(
        F.count("*").alias("tick_count"),
        F.max("delay").alias("max_delay_us"),
        F.percentile_approx("delay", list(LATENCY_QUANTILES.values()), accuracy).alias(
            "quantiles"
        ),
    )
    quantiles = {
        name: F.get("quantiles", index) for index, name in enumerate(LATENCY_QUANTILES)
    }
    hourly_stats = materialize(aggregated.withColumns(quantiles).drop("quantiles"))

    # The sketch stores doubles, which lose precision above 2^53 microseconds. Map such estimates to observed delays.
    if hourly_stats.filter(
        F.greatest(*map(F.abs, quantiles)) >= _MAX_EXACT_DOUBLE_INT
    ).isEmpty():
        return hourly_stats
    large_delays = delays.filter(F.abs("delay") >= _MAX_EXACT_DOUBLE_INT).withColumn(
        "rounded", F.expr("bigint(double(delay))")
    )
    delay_lookup = materialize(
        large_delays.groupBy("hour_start", "rounded").agg(F.min("delay").alias("delay"))
    )
    for name in quantiles:
        joined = hourly_stats.join(
            delay_lookup.withColumnRenamed("rounded", name),
            ["hour_start", name],
            "left",
        )
        hourly_stats = joined.withColumn(name, F.coalesce("delay", name)).select(
            hourly_stats.columns
        )
    return hourly_stats


def find_frequent_symbols(messages: DataFrame, support: float = 0.01) -> DataFrame:
    """Find, in one pass, every symbol with at least a ``support`` fraction of the messages and none below half that.

    Each task builds a fixed-size frequent-items sketch. Sketches are merged in groups so that no task receives them
    all, and each group emits its top-k symbols. Sketching and truncation each add an error under ``support / 10``.
    """
    top_k = F.expr(f"approx_top_k(symbol, {int(10 / support)}, {int(30 / support)})")
    summaries = materialize(
        with_payload(messages, "symbol string")
        .filter("symbol IS NOT NULL")
        .select("symbol", (F.spark_partition_id() % _SKETCH_GROUPS).alias("group"))
        .groupBy("group")
        .agg(top_k.alias("top"), F.count("*").alias("messages"))
    )
    return (
        summaries.select(F.inline("top").alias("symbol", "count"))
        .groupBy("symbol")
        .agg(F.sum("count").alias("approx_count"))
        .withColumn("total_messages", summaries.agg(F.sum("messages")).scalar())
        .filter(F.col("approx_count") >= 0.75 * support * F.col("total_messages"))
    )


def ticks_newest_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all messages in the topic, sorted newest first."""
    return sort_newest_first(load(spark, data_dir, "tick_messages"))


def ticks_price_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each symbol's price intervals, collapsing consecutive ticks with the same price."""
    return build_price_history(load(spark, data_dir, "tick_messages"))


def ticks_offset_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report missing and duplicate messages per topic partition."""
    return audit_offsets(load(spark, data_dir, "tick_messages"))


def ticks_price_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ticks that deviate more than 20% from their symbol's rolling median."""
    return detect_price_outliers(load(spark, data_dir, "tick_messages"))


def ticks_latency_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hourly percentiles of the latency between a tick's event time and its enqueue time."""
    return estimate_latency_quantiles(load(spark, data_dir, "tick_messages"))


def ticks_heavy_symbols(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the symbols that account for at least 1% of the topic's messages, to identify skewed keys."""
    return find_frequent_symbols(load(spark, data_dir, "tick_messages"))
