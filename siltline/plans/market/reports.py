"""Batch reports that combine news articles with price ticks."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from siltline.functions.columns import struct_of
from siltline.functions.text import comma_pieces
from siltline.functions.times import (
    from_epoch_seconds,
    to_micros,
    utc_day,
    window_start,
)
from siltline.operators.joins import as_of_join, join_skewed
from siltline.plans.news.reports import deduplicate_articles
from siltline.plans.ticks.messages import BAR_WIDTH, TICK_ORDER, valid_ticks
from siltline.sources.catalog import Namespace
from siltline.sources.datasets import load
from siltline.sources.workspace import materialize

MENTION_FIELDS = "datetime bigint, related string"
# Absolute log returns above the threshold are feed spikes. A standard deviation below the epsilon counts as zero.
SPIKE_RETURN_THRESHOLD = 0.2
STDDEV_EPSILON = 1e-9


def extract_symbol_mentions(articles: DataFrame) -> DataFrame:
    """Return ``article_id``, ``symbol`` and ``published_at`` for each symbol mention, skipping undated articles."""
    dated_articles = articles.withColumn(
        "published_at", from_epoch_seconds("datetime")
    ).filter("published_at IS NOT NULL")
    return dated_articles.select(
        "article_id", F.explode(comma_pieces("related")).alias("symbol"), "published_at"
    )


def daily_overview(messages: DataFrame, files: DataFrame) -> DataFrame:
    """Compute price statistics, the ratio to the previous close and the article count per symbol and trading day."""
    daily_prices = (
        valid_ticks(messages)
        .groupBy("symbol", utc_day("event_timestamp").alias("trade_day"))
        .agg(
            F.count("*").alias("tick_count"),
            F.min("current_price").alias("min_price"),
            F.max("current_price").alias("max_price"),
            F.max_by("current_price", struct_of(TICK_ORDER)).alias("close_price"),
        )
    )
    article_counts = (
        extract_symbol_mentions(deduplicate_articles(files, MENTION_FIELDS))
        .groupBy("symbol", utc_day("published_at").alias("trade_day"))
        .agg(F.count("*").alias("article_count"))
    )
    previous_close = F.lag("close_price").over(
        Window.partitionBy("symbol").orderBy("trade_day")
    )
    return (
        daily_prices.withColumn("close_ratio", F.col("close_price") / previous_close)
        .join(article_counts, ["symbol", "trade_day"], "left")
        .fillna(0, ["article_count"])
    )


def compute_price_reaction(
    files: DataFrame, messages: DataFrame, horizon: timedelta = timedelta(minutes=30)
) -> DataFrame:
    """Return each mention with the symbol's price as of publication and as of ``horizon`` later."""
    published_micros = F.unix_micros("published_at")
    price_lookups = extract_symbol_mentions(
        deduplicate_articles(files, MENTION_FIELDS)
    ).withColumn(
        "instant",
        F.explode(F.array(published_micros, published_micros + to_micros(horizon))),
    )
    ticks = valid_ticks(messages).select(
        "symbol",
        F.unix_micros("event_timestamp").alias("instant"),
        struct_of([*TICK_ORDER, "current_price"]).alias("tick"),
    )
    return (
        as_of_join(price_lookups, ticks, ["symbol"], "instant", "tick")
        .groupBy("article_id", "symbol", "published_at")
        .agg(
            F.min_by("tick.current_price", "instant").alias("price_before"),
            F.max_by("tick.current_price", "instant").alias("price_after"),
        )
        .withColumn("price_ratio", F.col("price_after") / F.col("price_before"))
    )


def symbol_risk(messages: DataFrame, bar_width: timedelta = BAR_WIDTH) -> DataFrame:
    """Compute volatility, plus beta and correlation against the index, for each symbol with at least two returns.

    A return is the log ratio of the closing prices of two adjacent windows. The index return is the mean return of
    all symbols in a window. Ticks are aggregated to closing prices first, so a symbol has at most one row per window.
    """
    ticks = valid_ticks(messages).withColumn(
        "start", F.unix_micros(window_start("event_timestamp", bar_width))
    )
    symbol_window = Window.partitionBy("symbol").orderBy("start")
    is_consecutive = F.col("start") - F.lag("start").over(symbol_window) == to_micros(
        bar_width
    )
    log_return = F.when(
        is_consecutive, F.log(F.col("close") / F.lag("close").over(symbol_window))
    )
    returns = materialize(
        ticks.groupBy("symbol", "start")
        .agg(F.max_by("current_price", struct_of(TICK_ORDER)).alias("close"))
        .select("symbol", "start", log_return.alias("own"))
        .filter(F.col("own").between(-SPIKE_RETURN_THRESHOLD, SPIKE_RETURN_THRESHOLD))
    )
    index_returns = returns.groupBy("start").agg(F.avg("own").alias("market"))
    symbol_stats = (
        join_skewed(returns, index_returns, ["start"])
        .groupBy("symbol")
        .agg(
            F.count("*").alias("return_count"),
            F.stddev_samp("own").alias("volatility"),
            F.stddev_samp("market").alias("market_deviation"),
            F.covar_samp("own", "market").alias("covariance"),
        )
    )
    both_have_variance = f"least(volatility, market_deviation) >= {STDDEV_EPSILON}"
    return symbol_stats.filter("return_count >= 2").selectExpr(
        "symbol",
        "return_count",
        "volatility",
        f"if({both_have_variance}, covariance / pow(market_deviation, 2), NULL) AS beta",
        f"if({both_have_variance}, covariance / (volatility * market_deviation), NULL) AS correlation",
    )


def market_symbol_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the per-symbol risk table, based on 15-minute returns, and read it back by name."""
    risk = symbol_risk(load(spark, data_dir, "tick_messages"))
    return Namespace.scratch(spark, "market").overwrite("symbol_risk", risk)


def market_daily_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the per-symbol daily overview table and read it back by name."""
    overview = daily_overview(
        load(spark, data_dir, "tick_messages"), load(spark, data_dir, "news_files")
    )
    return Namespace.scratch(spark, "market").overwrite("daily_overview", overview)


def news_price_reaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each mentioned symbol's price change in the 30 minutes after an article is published."""
    return compute_price_reaction(
        load(spark, data_dir, "news_files"), load(spark, data_dir, "tick_messages")
    )
