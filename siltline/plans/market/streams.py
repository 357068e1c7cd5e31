"""Scheduled jobs that process the news and tick streams."""

from __future__ import annotations

from collections.abc import Collection
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from siltline.functions.times import window_start
from siltline.operators.joins import join_skewed
from siltline.plans.market.reports import MENTION_FIELDS, extract_symbol_mentions
from siltline.plans.news.bronze import MAX_FILES_PER_BATCH, NEWS_TABLE, NewsBronze
from siltline.plans.news.reports import parse_articles
from siltline.plans.ticks.bronze import TICKS_TABLE, ingest_ticks
from siltline.plans.ticks.messages import BAR_KEY, BAR_WIDTH, valid_ticks
from siltline.plans.ticks.streams import bars_table
from siltline.session import run_concurrently
from siltline.sources.catalog import Namespace
from siltline.sources.datasets import load, load_stream
from siltline.sources.landing import FileFeed
from siltline.sources.records import from_records
from siltline.sources.workspace import make_scratch_path
from siltline.streaming.drain import process_available_batches
from siltline.streaming.fold import merge_batch, refresh_changed_partitions
from siltline.streaming.replay import Replay

# article_id and published_at are null in the rows that hold a window's tick aggregates.
_JOIN_SIDE_KEY = [*BAR_KEY, "article_id", "published_at"]
_TRADING_COLUMNS = ["tick_count", "min_price", "max_price"]


def run_bronze_workflow(
    news_feed: FileFeed,
    messages: DataFrame,
    namespace: Namespace,
    news_table: str = NEWS_TABLE,
    ticks_table: str = TICKS_TABLE,
    max_files: int | None = MAX_FILES_PER_BATCH,
) -> dict[str, int]:
    """Ingest both streams concurrently, creating the namespace and tables if needed, and return bronze row counts.

    Progress is tracked per stream. If one fails, the other still finishes and commits its rows, then the job fails.
    """
    namespace.create_if_absent()
    news_bronze = NewsBronze(namespace, news_table)

    def ingest_news() -> int:
        news_bronze.ingest(news_feed, max_files)
        return news_bronze.read().count()

    row_counts = run_concurrently(
        namespace.spark,
        ingest_news,
        lambda: ingest_ticks(messages, namespace, ticks_table),
    )
    return dict(zip(("news", "ticks"), row_counts))


def join_news_with_trading(
    files: DataFrame, messages: DataFrame, path: str, checkpoint_path: str
) -> DataFrame:
    """Maintain and return a table joining each symbol mention to that symbol's tick aggregates for the same window.

    Either side can arrive late, so a stream-stream join would keep every tick in state indefinitely. Instead, both
    streams are merged into one staging table with a row per symbol and window and a row per mention, and the join is
    recomputed for the daily partitions that each micro-batch changes.
    """
    spark = files.sparkSession
    staging_table = bars_table(spark, f"{path}/sides")
    joined_table = bars_table(spark, f"{path}/joined")
    ticks = valid_ticks(messages).select(
        "symbol",
        window_start("event_timestamp", BAR_WIDTH).alias("bar_start"),
        F.lit(1).cast("bigint").alias("tick_count"),
        F.col("current_price").alias("min_price"),
        F.col("current_price").alias("max_price"),
    )
    articles = parse_articles(files, MENTION_FIELDS)
    mentions = extract_symbol_mentions(articles).withColumn(
        "bar_start", window_start("published_at", BAR_WIDTH)
    )
    events = ticks.unionByName(mentions, allowMissingColumns=True)

    def aggregate_by_key(df: DataFrame) -> DataFrame:
        return df.groupBy(*_JOIN_SIDE_KEY).agg(
            F.sum("tick_count").alias("tick_count"),
            F.min("min_price").alias("min_price"),
            F.max("max_price").alias("max_price"),
        )

    def join_partitions(days: Collection[str]) -> DataFrame:
        staged = staging_table.read(partitions=days)
        bars = staged.filter("article_id IS NULL").select(*BAR_KEY, *_TRADING_COLUMNS)
        return join_skewed(
            staged.filter("article_id IS NOT NULL").drop(*_TRADING_COLUMNS),
            bars,
            BAR_KEY,
        )

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        merge_batch(staging_table, batch, batch_id, _JOIN_SIDE_KEY, aggregate_by_key)
        refresh_changed_partitions(
            joined_table, staging_table, batch_id, join_partitions
        )

    staging_table.create_if_absent(events.schema)
    joined_table.create_if_absent(join_partitions([]).schema)
    process_available_batches(
        events, checkpoint_path, process_batch, [staging_table, joined_table]
    )
    return joined_table.read().select(
        "article_id", "symbol", "published_at", *_TRADING_COLUMNS
    )


def market_bronze_workflow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-stream row counts for three scheduled runs: midweek, end of week, and one with no new data."""
    namespace = Namespace.scratch(spark, "market")
    first_run_at = datetime(2026, 3, 5, tzinfo=UTC)
    news_replay = Replay(
        load(spark, data_dir, "news_files"),
        F.when(F.col("modified_at") < first_run_at, 1).otherwise(2),
    )
    tick_replay = Replay(
        load(spark, data_dir, "tick_messages"),
        F.when(F.col("enqueued_at") < first_run_at, 1).otherwise(2),
    )
    run_metrics, previous_totals = [], {}
    for run_no in (1, 2, 3):
        news_replay.release(run_no)
        tick_replay.release(run_no)
        totals = run_bronze_workflow(
            news_replay, tick_replay.stream(), namespace, max_files=None
        )
        run_metrics += [
            (run_no, name, total - previous_totals.get(name, 0), total)
            for name, total in totals.items()
        ]
        previous_totals = totals
    return from_records(
        spark,
        run_metrics,
        "run_no int, stream_name string, added_rows bigint, total_rows bigint",
    )


def news_ticks_stream_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each article to its symbols' tick aggregates for the same 15-minute window."""
    root = make_scratch_path(spark, "market")
    files = load_stream(spark, data_dir, "news_files")
    messages = load_stream(spark, data_dir, "tick_messages")
    return join_news_with_trading(
        files, messages, f"{root}/tables", f"{root}/checkpoint"
    )
