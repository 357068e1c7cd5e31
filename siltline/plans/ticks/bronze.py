"""Publish captured quotes to a message topic and ingest the topic into a typed bronze table."""

from __future__ import annotations

import logging
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from siltline.functions.columns import finite_or_null
from siltline.functions.text import plain_decimal
from siltline.functions.times import format_iso_instant
from siltline.functions.variants import variant_as_type
from siltline.plans.ticks.messages import (
    MESSAGE_ID,
    PRICE_COLUMNS,
    decode_messages,
    build_message_ddl,
    with_payload,
)
from siltline.sources.batch_table import BATCH_ID
from siltline.sources.catalog import Namespace
from siltline.sources.datasets import load, load_stream
from siltline.sources.json_text import parse_json_objects
from siltline.sources.responses import filter_successful_responses
from siltline.sources.topics import FolderTopic, Topic
from siltline.sources.workspace import make_scratch_path
from siltline.streaming.drain import (
    allowing_planned_failure,
    process_available_batches,
    append_stream_to_table,
    failing_after,
)
from siltline.streaming.replay import Replay

log = logging.getLogger(__name__)

TOPIC = "price-ticks"
TICKS_TABLE = "raw_ticks"

# Maps each quote response field to its price field in the message.
QUOTE_FIELDS = {
    "c": "current_price",
    "h": "high_price",
    "l": "low_price",
    "o": "open_price",
    "pc": "previous_close",
}


def build_quote_messages(responses: DataFrame, default_price: float = 0.0) -> DataFrame:
    """Build one JSON message per successful quote response, keyed by symbol.

    Prices must be finite numbers or plain decimal strings. Any other value is replaced with ``default_price``.
    """
    quotes = parse_json_objects(
        filter_successful_responses(responses),
        "body",
        ", ".join(f"{field} variant" for field in QUOTE_FIELDS),
    )

    def parse_price(value: Column) -> Column:
        number = F.coalesce(
            variant_as_type(value, "double"),
            plain_decimal(variant_as_type(value, "string")),
        )
        return F.coalesce(finite_or_null(number), F.lit(default_price))

    prices = (
        parse_price(F.col(field)).alias(price_col)
        for field, price_col in QUOTE_FIELDS.items()
    )
    message = F.to_json(
        F.struct(
            "symbol", *prices, format_iso_instant("fetched_at").alias("event_timestamp")
        )
    )
    return quotes.select(
        F.col("request_id").alias("sequence_no"),
        F.col("symbol").cast("binary").alias("msg_key"),
        message.cast("binary").alias("msg_value"),
    )


def parse_bronze_ticks(messages: DataFrame) -> DataFrame:
    """Parse every message, even if late, duplicate or malformed, into a row with event, enqueue and ingestion times."""
    return decode_messages(messages, any_as_text=True).select(
        *MESSAGE_ID,
        "symbol",
        *PRICE_COLUMNS,
        "event_timestamp",
        "enqueued_at",
        F.current_timestamp().alias("_ingested_at"),
    )


def ingest_ticks(
    messages: DataFrame, namespace: Namespace, table: str = TICKS_TABLE
) -> int:
    """Append a stream's new messages to a named table exactly once, then stop and return the table's row count."""
    bronze = namespace.batch_table(table)
    append_stream_to_table(
        parse_bronze_ticks(messages), namespace.checkpoint_path(table), bronze
    )
    row_count = bronze.read().count()
    log.info("%s holds %d ticks", bronze.name, row_count)
    return row_count


def run_price_workflow(
    responses: DataFrame, topic: Topic, namespace: Namespace, table: str = TICKS_TABLE
) -> int:
    """Publish the captured quotes, ingest the topic and return the table's row count."""
    topic.publish(build_quote_messages(responses))
    return ingest_ticks(topic.stream(), namespace, table)


def simulate_failure_after_write(
    messages: DataFrame, namespace: Namespace, table: str = TICKS_TABLE
) -> None:
    """Simulate :func:`ingest_ticks` failing between a batch write and its checkpoint commit, to test recovery."""
    bronze = namespace.batch_table(table)
    with allowing_planned_failure():
        process_available_batches(
            parse_bronze_ticks(messages),
            namespace.checkpoint_path(table),
            failing_after(bronze.append),
            [bronze],
        )


def quotes_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish a message for each valid quote response and read the messages back from the topic."""
    topic = FolderTopic(spark, TOPIC, make_scratch_path(spark, "topic"))
    topic.publish(build_quote_messages(load(spark, data_dir, "quote_responses")))
    return with_payload(topic.read(), build_message_ddl(), any_as_text=True).selectExpr(
        "msg_offset AS request_id",
        "symbol",
        *PRICE_COLUMNS,
        "event_timestamp",
        "string(msg_value) AS message",
    )


def quotes_to_bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the quotes into the bronze table through the topic and return per-symbol aggregates."""
    namespace = Namespace.scratch(spark, "prices")
    topic = FolderTopic(spark, TOPIC, namespace.landing_path(TOPIC))
    run_price_workflow(load(spark, data_dir, "quote_responses"), topic, namespace)
    return (
        namespace.read(TICKS_TABLE)
        .groupBy("symbol")
        .agg(
            F.count("*").alias("total_ticks"),
            F.count_if(F.col("current_price") == 0).alias("zero_price_ticks"),
            F.min("event_timestamp").alias("first_event_at"),
            F.max("event_timestamp").alias("last_event_at"),
            F.min("current_price").alias("min_price"),
            F.max("current_price").alias("max_price"),
        )
    )


def ticks_bronze_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the whole topic into the bronze table and return its rows."""
    namespace = Namespace.scratch(spark, "prices")
    ingest_ticks(load_stream(spark, data_dir, "tick_messages"), namespace)
    return namespace.read(TICKS_TABLE).drop("_ingested_at", BATCH_ID)


def ticks_restart_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows per topic partition after a mid-batch failure, a recovery run and a restart with no new data."""
    namespace = Namespace.scratch(spark, "prices")
    is_after_failure = F.col("enqueued_at") >= datetime(2026, 3, 4, tzinfo=UTC)
    topic = Replay(load(spark, data_dir, "tick_messages"), is_after_failure)
    topic.release(0)
    simulate_failure_after_write(topic.stream(), namespace)
    topic.release(1)
    ingest_ticks(topic.stream(), namespace)
    last_recovered_batch = namespace.batch_table(TICKS_TABLE).last_batch
    ingest_ticks(topic.stream(), namespace)
    return (
        namespace.read(TICKS_TABLE)
        .groupBy("msg_partition")
        .agg(
            F.count("*").alias("row_count"),
            F.count_distinct("msg_offset").alias("distinct_offsets"),
            F.min("msg_offset").alias("first_offset"),
            F.max("msg_offset").alias("last_offset"),
            F.count_if(F.col(BATCH_ID) > last_recovered_batch).alias(
                "added_by_last_start"
            ),
        )
    )
