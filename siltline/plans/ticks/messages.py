"""Price message schema, parsing and OHLC aggregation. All transforms support batch and streaming DataFrames."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from siltline.functions.columns import evaluate_once, struct_of
from siltline.functions.times import parse_iso_instant, window_start
from siltline.sources.json_text import with_json_fields

PRICE_COLUMNS = (
    "current_price",
    "high_price",
    "low_price",
    "open_price",
    "previous_close",
)
MESSAGE_ID = ("msg_partition", "msg_offset")
TICK_ORDER = ("event_timestamp", *MESSAGE_ID)
BAR_KEY = ["symbol", "bar_start"]
BAR_WIDTH = timedelta(minutes=15)


def build_message_ddl(price_cols: Sequence[str] = PRICE_COLUMNS) -> str:
    """Return the DDL schema of the message payload, including only the given price columns."""
    return ", ".join(
        [
            "symbol string",
            *(f"{price_col} double" for price_col in price_cols),
            "event_timestamp string",
        ]
    )


def with_payload(
    messages: DataFrame, schema_ddl: str, any_as_text: bool = False
) -> DataFrame:
    """Add the ``schema_ddl`` fields from each UTF-8 JSON payload. All are null if it is not a complete object."""
    return with_json_fields(
        messages,
        F.try_validate_utf8(F.col("msg_value").cast("string")),
        schema_ddl,
        any_as_text,
    )


def decode_messages(
    messages: DataFrame,
    price_cols: Sequence[str] = PRICE_COLUMNS,
    any_as_text: bool = False,
) -> DataFrame:
    """Add ``symbol``, ``price_cols`` and ``event_timestamp``. A malformed field does not affect the others."""
    payloads = with_payload(messages, build_message_ddl(price_cols), any_as_text)
    return evaluate_once(
        payloads, "event_timestamp", parse_iso_instant("event_timestamp")
    )


def valid_ticks(messages: DataFrame, *extra_price_cols: str) -> DataFrame:
    """Decode the messages and keep those with a symbol, a positive price and a valid event timestamp."""
    price_cols = ["current_price", *extra_price_cols]
    return (
        decode_messages(messages, price_cols)
        .filter(
            "symbol IS NOT NULL AND current_price > 0 AND event_timestamp IS NOT NULL"
        )
        .select(*MESSAGE_ID, "enqueued_at", "symbol", "event_timestamp", *price_cols)
    )


def ticks_to_bars(ticks: DataFrame, bar_width: timedelta = BAR_WIDTH) -> DataFrame:
    """Convert each tick to a single-tick OHLC bar for :func:`combine_bars`."""
    return ticks.select(
        "symbol",
        window_start("event_timestamp", bar_width).alias("bar_start"),
        *(
            F.col("current_price").alias(f"{name}_price")
            for name in ("open", "high", "low", "close")
        ),
        F.lit(1).cast("bigint").alias("tick_count"),
        struct_of(TICK_ORDER).alias("first_tick"),
        struct_of(TICK_ORDER).alias("last_tick"),
    )


def combine_bars(bars: DataFrame) -> DataFrame:
    """Merge partial bars per symbol and window, using each bar's first and last tick to pick the open and close."""
    return bars.groupBy(*BAR_KEY).agg(
        F.expr("min_by(open_price, first_tick) AS open_price"),
        F.expr("max(high_price) AS high_price"),
        F.expr("min(low_price) AS low_price"),
        F.expr("max_by(close_price, last_tick) AS close_price"),
        F.expr("sum(tick_count) AS tick_count"),
        F.expr("min(first_tick) AS first_tick"),
        F.expr("max(last_tick) AS last_tick"),
    )
