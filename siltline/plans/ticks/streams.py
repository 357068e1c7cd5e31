"""Tables maintained from the message stream. Each job processes the available data, stops, and can resume later."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from siltline.functions.columns import first_matching_name
from siltline.functions.times import to_micros, utc_day_sql, window_start
from siltline.operators.dedup import first_per_key, latest_per_key
from siltline.operators.upsert import upsert_into
from siltline.plans.ticks.messages import (
    BAR_KEY,
    BAR_WIDTH,
    MESSAGE_ID,
    PRICE_COLUMNS,
    TICK_ORDER,
    ticks_to_bars,
    combine_bars,
    decode_messages,
    valid_ticks,
)
from siltline.sources.batch_table import BatchTable
from siltline.sources.datasets import load_stream
from siltline.sources.json_text import IS_OBJECT
from siltline.sources.snapshot_table import Change, SnapshotTable
from siltline.sources.workspace import make_scratch_path
from siltline.streaming.drain import process_available_batches, kept_for_batch
from siltline.streaming.fold import insert_new_keys, make_batch_commit_info, merge_batch

SESSION_GAP = timedelta(minutes=15)
ALLOWED_LATENESS = timedelta(minutes=10)

_TICK_DEDUP_KEY = ["symbol", "event_timestamp", "current_price"]


def bars_table(spark: SparkSession, path: str) -> SnapshotTable:
    """A table of rows with a ``bar_start``, partitioned by day so that a batch rewrites only the days it touches."""
    return SnapshotTable(spark, path, partition_by=utc_day_sql("bar_start"))


def maintain_bars(
    messages: DataFrame, path: str, checkpoint: str, width: timedelta = BAR_WIDTH
) -> DataFrame:
    """Incrementally update and return the table of price bars per symbol and window, with no limit on late data."""
    table = bars_table(messages.sparkSession, path)
    bars = ticks_to_bars(valid_ticks(messages), width)
    table.create_if_absent(bars.schema)
    process_available_batches(
        bars,
        checkpoint,
        lambda batch, batch_id: merge_batch(
            table, batch, batch_id, BAR_KEY, combine_bars
        ),
        [table],
    )
    return table.read()


def track_sessions(
    messages: DataFrame, path: str, checkpoint: str, gap: timedelta = SESSION_GAP
) -> DataFrame:
    """Sessionize the available ticks per symbol, starting a new session after inactivity longer than ``gap``.

    A bar of width ``gap`` cannot span two sessions, so only bars are stored and sessions are built from them.
    A late tick updates its bar and may therefore merge two sessions. The time range bounds the number of bars per
    symbol, so a plain window function is safe even for hot keys.
    """
    bars = maintain_bars(messages, path, checkpoint, gap).selectExpr(
        "symbol",
        "tick_count",
        "first_tick.event_timestamp AS first_at",
        "last_tick.event_timestamp AS last_at",
    )
    symbol_window = Window.partitionBy("symbol").orderBy("first_at")
    idle_us = F.unix_micros("first_at") - F.unix_micros(
        F.lag("last_at").over(symbol_window)
    )
    return (
        bars.withColumn("resumes", idle_us > to_micros(gap))
        .withColumn("session_no", F.count_if("resumes").over(symbol_window))
        .groupBy("symbol", "session_no")
        .agg(
            F.min("first_at").alias("first_tick_at"),
            F.max("last_at").alias("last_tick_at"),
            F.sum("tick_count").alias("tick_count"),
        )
        .drop("session_no")
    )


def append_deduplicated_ticks(
    messages: DataFrame, path: str, checkpoint: str
) -> DataFrame:
    """Append deduplicated ticks and return the table. Duplicates are dropped however late they arrive.

    A duplicate has the same event time as the original, so a batch is checked only against its own day partitions.
    """
    table = SnapshotTable(
        messages.sparkSession, path, partition_by=utc_day_sql("event_timestamp")
    )
    ticks = valid_ticks(messages).select(*_TICK_DEDUP_KEY, *MESSAGE_ID)
    table.create_if_absent(ticks.schema)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        insert_new_keys(
            table,
            first_per_key(batch, _TICK_DEDUP_KEY, MESSAGE_ID),
            batch_id,
            _TICK_DEDUP_KEY,
        )

    process_available_batches(ticks, checkpoint, write_batch, [table])
    return table.read()


def maintain_latest_quotes(
    messages: DataFrame, path: str, checkpoint: str
) -> DataFrame:
    """Upsert each symbol's latest quote and tick count, and return the table.

    The state store holds one row per symbol and Spark emits complete rows, so the upsert is idempotent.
    """
    table = SnapshotTable(messages.sparkSession, path)
    quotes = latest_per_key(
        valid_ticks(messages, "previous_close"),
        ["symbol"],
        TICK_ORDER,
        tick_count=F.count("*"),
    )
    table.create_if_absent(quotes.schema)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        upsert_into(
            table, batch, ["symbol"], ["tick_count"], make_batch_commit_info(batch_id)
        )

    process_available_batches(quotes, checkpoint, write_batch, [table])
    return table.read()


def route_messages(
    messages: DataFrame, clean: BatchTable, dead_letters: BatchTable, checkpoint: str
) -> None:
    """Append valid messages to ``clean`` as typed rows, and the rest to ``dead_letters`` as bytes with a reason."""
    reason = first_matching_name(
        {
            "empty": F.expr("msg_value IS NULL OR length(msg_value) = 0"),
            "not_json": ~F.col(IS_OBJECT),
            "bad_symbol": F.expr("symbol IS NULL OR symbol = ''"),
            "bad_price": F.expr("current_price IS NULL OR current_price <= 0"),
            "bad_time": F.isnull("event_timestamp"),
        }
    )
    typed_columns = [
        *MESSAGE_ID,
        "enqueued_at",
        "symbol",
        *PRICE_COLUMNS,
        "event_timestamp",
    ]
    raw_columns = [*MESSAGE_ID, "enqueued_at", "reason", "msg_value"]
    classified = (
        decode_messages(messages)
        .withColumn("reason", reason)
        .selectExpr(
            *typed_columns, "reason", "if(reason IS NULL, NULL, msg_value) AS msg_value"
        )
    )
    clean.create_if_absent(classified.select(*typed_columns).schema)
    dead_letters.create_if_absent(classified.select(*raw_columns).schema)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        with kept_for_batch(batch):
            clean.append(
                batch.filter("reason IS NULL").select(*typed_columns), batch_id
            )
            dead_letters.append(
                batch.filter("reason IS NOT NULL").select(*raw_columns), batch_id
            )

    process_available_batches(
        classified, checkpoint, write_batch, [clean, dead_letters]
    )


def publish_final_bars(
    messages: DataFrame,
    final_bars: BatchTable,
    late_ticks: BatchTable,
    open_bars: SnapshotTable,
    checkpoint: str,
    allowed_lateness: timedelta = ALLOWED_LATENESS,
) -> None:
    """Publish each bar once, ``allowed_lateness`` after its window ends, and route later ticks to ``late_ticks``.

    Time is measured by the topic clock, the maximum enqueue time so far, so a tick with a bad event time cannot
    advance it. A tick is late if it was enqueued at or after its bar's deadline, or if an earlier run published its
    bar. Bars are published only after all available data is processed, so results do not depend on micro-batch
    boundaries or order. Unlike a watermark, this drops nothing: every tick is in a final bar, an open bar, or
    ``late_ticks``.
    """

    def get_deadline_us(timestamp_col: str) -> Column:
        return F.unix_micros(window_start(timestamp_col, BAR_WIDTH)) + to_micros(
            BAR_WIDTH + allowed_lateness
        )

    def get_table_property(name: str) -> Column:
        return F.lit(open_bars.properties.get(name)).cast("bigint")

    ticks = valid_ticks(messages)
    late_ticks.create_if_absent(ticks.schema)
    final_bars.create_if_absent(ticks_to_bars(ticks).schema)
    open_bars.create_if_absent(ticks_to_bars(ticks).schema)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        if batch_id <= open_bars.last_batch:
            return
        with kept_for_batch(batch):
            enqueued_us = F.unix_micros("enqueued_at")
            is_late = F.greatest(
                enqueued_us, get_table_property("published_until_us")
            ) >= get_deadline_us("event_timestamp")
            clock_us = batch.agg(
                F.greatest(F.max(enqueued_us), get_table_property("topic_clock_us"))
            ).first()[0]
            late_ticks.append(batch.filter(is_late), batch_id)
            merge_batch(
                open_bars,
                ticks_to_bars(batch.filter(~is_late)),
                batch_id,
                BAR_KEY,
                combine_bars,
                topic_clock_us=clock_us,
            )

    def publish_due_bars() -> None:
        state = open_bars.properties
        last_batch = open_bars.last_batch
        if last_batch > state.get("published_batch", -1):
            bars = open_bars.read()
            is_due = get_deadline_us("bar_start") <= get_table_property(
                "topic_clock_us"
            )
            final_bars.append(bars.filter(is_due), last_batch)
            publish_state = {
                "published_batch": last_batch,
                "published_until_us": state["topic_clock_us"],
            }
            open_bars.overwrite(
                bars.filter(~is_due), Change("PUBLISH", properties=publish_state)
            )

    if final_bars.last_batch == open_bars.last_batch:
        publish_due_bars()  # The previous run may have stopped between its two writes.
    process_available_batches(
        ticks, checkpoint, write_batch, [final_bars, late_ticks, open_bars]
    )
    publish_due_bars()


def ticks_stream_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return 15-minute price bars per symbol."""
    return maintain_bars(*_prepare_scratch_stream(spark, data_dir)).drop(
        "first_tick", "last_tick"
    )


def ticks_stream_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each symbol's quote sessions. Gaps between sessions indicate feed outages."""
    return track_sessions(*_prepare_scratch_stream(spark, data_dir))


def ticks_stream_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return deduplicated ticks, each with the ID of the first message that contained it."""
    return append_deduplicated_ticks(*_prepare_scratch_stream(spark, data_dir))


def ticks_stream_latest_quote(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each symbol's latest quote by event time."""
    quotes = maintain_latest_quotes(*_prepare_scratch_stream(spark, data_dir))
    return quotes.select(
        "symbol",
        "event_timestamp",
        "current_price",
        "previous_close",
        "enqueued_at",
        "tick_count",
    )


def ticks_stream_dead_letters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dead-letter messages, each with its first matching rejection reason."""
    messages, path, checkpoint = _prepare_scratch_stream(spark, data_dir)
    dead_letters = BatchTable(spark, f"{path}/dead_letters")
    route_messages(
        messages, BatchTable(spark, f"{path}/clean"), dead_letters, checkpoint
    )
    value_bytes = F.length("msg_value").cast("bigint").alias("value_bytes")
    return dead_letters.read().select(*MESSAGE_ID, "enqueued_at", "reason", value_bytes)


def ticks_stream_late_cutoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each bar with its late tick count and status: ``final``, ``open``, or ``missed`` (all ticks late)."""
    messages, path, checkpoint = _prepare_scratch_stream(spark, data_dir)
    final_bars = BatchTable(spark, f"{path}/final_bars")
    late_ticks = BatchTable(spark, f"{path}/late_ticks")
    open_bars = bars_table(spark, f"{path}/open_bars")
    publish_final_bars(messages, final_bars, late_ticks, open_bars, checkpoint)

    columns = [
        *BAR_KEY,
        "open_price",
        "high_price",
        "low_price",
        "close_price",
        "tick_count",
    ]
    published = final_bars.read().selectExpr(*columns, "'final' AS status")
    bars = published.unionByName(
        open_bars.read().selectExpr(*columns, "'open' AS status")
    )
    late_counts = (
        ticks_to_bars(late_ticks.read())
        .groupBy(*BAR_KEY)
        .agg(F.count("*").alias("late_ticks"))
    )
    defaults = {"status": "missed", "tick_count": 0, "late_ticks": 0}
    return bars.join(late_counts, BAR_KEY, "full").fillna(defaults)


def _prepare_scratch_stream(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, str, str]:
    """Return the message stream for ``data_dir``, with new scratch paths for the tables and checkpoint."""
    root = make_scratch_path(spark, "ticks")
    return (
        load_stream(spark, data_dir, "tick_messages"),
        f"{root}/tables",
        f"{root}/checkpoint",
    )
