"""Tests that streaming jobs produce the same tables regardless of micro-batch boundaries or interruptions."""

from __future__ import annotations

import json

import pytest
from pyspark.sql import functions as F
from siltline.plans.ticks import streams as ticks
from siltline.plans.ticks.bronze import (
    TICKS_TABLE,
    simulate_failure_after_write,
    ingest_ticks,
)
from siltline.sources.batch_table import BatchTable
from siltline.sources.catalog import Namespace
from siltline.sources.datasets import MESSAGE_SCHEMA, load, load_stream
from siltline.sources.filesystem import Location
from siltline.sources.records import from_records
from siltline.sources.snapshot_table import SnapshotTable
from siltline.sources.workspace import materialize
from siltline.streaming.drain import process_available_batches, append_stream_to_table
from siltline.streaming.fold import merge_batch
from tests.support import assert_same_rows, at, to_sorted_rows, make_input_df, run_sql


def assert_matches_sql(actual_df, sql, data_dir, ignore_columns=()):
    expected = run_sql(sql, data_dir).drop_columns(list(ignore_columns))
    assert_same_rows(actual_df.select(expected.schema.names), expected)


def test_late_tick_detection_is_independent_of_micro_batch_size(spark, tmp_path):
    def make_message(offset, event_time, enqueue_time):
        tick = {
            "symbol": "A",
            "current_price": 1,
            "event_timestamp": f"2026-03-02T{event_time}:00Z",
        }
        metadata = {
            "msg_partition": 0,
            "msg_offset": offset,
            "enqueued_at": at(f"2026-03-02T{enqueue_time}"),
        }
        return {**metadata, "msg_value": json.dumps(tick).encode()}

    backlog = [
        make_message(0, "18:00", "18:01"),
        make_message(1, "15:00", "15:01"),
        make_message(2, "15:05", "15:40"),
    ]
    for offset, row in enumerate(backlog):
        make_input_df(spark, "tick_messages", row).write.parquet(
            f"{tmp_path}/topic/{offset}"
        )
    for max_files in (1, 3):
        reader = spark.readStream.schema(MESSAGE_SCHEMA).options(
            maxFilesPerTrigger=max_files, recursiveFileLookup=True
        )
        final = BatchTable(spark, f"{tmp_path}/{max_files}/final")
        late = BatchTable(spark, f"{tmp_path}/{max_files}/late")
        pending = ticks.bars_table(spark, f"{tmp_path}/{max_files}/open")
        ticks.publish_final_bars(
            reader.parquet(f"{tmp_path}/topic"),
            final,
            late,
            pending,
            f"{tmp_path}/{max_files}/state",
        )
        assert pending.last_batch == 3 // max_files - 1 and to_sorted_rows(
            late.read().select("msg_offset")
        ) == [(2,)]
        assert to_sorted_rows(final.read().select("bar_start", "tick_count")) == [
            (at("2026-03-02T15:00"), 1)
        ]
        assert to_sorted_rows(pending.read().select("bar_start", "tick_count")) == [
            (at("2026-03-02T18:00"), 1)
        ]


def test_micro_batch_cleans_up_intermediate_files(spark, odd_dir, tmp_path):
    files = []
    messages_df = load_stream(spark, odd_dir, "tick_messages")
    process_available_batches(
        messages_df,
        str(tmp_path),
        lambda df, _: files.extend(materialize(df).inputFiles()),
        [],
    )
    assert files and not any(Location(spark, file).exists() for file in files)


def test_merging_small_batch_into_large_table_rewrites_only_affected_partitions(
    spark, tmp_path
):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "10k")
    table = SnapshotTable(session, str(tmp_path), partition_by="coalesce(key, 0) % 2")
    initial_df = session.range(50_000).selectExpr("nullif(id, 0) AS key", "1L AS seen")
    updates_df = from_records(
        session, [(None, 1), (2, 1), (2, 1), (60_000, 5)], initial_df.schema
    )

    def sum_by_key(df):
        return df.groupBy("key").agg(F.sum("seen").alias("seen"))

    table.create_if_absent(initial_df.schema)
    merge_batch(table, initial_df, 0, ["key"], sum_by_key)
    unaffected_files = table.read(partitions=["1"]).inputFiles()
    for _ in range(2):
        merge_batch(table, updates_df, 1, ["key"], sum_by_key)
    assert (
        to_sorted_rows(table.read().filter("seen > 1"))
        == [(None, 2), (2, 3), (60_000, 5)]
        and table.read().count() == 50_001
    )
    assert table.read(partitions=["1"]).inputFiles() == unaffected_files


def test_ingestion_recovers_from_failure_between_write_and_checkpoint_commit(
    spark, odd_dir, tmp_path
):
    namespace = Namespace(spark, "drill", str(tmp_path))
    messages_df = load_stream(spark, odd_dir, "tick_messages")
    simulate_failure_after_write(messages_df, namespace)
    row_count = namespace.read(TICKS_TABLE).count()
    assert (
        row_count > 0
        and list(tmp_path.rglob("offsets/0"))
        and not list(tmp_path.rglob("commits/0"))
    )
    assert ingest_ticks(messages_df, namespace) == row_count and list(
        tmp_path.rglob("commits/0")
    )


def test_table_rejects_stream_with_different_checkpoint(spark, odd_dir, tmp_path):
    table = BatchTable(spark, f"{tmp_path}/table")
    messages_df = load_stream(spark, odd_dir, "tick_messages")
    append_stream_to_table(messages_df, f"{tmp_path}/progress", table)
    with pytest.raises(ValueError, match="another checkpoint"):
        append_stream_to_table(messages_df, f"{tmp_path}/fresh progress", table)
