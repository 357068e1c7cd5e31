"""Query tests with hand-computed expected results. All test data, including the malformed payloads, is synthetic."""

from __future__ import annotations

import json
from datetime import date

import pytest

from siltline.operators.formats import JsonLines, parse_batch
from siltline.plans import get_all_queries
from siltline.sources.datasets import SCHEMAS
from siltline.sources.records import as_schema
from siltline.sources.workspace import materialize
from tests.odd_tables import write_tables
from tests.support import at, to_sorted_rows

MONDAY = at("2026-03-02")
TUESDAY = at("2026-03-03")
WIDE_FIELD_NAMES = [f"A{i:04d}" for i in range(1100)]
WIDE_ARTICLE = json.dumps({name: name for name in WIDE_FIELD_NAMES})


@pytest.fixture
def answer(spark, tmp_path):
    """Provide ``answer(query_name, table=[{...}, ...])`` to run a query on the given rows. Omitted columns are null."""

    def run_query(query_name, **tables):
        column_names = {table: as_schema(SCHEMAS[table]).names for table in tables}
        rows = {
            table: [tuple(map(row.get, column_names[table])) for row in tables[table]]
            for table in tables
        }
        return get_all_queries()[query_name](spark, write_tables(tmp_path, rows))

    return run_query


def files(*texts):
    dated_texts = zip(texts, (MONDAY, TUESDAY))
    return [
        {"file_name": str(i), "modified_at": mtime, "file_text": text}
        for i, (text, mtime) in enumerate(dated_texts)
    ]


def lines(*texts):
    return [
        {"line_id": i, "batch_no": 1, "file_path": str(i), "line_text": text}
        for i, text in enumerate(texts)
    ]


def call(body):
    return [
        {
            "request_id": 1,
            "feed": "general",
            "country": "Land",
            "http_status": 200,
            "body": body,
        }
    ]


def tick(event_timestamp, suffix=""):
    payload = (
        json.dumps(
            {"symbol": "A", "current_price": 1, "event_timestamp": event_timestamp}
        )
        + suffix
    )
    return [
        {
            "msg_partition": 0,
            "msg_offset": 0,
            "enqueued_at": MONDAY,
            "msg_value": payload.encode(),
        }
    ]


def test_wide_csv_header_does_not_drop_chart_columns(answer):
    bronze_df = answer(
        "tracks_bronze_ingest",
        track_files=files(",".join(WIDE_FIELD_NAMES), "Track ID,Live %\nt,5"),
    )
    assert to_sorted_rows(bronze_df.select("track_id", "live_pct")) == [("t", "5")]


def test_parses_every_field_of_wide_json_line_into_typed_column(make):
    parsed_df = materialize(
        parse_batch(
            make("line_text string", (WIDE_ARTICLE,), ('{"later": 1}',)), JsonLines()
        )
    )
    assert to_sorted_rows(parsed_df.select("A1099", "later", "_rescued_data")) == [
        (None, 1, None),
        ("A1099", None, None),
    ]


def test_tick_with_trailing_text_is_dead_lettered(answer):
    dead_letters_df = answer(
        "ticks_stream_dead_letters",
        tick_messages=tick("2026-03-02T00:00:00Z", '],"next":[1'),
    )
    assert to_sorted_rows(dead_letters_df.select("reason")) == [("not_json",)]


def test_latency_quantiles_are_exact_for_single_extreme_value(answer):
    latency_us = (date(2026, 3, 2) - date.min).days * 86_400_000_000 - 1
    quantiles_df = answer(
        "ticks_latency_quantiles", tick_messages=tick("0001-01-01T00:00:00.000001Z")
    )
    assert to_sorted_rows(quantiles_df) == [
        (MONDAY, 1, latency_us, latency_us, latency_us, latency_us)
    ]


def test_price_reaction_keeps_article_with_millisecond_timestamp(answer):
    article = '{"id": 1, "datetime": 1772409600000, "related": "A"}'
    reaction_df = answer(
        "news_price_reaction",
        news_files=files(article),
        tick_messages=tick("2026-03-02T00:00:00Z"),
    )
    assert to_sorted_rows(
        reaction_df.selectExpr("unix_seconds(published_at)", "price_ratio")
    ) == [(1_772_409_600_000, 1.0)]


@pytest.fixture
def spoilt_bronze():
    rows = [
        ("a", 1, None, "x", MONDAY),
        ("a", 2, None, "y", TUESDAY),
        ("a", 3, '{"magnitude":"big"}', "y", TUESDAY),
        ("b", 1, '{"magnitude":"7","depth_km":"?"}', "z", TUESDAY),
    ]
    column_names = (
        "arrival_id",
        "event_id",
        "event_time",
        "_rescued_data",
        "_source_file",
        "_ingested_at",
    )
    return [
        dict(zip(column_names, (arrival_id, *row)))
        for arrival_id, row in enumerate(rows)
    ]


def test_rescued_fields_are_counted_per_load(answer, spoilt_bronze):
    assert to_sorted_rows(
        answer("quakes_rescued_fields", quake_bronze=spoilt_bronze)
    ) == [
        (TUESDAY.date(), "depth_km", 1, 1, "?"),
        (TUESDAY.date(), "magnitude", 2, 2, "7"),
    ]


def test_source_lineage_counts_events_per_file(answer, spoilt_bronze):
    lineage_df = answer("quakes_source_lineage", quake_bronze=spoilt_bronze)
    assert to_sorted_rows(lineage_df) == [
        ("x", 1, 0, 0),
        ("y", 2, 1, 1),
        ("z", 1, 1, 0),
    ]


def test_csv_export_aligns_columns_across_files_with_schema_drift(answer):
    chart_files = files(
        'Track Name,Track ID\n" a, ""b""",1', "Track ID,Live %\n2,5,surplus"
    )
    exported_df = answer("tracks_csv_export", track_files=chart_files)
    assert to_sorted_rows(exported_df.select("track_id", "track_name", "live_pct")) == [
        ("1", ' a, "b"', None),
        ("2", None, "5"),
    ]
