from __future__ import annotations

import math

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from siltline.operators.quality import (
    Constraint,
    add_constraint,
    get_constraints,
    split_by_contract,
)
from siltline.plans.quakes.events import MAGNITUDE_RANGE, QUERY_CLOCK
from siltline.plans.quakes.governance import (
    quarantine_violations,
    replay_quarantine,
    run_governed_merge,
)
from siltline.plans.quakes.silver import upsert_current_state
from siltline.plans.quakes.withdrawal import withdraw_files
from siltline.sources.snapshot_table import SnapshotTable
from tests.support import assert_same_rows, to_sorted_rows, make_input_df


@pytest.fixture
def tables(spark, tmp_path):
    return [SnapshotTable(spark, str(tmp_path / name)) for name in "abc"]


def test_contract_splits_all_rows_into_valid_and_rejected(make):
    df = make("a int, b int", (1, 1), (1, 1), (-1, 1), (-1, -1), (None, 1), (None, -1))
    valid_df, rejected_df = split_by_contract(
        df, {"low a": F.col("a") < 0, "low b": F.col("b") < 0}
    )
    assert to_sorted_rows(valid_df) == [(None, 1), (1, 1), (1, 1)]
    assert to_sorted_rows(rejected_df) == [
        (None, -1, "low b"),
        (-1, -1, "low a,low b"),
        (-1, 1, "low a"),
    ]


def test_added_constraint_is_enforced_on_subsequent_writes(spark, make, tables):
    table = tables[0]
    table.overwrite(make("magnitude double", (0.0,), (10.0,), (None,)))
    assert [
        add_constraint(table, MAGNITUDE_RANGE),
        add_constraint(table, MAGNITUDE_RANGE),
    ] == [0, 0]
    for magnitude in (-0.1, 10.1, math.nan, math.inf):
        with pytest.raises(PySparkException, match="check_magnitude_range"):
            SnapshotTable(spark, table.path).append(
                make("magnitude double", (5.0,), (magnitude,))
            )
    assert table.version().number == 1 and table.read().count() == 3
    with pytest.raises(ValueError, match="already defined"):
        add_constraint(table, Constraint(MAGNITUDE_RANGE.name, "magnitude > 0"))


def test_constraint_validates_only_written_rows(spark, make, tables):
    table = tables[0]
    table.create_if_absent(make("id bigint, magnitude double").schema)
    add_constraint(table, MAGNITUDE_RANGE)
    readings_df = spark.range(3).selectExpr("id", "id * 10.0D AS magnitude")
    table.append(readings_df.join(make("id bigint", (2,)), "id", "left_anti"))
    table.append(make("id bigint", (3,)))
    assert to_sorted_rows(table.read()) == [(0, 0.0), (1, 10.0), (3, None)]


def test_existing_violations_are_counted_and_constraint_is_not_added(make, tables):
    tables[0].overwrite(make("magnitude double", (11.0,), (12.0,), (5.0,)))
    assert (
        add_constraint(tables[0], MAGNITUDE_RANGE) == 2
        and get_constraints(tables[0]) == []
    )


def test_run_without_violations_clears_quarantine(spark, tables):
    bronze_df = make_input_df(
        spark,
        "quake_bronze",
        {"arrival_id": 1, "unauthorized_sensor_data": ""},
        {"arrival_id": 2},
    )
    valid_df = quarantine_violations(bronze_df, tables[0])
    assert to_sorted_rows(valid_df.select("arrival_id")) == [(2,)] and set(
        bronze_df.columns
    ) < set(tables[0].read().columns)
    quarantine_violations(valid_df, tables[0])
    assert tables[0].read().isEmpty()


def test_quarantine_replay_produces_mergeable_rows_and_leaves_invalid_rows_unchanged(
    spark, tables
):
    quarantine, repaired, remaining = tables
    rescued_data = [
        '{"magnitude": "4.5"}',
        '{"magnitude": "45"}',
        '{"magnitude": "strong"}',
    ]
    rows = (
        {"arrival_id": i, "event_id": "a", "_rescued_data": text}
        for i, text in enumerate(rescued_data)
    )
    quarantine_violations(make_input_df(spark, "quake_bronze", *rows), quarantine)
    replay_quarantine(quarantine.read(), repaired, remaining)
    assert_same_rows(
        repaired.read(),
        make_input_df(
            spark, "quake_bronze", {"arrival_id": 0, "event_id": "a", "magnitude": 4.5}
        ),
    )
    assert_same_rows(remaining.read(), quarantine.read().filter("arrival_id > 0"))


def test_governed_merge_is_idempotent_and_compatible_with_plain_upsert(spark, tables):
    target, quarantine, _ = tables

    def make_event(event_time, place):
        return {
            "arrival_id": event_time,
            "event_id": "a",
            "event_time": event_time,
            "place": place,
            "magnitude": 5.0,
        }

    target.overwrite(make_input_df(spark, "quake_current", make_event(1, "first")))
    bronze_df = make_input_df(spark, "quake_bronze", make_event(2, "second"))
    assert run_governed_merge(bronze_df, target, quarantine, QUERY_CLOCK) == 0
    assert [version.operation for version in target.versions()] == [
        "WRITE",
        "MERGE",
        "ADD CONSTRAINT",
    ]
    first_merge_df = target.read()
    run_governed_merge(bronze_df, target, quarantine, QUERY_CLOCK)
    assert_same_rows(target.read(), first_merge_df)

    upsert_current_state(
        make_input_df(spark, "quake_bronze", make_event(3, "third")), target
    )
    assert to_sorted_rows(target.read().select("location_name")) == [
        ("third",)
    ] and get_constraints(target) == [MAGNITUDE_RANGE]
    assert not {"place", "_row_num", "_rescued_data", "unauthorized_sensor_data"} & set(
        target.read().columns
    )


def test_file_withdrawal_is_persistent_and_idempotent(spark, make, tables):
    target, quarantine, _ = tables
    events = [("a", "oldest"), ("a", "older"), ("a", "newest"), ("b", "older")]
    rows = (
        {"event_id": key, "event_time": i, "_source_file": file}
        for i, (key, file) in enumerate(events)
    )
    bronze_df = make_input_df(spark, "quake_bronze", *rows)
    upsert_current_state(bronze_df, target)
    for file in ("older", "newest", "older"):
        previous_versions = (
            target.version(),
            quarantine.exists() and quarantine.version(),
        )
        withdraw_files(
            make("_source_file string", (file,)), bronze_df, target, quarantine
        )
    assert (
        previous_versions == (target.version(), quarantine.version())
        and quarantine.read().count() == 3
    )
    assert to_sorted_rows(
        target.read().select("event_id", "event_time", "_source_file")
    ) == [("a", 0, "oldest")]
