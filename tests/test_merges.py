from __future__ import annotations

import math
import random

import pytest
from pyspark.errors import PySparkException

from siltline.operators.history import (
    apply_scd2,
    audit_history,
    history_table,
    merge_scd2,
    repair_history,
    get_state_as_of,
)
from siltline.operators.migration import Migration, migrate
from siltline.operators.upsert import upsert, upsert_into
from siltline.plans.quakes.events import EVENT_KEY, TRACKED_COLUMNS
from siltline.plans.quakes.versions import merge_loads, roll_back
from siltline.sources.datasets import load
from siltline.sources.schema_log import SchemaMismatchError
from siltline.sources.snapshot_table import Change, SnapshotTable
from tests.support import (
    assert_same_rows,
    at,
    to_sorted_rows,
    get_executed_plan,
    make_input_df,
)

STATE_SCHEMA = "key string, seq int, value string"
HISTORY_SCHEMA = (
    f"{STATE_SCHEMA}, valid_from timestamp, valid_to timestamp, is_current boolean"
)
MONDAY, TUESDAY, WEDNESDAY = (at(f"2026-03-0{day}") for day in (2, 3, 4))


def test_upsert_updates_rows_when_source_sequence_is_equal_or_newer(make):
    sequences = {
        "newer": (1, 2),
        "equal": (1, 1),
        "older": (1, 0),
        "null source": (1, None),
        "null target": (None, 1),
    }
    target_df = make(
        f"{STATE_SCHEMA}, own int",
        ("alone", 1, "old", 7),
        *((key, old, "old", 7) for key, (old, _) in sequences.items()),
    )
    source_df = make(
        f"{STATE_SCHEMA}, extra int",
        ("new", None, None, 8),
        *((key, new, None, 8) for key, (_, new) in sequences.items()),
    )
    assert to_sorted_rows(
        upsert(target_df, source_df, ["key"], ["seq"], evolve=True)
    ) == [
        ("alone", 1, "old", 7, None, "kept"),
        ("equal", 1, None, 7, 8, "updated"),
        ("new", None, None, None, 8, "inserted"),
        ("newer", 2, None, 7, 8, "updated"),
        ("null source", 1, "old", 7, None, "skipped"),
        ("null target", None, "old", 7, None, "skipped"),
        ("older", 1, "old", 7, None, "skipped"),
    ]
    fixed_schema_df = upsert(target_df, source_df, ["key"], ["seq"])
    assert (
        "extra" not in fixed_schema_df.columns
        and get_executed_plan(fixed_schema_df).count("Exchange") == 2
    )


def test_upsert_broadcasts_small_source_to_avoid_shuffling_target(spark, make):
    target_df = spark.range(2_000_000).selectExpr("1 AS seq", "id AS key")
    source_df = make(
        "key bigint, seq int, extra string",
        (5, 2, "newer"),
        (6, 0, "older"),
        (-1, 0, "new"),
    )
    merged_df = upsert(target_df, source_df, ["key"], ["seq"], evolve=True)
    assert to_sorted_rows(merged_df.filter("key IN (-1, 5, 6, 7)")) == [
        (0, -1, "new", "inserted"),
        (1, 6, None, "skipped"),
        (1, 7, None, "kept"),
        (2, 5, "newer", "updated"),
    ]
    assert (
        merged_df.count() == 2_000_001
        and get_executed_plan(merged_df).count("BroadcastHashJoin") == 2
    )


@pytest.mark.parametrize("keys", [["a", "a"], [None]])
def test_merges_reject_null_and_duplicate_source_keys(make, keys):
    source_df = make(STATE_SCHEMA, *((key, 1, "x") for key in keys))
    with pytest.raises(PySparkException, match="null or repeated merge key"):
        upsert(make(STATE_SCHEMA), source_df, ["key"], ["seq"]).collect()
    with pytest.raises(PySparkException, match="null or repeated merge key"):
        apply_scd2(make(HISTORY_SCHEMA), source_df, ["key"], ["value"], MONDAY)


def test_merges_reject_column_type_changes(make):
    source_df = make("key string, seq int, value int")
    with pytest.raises(SchemaMismatchError):
        upsert(make(STATE_SCHEMA), source_df, ["key"], ["seq"])
    with pytest.raises(SchemaMismatchError):
        apply_scd2(make(HISTORY_SCHEMA), source_df, ["key"], ["value"], MONDAY)


def test_upsert_rewrites_only_affected_partitions(spark, make, tmp_path):
    table = SnapshotTable(spark, str(tmp_path), partition_by="length(key)")
    upsert_into(
        table,
        make(STATE_SCHEMA, ("a", 1, "x"), ("b", 1, "x"), ("cc", 1, "x")),
        ["key"],
        ["seq"],
    )
    unaffected_files = table.read(partitions=["2"]).inputFiles()
    version = upsert_into(
        table, make(STATE_SCHEMA, ("a", 2, "y"), ("d", 1, "y")), ["key"], ["seq"]
    )
    assert version.metrics == {
        "inserted_rows": 1,
        "updated_rows": 1,
        "skipped_rows": 0,
        "kept_rows": 1,
    }
    assert to_sorted_rows(table.read()) == [
        ("a", 2, "y"),
        ("b", 1, "x"),
        ("cc", 1, "x"),
        ("d", 1, "y"),
    ]
    assert table.read(partitions=["2"]).inputFiles() == unaffected_files


def test_scd2_creates_versions_only_when_tracked_columns_change(make):
    stored = {
        "same": "x",
        "to null": "x",
        "from null": None,
        "null": None,
        "absent": "x",
    }
    history_df = make(
        HISTORY_SCHEMA,
        *((key, 1, value, MONDAY, None, True) for key, value in stored.items()),
    )
    incoming = {
        "same": "x",
        "to null": None,
        "from null": "x",
        "null": None,
        "new": "x",
    }
    source_df = make(
        f"{STATE_SCHEMA}, extra int",
        *((key, 2, value, 8) for key, value in incoming.items()),
    )
    merged_df = apply_scd2(history_df, source_df, ["key"], ["value"], TUESDAY)
    assert to_sorted_rows(merged_df) == [
        ("absent", 1, "x", MONDAY, None, True, None),
        ("from null", 1, None, MONDAY, TUESDAY, False, None),
        ("from null", 2, "x", TUESDAY, None, True, 8),
        ("new", 2, "x", TUESDAY, None, True, 8),
        ("null", 1, None, MONDAY, None, True, None),
        ("same", 1, "x", MONDAY, None, True, None),
        ("to null", 1, "x", MONDAY, TUESDAY, False, None),
        ("to null", 2, None, TUESDAY, None, True, 8),
    ]
    assert_same_rows(
        apply_scd2(merged_df, source_df, ["key"], ["value"], WEDNESDAY), merged_df
    )


def test_scd2_ignores_stale_rows_only_with_sequence_column(make):
    history_df = make(HISTORY_SCHEMA, ("a", 2, "x", MONDAY, None, True))
    stale_df = make(STATE_SCHEMA, ("a", 1, "y"))
    assert apply_scd2(history_df, stale_df, ["key"], ["value"], TUESDAY).count() == 2
    assert_same_rows(
        apply_scd2(history_df, stale_df, ["key"], ["value"], TUESDAY, sequence="seq"),
        history_df,
    )


def test_repeated_scd2_merges_keep_history_valid_without_rewriting_closed_versions(
    spark, make, tmp_path
):
    rng = random.Random(4)
    table = history_table(spark, str(tmp_path))
    state = {}
    expected_states = {}
    closed_files = set()
    for day in range(1, 6):
        timestamp = at(f"2026-03-0{day}")
        batch = {
            key: rng.choice([1.0, 2.0, None, math.nan])
            for key in rng.sample(range(12), 8)
        }
        merge_scd2(
            table,
            make("key int, value double", *batch.items()),
            ["key"],
            ["value"],
            Change("MERGE", timestamp),
        )
        expected_states[timestamp] = state = state | batch
        assert closed_files <= (
            closed_files := set(table.read(partitions=["false"]).inputFiles())
        )
    assert closed_files and audit_history(table.read(), ["key"], ["value"]).isEmpty()
    for timestamp, state in expected_states.items():
        snapshot_df = get_state_as_of(table.read(), ["key"], timestamp).select(
            "key", "value"
        )
        assert_same_rows(snapshot_df, make("key int, value double", *state.items()))


@pytest.mark.parametrize("partition_by", [None, "is_current", "length(key)"])
def test_scd2_merge_supports_any_partitioning_and_requires_increasing_change_times(
    spark, make, tmp_path, partition_by
):
    table = SnapshotTable(spark, str(tmp_path), partition_by)

    def merge(value, timestamp):
        merge_scd2(
            table,
            make(STATE_SCHEMA, ("a", 1, value)),
            ["key"],
            ["value"],
            Change("MERGE", timestamp),
        )

    for value, timestamp in (("x", MONDAY), ("y", TUESDAY), ("y", TUESDAY)):
        merge(value, timestamp)
    with pytest.raises(ValueError, match="not before"):
        merge("z", TUESDAY)
    assert to_sorted_rows(table.read()) == [
        ("a", 1, "x", MONDAY, TUESDAY, False),
        ("a", 1, "y", TUESDAY, None, True),
    ]


def test_upsert_rejects_partitioning_by_non_key_column(spark, make, tmp_path):
    with pytest.raises(PySparkException, match="seq"):
        upsert_into(
            SnapshotTable(spark, str(tmp_path), "seq"),
            make(STATE_SCHEMA, ("a", 1, "x")),
            ["key"],
            ["seq"],
        )


def test_repair_history_fixes_version_inconsistencies_and_is_idempotent(spark, odd_dir):
    repaired_df = repair_history(
        load(spark, odd_dir, "quake_history"), EVENT_KEY, TRACKED_COLUMNS
    ).drop("merged_rows")
    audit_df = audit_history(repaired_df, EVENT_KEY, TRACKED_COLUMNS)
    assert audit_df.filter(
        "current_rows > 1 OR overlap_count + gap_count + unchanged_count + flag_errors > 0"
    ).isEmpty()
    assert_same_rows(
        repair_history(repaired_df, EVENT_KEY, TRACKED_COLUMNS).drop("merged_rows"),
        repaired_df,
    )


def test_loads_are_merged_once_and_rollback_preserves_version_history(spark, tmp_path):
    loads = (
        {"event_id": "a", "event_time": day.day, "_ingested_at": day}
        for day in (MONDAY, TUESDAY, WEDNESDAY)
    )
    bronze_df = make_input_df(spark, "quake_bronze", *loads)
    table = SnapshotTable(spark, str(tmp_path))
    for ingested_df in (bronze_df.filter("event_time < 4"), bronze_df, bronze_df):
        merge_loads(ingested_df, table)
    roll_back(table, to_before=WEDNESDAY)
    assert [version.operation for version in table.versions()] == [
        "CREATE",
        "MERGE",
        "MERGE",
        "MERGE",
        "RESTORE",
    ]
    assert [
        to_sorted_rows(table.read(version).select("event_time")) for version in (3, 4)
    ] == [[(4,)], [(3,)]]


def test_second_load_on_same_day_is_merged(spark, tmp_path):
    morning_row = {"event_id": "a", "event_time": 1, "_ingested_at": MONDAY}
    evening_row = {
        "event_id": "b",
        "event_time": 2,
        "_ingested_at": at("2026-03-02T18:00"),
    }
    table = SnapshotTable(spark, str(tmp_path))
    for ingested_rows in (
        [morning_row],
        [morning_row, evening_row],
        [morning_row, evening_row],
    ):
        merge_loads(make_input_df(spark, "quake_bronze", *ingested_rows), table)
    assert (
        to_sorted_rows(table.read().select("event_id")) == [("a",), ("b",)]
        and table.version().number == 2
    )


def test_migration_applies_only_pending_changes(spark, make, tmp_path):
    migration = Migration({"old": "new"}, ["leftover"])
    table = SnapshotTable(spark, str(tmp_path))
    table.overwrite(make("old int, leftover int", (1, 2)))
    assert [migrate(table, migration), migrate(table, migration)] == [True, False]
    assert table.version().number == 1 and SnapshotTable(
        spark, str(tmp_path)
    ).read().columns == ["new"]
    assert migration.apply(make("old int, new int")).columns == ["old", "new"]
    assert [
        migration.follow(make("old int"), target).columns
        for target in (["old"], ["new"])
    ] == [["old"], ["new"]]
