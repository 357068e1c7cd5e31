from __future__ import annotations

import pytest

from siltline.operators import layout
from siltline.operators.layout import (
    compact,
    compact_batches,
    get_table_file_stats,
    get_partition_file_stats,
    optimize,
    read_between,
    write_clustered,
)
from siltline.operators.quality import Constraint, add_constraint
from siltline.plans.quakes.upkeep import create_optimized_copy
from siltline.sources.batch_table import BatchTable
from siltline.sources.snapshot_table import Change, SnapshotTable
from tests.support import assert_same_rows, at, make_input_df


@pytest.fixture
def events(spark):
    return spark.range(4000).selectExpr(
        "md5(string(id)) AS key", "pmod(hash(id), 1000) AS time"
    )


@pytest.fixture
def daily_versions(spark, make, tmp_path):
    table = SnapshotTable(spark, str(tmp_path))
    for day in (1, 2, 3):
        table.overwrite(make("day int", (day,)), Change("WRITE", at(f"2026-03-0{day}")))
    return table


@pytest.mark.parametrize("most_named_files", [1, 100])
def test_clustering_enables_data_skipping_on_either_column(
    spark, events, tmp_path, monkeypatch, most_named_files
):
    monkeypatch.setattr(layout, "MOST_NAMED_FILES", most_named_files)
    table = SnapshotTable(spark, str(tmp_path / "with space"))
    write_clustered(table, events, ["key", "time"], files=16)
    key = events.first().key
    for column, low, high in (("key", key, key), ("time", 600, 620)):
        scan = read_between(table, column, low, high)
        assert scan.files_total == 16 and scan.files_read <= 6
        assert_same_rows(scan.rows, events.where(events[column].between(low, high)))
    assert read_between(table, "time", 5000, 6000).files_read == 0


def test_clustering_distributes_duplicate_rows_across_files(spark, tmp_path):
    table = SnapshotTable(spark, str(tmp_path))
    duplicates_df = spark.range(0, 4000, numPartitions=16).selectExpr(
        "'hot' AS key", "1 AS time"
    )
    write_clustered(table, duplicates_df, ["key", "time"], files=4)
    assert get_table_file_stats(table).files == 4


def test_optimize_rewrites_only_after_data_changes(spark, events, tmp_path):
    table = SnapshotTable(spark, str(tmp_path))
    table.overwrite(events, rows_per_file=250)
    assert optimize(table, ["key", "time"]) and get_table_file_stats(table).files == 1
    add_constraint(table, Constraint("timely", "time >= 0"))
    assert not optimize(table, ["key", "time"]) and table.properties["clustering"] == [
        "key",
        "time",
    ]
    assert_same_rows(table.read(), events)
    table.append(events.limit(1))
    assert optimize(table, ["key", "time"])


def test_compaction_resumes_after_failure_and_skips_compacted_partitions(
    spark, events, tmp_path, monkeypatch
):
    table = SnapshotTable(spark, str(tmp_path), partition_by="time % 3")
    table.overwrite(events, rows_per_file=300)
    original_publish = table._publish

    def fail_after_first_partition(version):
        if version.parameters["partition"] != "0":
            raise InterruptedError
        return original_publish(version)

    monkeypatch.setattr(table, "_publish", fail_after_first_partition)
    with pytest.raises(InterruptedError):
        compact(table)
    reopened = SnapshotTable(spark, str(tmp_path))
    assert_same_rows(reopened.read(), events)
    assert [compact(reopened), compact(reopened)] == [["1", "2"], []]
    assert [stats.files for stats in get_partition_file_stats(reopened).values()] == [
        1,
        1,
        1,
    ]
    assert_same_rows(reopened.read(), events)


def test_small_target_file_size_produces_multiple_files_with_narrow_value_ranges(
    spark, events
):
    current_df = make_input_df(spark, "quake_current").unionByName(
        events.toDF("event_id", "event_time"), True
    )
    pandas_df = create_optimized_copy(current_df, target_file_bytes=50_000).toPandas()
    file_ranks = (
        pandas_df[["event_id", "event_time"]]
        .rank(pct=True)
        .groupby(pandas_df["file_no"])
    )
    assert (
        len(pandas_df) == 4000
        and sorted(file_ranks.groups) == list(range(len(file_ranks)))
        and 1 < len(file_ranks) < 16
    )
    assert (file_ranks.max() - file_ranks.min()).min(axis=1).max() < 0.6


def test_compaction_merges_small_batches_without_rewriting_large_batch(
    spark, events, tmp_path
):
    table = BatchTable(spark, str(tmp_path))
    for batch_id, row_count in enumerate([4000, 1, 1]):
        table.append(events.limit(row_count).coalesce(1), batch_id)
    compact_batches(table, target_file_bytes=100_000)
    assert [folder.name for folder in table.folders()] == ["_batch_id=0", "batches-1-2"]
