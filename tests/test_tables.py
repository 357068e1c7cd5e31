from __future__ import annotations

import os
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from siltline.sources.batch_table import BatchTable
from siltline.sources.catalog import Namespace
from siltline.sources.landing import LandingFolder, land_documents, overwrite_json_lines
from siltline.sources.schema_log import SchemaMismatchError
from siltline.sources.snapshot_table import Change, SnapshotTable
from siltline.sources.topics import FolderTopic, from_kafka_records
from siltline.sources.workspace import (
    CHECKPOINT_DIR_CONF,
    materialize,
    get_shared_folder,
)
from tests.support import at, to_sorted_rows, make_input_df


def failing(df):
    return df.repartition(2).filter(
        F.assert_true(F.col(df.columns[0]).isNull()).isNull()
    )


def test_table_supports_restore_and_time_travel_by_version_and_timestamp(
    spark, make, tmp_path
):
    table = SnapshotTable(spark, str(tmp_path))
    for day in (1, 2, 3):
        table.overwrite(make("day int", (day,)), Change("WRITE", at(f"2026-03-0{day}")))
    table.restore(table.version_at(at("2026-03-02T23:00")).number)

    reopened = SnapshotTable(spark, str(tmp_path))
    assert [to_sorted_rows(reopened.read(version)) for version in range(4)] == [
        [(1,)],
        [(2,)],
        [(3,)],
        [(2,)],
    ]
    assert (reopened.version().operation, reopened.version().parameters) == (
        "RESTORE",
        {"version": 1},
    )
    with pytest.raises(LookupError):
        reopened.version_at(at("2026-02-28"))


def test_failed_write_leaves_table_unchanged(spark, make, tmp_path):
    table = SnapshotTable(spark, str(tmp_path))
    table.overwrite(make("a int", (1,)))
    with pytest.raises(PySparkException):
        table.overwrite(failing(make("a int", (2,))))
    assert table.version().number == 0 and to_sorted_rows(table.read()) == [(1,)]


def test_table_is_created_once_and_enforces_schema_on_append(spark, make, tmp_path):
    table = SnapshotTable(spark, str(tmp_path))
    table.create_if_absent(make("a int, b string").schema)
    table.create_if_absent(make("c int").schema)
    table.append(make("a int", (1,)))
    for mismatched_df in (make("a int, c int", (2, 3)), make("a string", ("4",))):
        with pytest.raises(SchemaMismatchError):
            table.append(mismatched_df)
    assert to_sorted_rows(table.read()) == [(1, None)]


def test_replace_partitions_preserves_files_in_other_partitions(spark, make, tmp_path):
    SnapshotTable(spark, str(tmp_path), "a % 2").overwrite(
        make("a int", (1,), (2,), (3,))
    )
    table = SnapshotTable(spark, str(tmp_path))
    unaffected_files = table.read(partitions=["0"]).inputFiles()
    replacement_df = make("a int, b string", (5, "new"))
    table.replace_partitions(table.partitions_of(replacement_df), replacement_df)
    assert to_sorted_rows(table.read()) == [(2, None), (5, "new")]
    assert table.read(partitions=["0"]).inputFiles() == unaffected_files
    with pytest.raises(ValueError, match="partitioned by"):
        SnapshotTable(spark, str(tmp_path), "a % 3")


def test_batch_append_is_idempotent_and_uncommitted_batches_are_ignored(
    spark, make, tmp_path
):
    table = BatchTable(spark, str(tmp_path))
    table.append(make("a int", (1,)), 0)
    table.append(make("a int", (1,)), 0)
    writer = make("a int", (99,)).write.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", "false"
    )
    writer.parquet(str(tmp_path / "_batch_id=1"))
    assert to_sorted_rows(table.read()) == [(1, 0)]
    table.append(make("a int, b string", (2, "new")), 1)
    assert to_sorted_rows(table.read()) == [(1, None, 0), (2, "new", 1)]
    assert to_sorted_rows(table.read(after=0)) == [(2, "new", 1)]


def test_catalog_batch_table_reflects_storage_and_can_be_reregistered_after_drop(
    spark, make
):
    namespace = Namespace.scratch(spark, "test")
    table = namespace.batch_table("events")
    table.append(make("a int", (1,)), 0)
    table.append(make("a int, `Rate (%)` string", (2, "x")), 1)
    assert to_sorted_rows(namespace.read("events")) == [(1, None, 0), (2, "x", 1)]
    spark.sql(f"DROP TABLE {table.name}")
    namespace.batch_table("events").register()
    assert (
        namespace.read("events").columns == ["a", "Rate (%)", "_batch_id"]
        and namespace.read("events").count() == 2
    )


def test_catalog_table_overwrite_preserves_or_replaces_schema(spark, make, tmp_path):
    namespace = Namespace(spark, "overwrites", str(tmp_path / "it's here"))
    namespace.overwrite("summary", make("a int, b string", (1, "x")))
    assert to_sorted_rows(namespace.overwrite("summary", make("b string", ("y",)))) == [
        (None, "y")
    ]
    with pytest.raises(SchemaMismatchError):
        namespace.overwrite("summary", make("c int", (2,)))
    with pytest.raises(PySparkException):
        namespace.overwrite(
            "summary", failing(make("c int", (2,))), replace_schema=True
        )
    assert to_sorted_rows(namespace.read("summary")) == [(None, "y")]
    replaced_df = namespace.overwrite(
        "summary", make("c int", (3,)), replace_schema=True
    )
    assert replaced_df.columns == ["c"] and to_sorted_rows(replaced_df) == [(3,)]


def test_overwrite_does_not_drop_managed_table_with_same_name(spark, make):
    namespace = Namespace.scratch(spark, "test")
    namespace.create_if_absent()
    make("a int", (1,)).write.saveAsTable(namespace.table_name("theirs"))
    with pytest.raises(ValueError, match="not an external table"):
        namespace.overwrite("theirs", make("b int", (2,)), replace_schema=True)
    assert to_sorted_rows(namespace.read("theirs")) == [(1,)]


def test_catalog_tables_support_relative_paths(spark, make, tmp_path):
    namespace = Namespace(spark, "relative", os.path.relpath(tmp_path))
    namespace.batch_table("appended").append(make("a int", (1,)), 0)
    assert to_sorted_rows(namespace.read("appended")) == [(1, 0)]
    assert to_sorted_rows(namespace.overwrite("replaced", make("a int", (2,)))) == [
        (2,)
    ]


def test_land_documents_writes_to_unique_paths(spark, make, tmp_path):
    documents_df = make("text string", ("{}",), ("{}",), ("{}",))
    assert land_documents(documents_df, str(tmp_path), 1) != land_documents(
        documents_df, str(tmp_path), 1
    )
    assert LandingFolder(spark, str(tmp_path)).file_count() == 6


def test_overwritten_json_lines_are_hidden_but_not_deleted(spark, make, tmp_path):
    overwrite_json_lines(make("a int", (1,)), str(tmp_path / "batch_1"))
    assert to_sorted_rows(
        overwrite_json_lines(make("a int", (2,)), str(tmp_path / "batch_1"))
    ) == [(2,)]
    assert to_sorted_rows(
        LandingFolder(spark, str(tmp_path), per_line=True).read().select("file_text")
    ) == [('{"a":2}',)]
    assert [path.read_text() for path in tmp_path.glob(".replaced-*/*.json")] == [
        '{"a":1}\n'
    ]


def test_special_characters_in_file_names_are_preserved(spark, tmp_path):
    (tmp_path / "été 100% + more.csv").write_text("a\n1\n")
    files_df = (
        LandingFolder(spark, str(tmp_path)).read().select("file_name", "file_text")
    )
    assert to_sorted_rows(files_df) == [("été 100% + more.csv", "a\n1\n")]


def test_read_csv_infers_types_and_fails_on_schema_drift(spark, tmp_path):
    (tmp_path / "one.csv").write_text('name,score\n" A ""B""",1.5\n')
    folder = LandingFolder(spark, str(tmp_path))
    assert to_sorted_rows(folder.read_csv()) == [(' A "B"', 1.5)]
    (tmp_path / "two.csv").write_text("score,name\n2,C\n")
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        folder.read_csv("name string, score string").collect()


def test_republishing_does_not_duplicate_offsets(spark, make, tmp_path):
    topic = FolderTopic(spark, "ticks", str(tmp_path))
    for offsets in ([1, 2], [2, 3]):
        topic.publish(
            make(
                "sequence_no int, msg_key binary, msg_value binary",
                *((i, b"k", b"v") for i in offsets),
            )
        )
    assert to_sorted_rows(topic.read().select("msg_offset", "msg_value")) == [
        (1, b"v"),
        (2, b"v"),
        (3, b"v"),
    ]


def test_kafka_records_are_converted_to_message_schema(spark, make):
    kafka_df = make(
        "key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp"
    )
    assert (
        from_kafka_records(kafka_df).dtypes
        == make_input_df(spark, "tick_messages").dtypes
    )


def test_materialize_writes_to_shared_checkpoint_dir(spark, make):
    files = materialize(make("a int", (1,))).inputFiles()
    assert files and all(
        file.startswith(Path(spark.conf.get(CHECKPOINT_DIR_CONF)).as_uri())
        for file in files
    )


def test_cluster_requires_shared_checkpoint_dir():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(ValueError, match=CHECKPOINT_DIR_CONF):
        get_shared_folder(cluster_session)
