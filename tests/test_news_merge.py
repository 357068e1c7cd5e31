"""How a run's articles reach silver. All of them, including the corrupt ones, are made up for the tests."""

from __future__ import annotations

import json
from hashlib import sha256

import pytest

from siltline.plans.news.medallion import NewsMedallion
from siltline.sources.catalog import Namespace
from siltline.sources.landing import LandingFolder
from siltline.sources.snapshot_table import SnapshotTable
from tests.support import to_sorted_rows


@pytest.fixture
def tables(either_spark, tmp_path):
    feed = LandingFolder(either_spark, str(tmp_path), per_line=True)
    return NewsMedallion(Namespace.scratch(either_spark, "news"), feed)


def articles(ids):
    return "".join(
        json.dumps({"id": i, "headline": sha256(str(i).encode()).hexdigest()}) + "\n"
        for i in ids
    )


def count_written_rows(tables):
    return [
        tables.spark.read.parquet(folder.path).count()
        for folder in tables.silver.layers.written_folders
    ]


def test_small_run_appends_layer_and_large_run_rewrites_silver_once(tables, tmp_path):
    for run_no, ids in enumerate([range(2_000), range(10), range(5, 4_000)], 1):
        (tmp_path / f"{run_no}.json").write_text(articles(ids))
        tables.run(run_no)
    assert count_written_rows(tables) == [2_000, 10, 4_000]
    assert len(tables.silver.layers.version().folders) == 1
    assert to_sorted_rows(
        tables.silver.read().groupBy("run_no", "landings").count()
    ) == [(2, 2, 5), (3, 1, 2_000), (3, 2, 1_990), (3, 3, 5)]


def test_large_run_is_deduplicated_before_keys_can_be_broadcast(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "100k")
    tables = NewsMedallion(
        Namespace.scratch(session, "news"),
        LandingFolder(session, str(tmp_path), per_line=True),
    )
    # Many null columns in bronze make the planner underestimate the size of the few columns that silver reads.
    sparse_record = json.dumps({f"field_{i}": None for i in range(50)})
    for run_no, text in enumerate(
        [articles(range(2_000)), articles(range(1_500)) * 5 + sparse_record], 1
    ):
        (tmp_path / f"{run_no}.json").write_text(text)
        tables.run(run_no)
    assert count_written_rows(tables) == [2_000, 1_500, 2_000]
    assert to_sorted_rows(tables.silver.read().groupBy("landings").count()) == [
        (1, 500),
        (6, 1_500),
    ]


def test_retrying_large_merge_counts_duplicate_and_invalid_rows_once(
    tables, tmp_path, monkeypatch
):
    def fail_publish(*args):
        raise InterruptedError

    (tmp_path / "a.json").write_text(
        '{"id": "kept"}\n{"id": "again", "headline": "old", "related": "x"}\n' * 2
    )
    tables.run(1)
    (tmp_path / "b.json").write_text(
        articles(range(500))
        + '{"id": "again", "headline": "newer"}\n{"id": null}\n{cut'
    )
    (tmp_path / "c.json").write_text(
        '{"id": "again", "headline": null}\n\n{"id": "", "related": " ,"}\n' * 2
    )
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(SnapshotTable, "_publish", fail_publish)
        tables.run(2)
    assert tables.silver.read().count() == 2

    tables.run(2)
    version = tables.silver.layers.version()
    tables.run(3)
    assert (
        tables.silver.layers.version() == version
        and tables.silver.read().count() == 503
    )
    redelivered_df = tables.silver.read().filter("landings > 1")
    assert to_sorted_rows(
        redelivered_df.select("article_id", "run_no", "landings", "headline", "symbols")
    ) == [
        ("", 2, 2, None, None),
        ("again", 2, 5, None, None),
        ("kept", 1, 2, None, None),
    ]
    assert to_sorted_rows(tables.quarantine.read().select("_quarantine_reason")) == [
        ("missing_id",),
        ("unreadable",),
    ]
