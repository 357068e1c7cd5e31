from __future__ import annotations

import re

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from siltline.llm.sharding import assign_shards, write_shards
from tests.llm.corpus import with_conflicting_columns
from tests.support import assert_same_rows, to_sorted_rows, get_executed_plan


def test_shards_are_balanced_ranges_and_only_oversized_keys_are_split(spark):
    def build_sharded_df(num_partitions):
        df = spark.range(0, 30_000, 1, num_partitions).selectExpr(
            "id",
            "if(id % 3 = 0, 5000, id div 3) AS key",
            "if(id < 10000, 1, 1 + pmod(hash(id), 200)) AS size",
        )
        return assign_shards(df, 7, "key", "id", "size")

    sharded_df = build_sharded_df(4)
    assert not re.search("Python|Arrow|SinglePartition", get_executed_plan(sharded_df))
    assert_same_rows(sharded_df, build_sharded_df(1))
    pdf = sharded_df.toPandas().sort_values(["shard", "slot"])
    assert pdf.groupby("shard")["size"].sum().tolist() == pytest.approx(
        [pdf["size"].sum() / 7] * 7, rel=1 / 32
    )
    assert (pdf.groupby("shard").cumcount() == pdf["slot"]).all() and pdf[
        "key"
    ].is_monotonic_increasing
    shards_per_key = pdf.groupby("key")["shard"].nunique()
    assert shards_per_key[shards_per_key > 1].index.tolist() == [5000]


def test_heavily_duplicated_row_gets_dedicated_shard(spark):
    df = spark.range(300_000).selectExpr(
        "if(id BETWEEN 100000 AND 199999, 100000, id) AS id"
    )
    sharded_df = assign_shards(df, 3, "id", "id", F.lit(1))
    assert to_sorted_rows(
        sharded_df.groupBy("shard").agg(F.min("id"), F.count("*"))
    ) == [(shard, shard * 100_000, 100_000) for shard in range(3)]


def test_edge_case_rows_are_assigned_slots_and_written_in_order(make, tmp_path):
    rows = [
        (None, None, None),
        (1, 1, 40),
        (1, 1, 40),
        (2, 2, 0),
        (3, 3, 500),
        (4, 4, -2),
        (5, 5, 90),
    ]
    docs_df = with_conflicting_columns(make("doc_id int, k int, n int", *rows))
    sharded_df = assign_shards(docs_df, 4, "k", "doc_id", "n")
    assert sharded_df.columns == [*docs_df.columns, "shard", "slot"]
    assert_same_rows(sharded_df.drop("shard", "slot"), docs_df)

    assignments = to_sorted_rows(sharded_df.select("shard", "slot", "doc_id"))
    assert [doc_id for *_, doc_id in assignments] == [
        doc_id for doc_id, *_ in rows
    ] and assignments[1][0] == assignments[2][0]
    write_shards(sharded_df, f"{tmp_path}/shards")
    for shard_dir in tmp_path.glob("shards/shard=*"):
        slots = [
            slot
            for file in sorted(shard_dir.glob("part-*"))
            for slot in pq.read_table(file)["slot"].to_pylist()
        ]
        assert slots == list(range(len(slots)))
