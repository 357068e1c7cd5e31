"""Test that skew-handling operators match brute-force results and actually split hot keys."""

from __future__ import annotations

import random
from datetime import timedelta
from itertools import groupby

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from siltline.functions.times import EPOCH
from siltline.operators.dedup import latest_per_key, sample_per_key, top_per_key
from siltline.operators.joins import (
    _SaltPlan,
    as_of_join,
    interval_join,
    join_many_to_many,
    join_skewed,
)
from siltline.operators.ordered import (
    collapse_runs,
    number_rows,
    with_lookback_columns,
    with_running_max,
    with_running_sum,
)
from siltline.plans.ticks.reports import find_frequent_symbols
from siltline.sources.records import from_records
from tests.support import assert_same_rows, at, to_sorted_rows, get_executed_plan

KEYS = ["hot"] * 6 + [None] * 3 + ["a", "b", "c"]


def make_ordered_window():
    return Window.partitionBy("key").orderBy("position")


def make_series_df(spark, num_rows=400):
    rng = random.Random(1)
    values = [None, 1, 1, 1, 1, 1, 1, 1, 2]
    rows = [
        (rng.choice([*KEYS, f"rare {i}"]), i - 100, rng.choice(values))
        for i in range(num_rows)
    ]
    return from_records(
        spark, rng.sample(rows, num_rows), "key string, position bigint, value bigint"
    )


@pytest.mark.parametrize("reach", [1, 12])
def test_lookback_spans_slice_boundaries(either_spark, reach):
    def collect_preceding(window):
        return {
            "recent": F.collect_list("position").over(window.rowsBetween(-reach, -1))
        }

    df = make_series_df(either_spark)
    assert_same_rows(
        with_lookback_columns(df, ["key"], ["position"], reach, collect_preceding),
        df.withColumns(collect_preceding(make_ordered_window())),
    )


def test_hot_key_is_split_across_window_partitions(strained_spark):
    def count_window_rows(window):
        return {"seen": F.count("*").over(window)}

    df = make_series_df(strained_spark)
    max_window_rows = (
        with_lookback_columns(df, ["key"], ["position"], 1, count_window_rows)
        .agg(F.max("seen"))
        .first()[0]
    )
    assert max_window_rows < df.filter("key = 'hot'").count() / 4


def test_running_aggregates_span_slice_boundaries(either_spark):
    df = make_series_df(either_spark)
    running_sum_df = with_running_sum(df, ["key"], ["position"], total="position")
    assert_same_rows(
        running_sum_df,
        df.withColumn("total", F.sum("position").over(make_ordered_window())),
    )
    marker = F.when(F.col("value") == 2, F.struct("position"))
    running_max_df = with_running_max(df, ["key"], ["position"], latest=marker)
    assert_same_rows(
        running_max_df,
        df.withColumn("latest", F.max(marker).over(make_ordered_window())),
    )


def test_collapse_runs_merges_across_slice_boundaries(either_spark):
    df = make_series_df(either_spark).withColumn(
        "until", F.when(F.col("position") % 2 == 0, F.col("position") + 1000)
    )
    expected = []
    for _, key_rows in groupby(to_sorted_rows(df), key=lambda row: row[0]):
        runs = [list(run) for _, run in groupby(key_rows, key=lambda row: row[2])]
        ends = [run[0][1] for run in runs[1:]] + [runs[-1][-1][3]]
        expected += [(*run[0][:3], end, len(run)) for run, end in zip(runs, ends)]
    assert (
        to_sorted_rows(
            collapse_runs(df, ["key"], ["value"], "position", "until", "length")
        )
        == expected
    )


def test_row_numbers_are_consecutive_across_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    numbered_df, row_count = number_rows(
        make_series_df(session), [F.desc("position")], "no", first=1
    )
    assert numbered_df.rdd.getNumPartitions() > 1 and row_count == 400
    assert [(row.no, row.position) for row in numbered_df.collect()] == [
        (i, 300 - i) for i in range(1, 401)
    ]


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(strained_spark, how):
    left_df = make_series_df(strained_spark)
    right_df = from_records(
        strained_spark,
        [("hot", 1), ("hot", 2), ("a", 3), (None, 4), ("z", 5)],
        "key string, tag int",
    )
    joined_df = join_skewed(left_df, right_df, ["key"], how)
    assert "_salt" in get_executed_plan(joined_df)
    assert_same_rows(joined_df, left_df.join(right_df, "key", how))


def test_duplicate_rows_are_salted_on_either_join_side(strained_spark):
    duplicates_df = strained_spark.range(0, 240, numPartitions=24).selectExpr(
        "if(id < 0, 'cold', 'hot') AS key"
    )
    small_df = from_records(
        strained_spark, [("hot", 1), ("hot", 2), ("cold", 3)], "key string, tag int"
    )
    assert (
        _SaltPlan(duplicates_df, ["key"])
        .dealt(duplicates_df)
        .groupBy("_salt")
        .count()
        .agg(F.max("count"))
        .first()[0]
        <= 60
    )
    for left_df, right_df in (
        (duplicates_df, small_df),
        (small_df, duplicates_df),
        (make_series_df(strained_spark, 100), duplicates_df),
    ):
        assert_same_rows(
            join_many_to_many(left_df, right_df, ["key"]), left_df.join(right_df, "key")
        )


def test_as_of_join_matches_latest_fact_at_or_before_probe_time(either_spark):
    rng = random.Random(2)
    facts, probes = (
        [(rng.choice("hhhab"), rng.randrange(40), i) for i in range(120)]
        for _ in range(2)
    )
    probes += [("unknown", 5, 120), ("h", -1, 121)]
    facts_df = from_records(
        either_spark, facts, "key string, time int, no int"
    ).withColumn("fact", F.struct("time", "no"))
    probes_df = from_records(either_spark, probes, "key string, time int, probe_no int")
    expected = [
        (
            probe_no,
            max(
                ((t, fact_no) for k, t, fact_no in facts if k == key and t <= time),
                default=(None, None),
            )[1],
        )
        for key, time, probe_no in probes
    ]
    assert (
        to_sorted_rows(
            as_of_join(probes_df, facts_df, ["key"], "time", "fact").select(
                "probe_no", "fact.no"
            )
        )
        == expected
    )


def test_interval_join_handles_nested_open_and_empty_intervals(either_spark):
    rng = random.Random(3)

    def sample_timestamp():
        return EPOCH + timedelta(microseconds=rng.randrange(-40, 40))

    intervals = []
    for value in rng.sample(range(1000), 80):
        start, length = sample_timestamp(), rng.choice(
            [-2, 0, 1, 1, 2, 3, 5, 9, 30, None]
        )
        end = None if length is None else start + timedelta(microseconds=length)
        intervals.append((rng.choice("hhhabcde"), start, end, value))
    probes = [
        (probe_no, rng.choice("hhhabcdez"), sample_timestamp())
        for probe_no in range(300)
    ]

    def get_max_matching_value(key, time):
        matches = (
            v
            for k, start, end, v in intervals
            if k == key and start <= time < (end or at("9999-01-01"))
        )
        return max(matches, default=None)

    probes_df = from_records(either_spark, probes, "no int, key string, time timestamp")
    intervals_df = from_records(
        either_spark,
        intervals,
        "key string, since timestamp, until timestamp, value int",
    )
    joined_df = interval_join(
        probes_df, intervals_df, ["key"], "time", "since", "until", "value"
    )
    assert to_sorted_rows(joined_df.select("no", "value")) == [
        (probe_no, get_max_matching_value(key, time)) for probe_no, key, time in probes
    ]


def test_latest_and_top_per_key_reduce_before_single_shuffle(spark):
    df = make_series_df(spark)
    latest_df = latest_per_key(df, ["key"], ["position"])
    top_df = top_per_key(df, ["key"], ["position"], 3, "rank")
    for plan, reduction in (
        (get_executed_plan(latest_df), "partial_max_by"),
        (get_executed_plan(top_df), "WindowGroupLimit"),
    ):
        _, map_side_plan = plan.split("Exchange")
        assert reduction in map_side_plan


def test_sample_per_key_ignores_input_order_and_partitioning(spark):
    def sample(df, seed):
        return to_sorted_rows(sample_per_key(df, ["key"], "position", 3, seed))

    df = make_series_df(spark)
    assert (
        sample(df, 1) == sample(df.orderBy("value").repartition(5), 1) != sample(df, 2)
    )


def test_finds_frequent_symbols_when_cardinality_exceeds_sketch_capacity(spark):
    symbol_expr = "CASE WHEN id % 100 = 0 THEN 'heavy' WHEN id % 250 = 1 THEN 'light' ELSE concat('rare ', id) END"
    messages_df = spark.range(200_000).selectExpr(
        f"binary(to_json(named_struct('symbol', {symbol_expr}))) AS msg_value"
    )
    assert to_sorted_rows(find_frequent_symbols(messages_df)) == [
        ("heavy", pytest.approx(2000, abs=500), 200_000)
    ]
