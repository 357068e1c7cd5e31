from __future__ import annotations

import random
import tracemalloc
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import GroupedData

from siltline.llm.threshold_search import SortedLists, quantize, top_k_search
from tests.llm import brute_force
from tests.llm.corpus import with_conflicting_columns
from tests.support import to_sorted_rows

VECTOR_SCHEMA = "vec_id bigint, vector array<bigint>"


@pytest.fixture
def shipped(monkeypatch):
    """Capture the latest search's ``queries`` and ``candidates`` cogroup inputs, including replicated rows."""
    cogroup_inputs = {}

    def capture_cogroup(left, right, original=GroupedData.cogroup):
        cogroup_inputs.update(queries=left._df, candidates=right._df)
        return original(left, right)

    monkeypatch.setattr(GroupedData, "cogroup", capture_cogroup)
    return cogroup_inputs


def test_search_terminates_early():
    rng = np.random.default_rng(0)
    vectors = rng.normal(0, 100, (20_000, 3)).round()
    query = np.array([3.0, 0.0, -2.0])
    index = SortedLists(vectors)
    top_indices, _ = index.top_k(query, 10, np.zeros(len(vectors), bool))
    assert (
        top_indices.tolist()
        == np.argsort(-vectors @ query, kind="stable")[:10].tolist()
        and index.rows_scored < 2_000
    )


def test_ties_break_by_row_order_regardless_of_early_termination():
    rng = np.random.default_rng(1)
    for _ in range(300):
        vectors, query = rng.integers(-2, 3, (200, 2)).astype(float), rng.integers(
            -2, 3, 2
        )
        excluded = rng.random(200) < 0.1
        expected = [
            row
            for row in np.argsort(-vectors @ query, kind="stable")
            if not excluded[row]
        ][:5]
        assert SortedLists(vectors).top_k(query, 5, excluded)[0].tolist() == expected


def test_batched_queries_are_ranked_independently():
    rng = np.random.default_rng(3)
    for _ in range(100):
        vectors = rng.integers(-2, 3, (200, 2)).astype(float)
        queries = rng.integers(-1, 2, (4, 2))
        excluded = rng.random((4, 200)) < 0.1
        scores = np.where(excluded, -np.inf, queries @ vectors.T)
        expected = np.argsort(-scores, kind="stable")[:, :5]
        top_indices, top_scores = SortedLists(vectors).top_k(queries, 5, excluded)
        assert (top_indices == expected).all() and (
            top_scores == np.take_along_axis(scores, expected, 1)
        ).all()


def test_batched_queries_terminate_early_independently():
    rng = np.random.default_rng(4)
    vectors = rng.normal(0, 100, (20_000, 2)).round()
    queries = np.vstack([vectors[:99], np.zeros(2)])
    index = SortedLists(vectors)
    top_indices, _ = index.top_k(queries, 10, np.zeros((100, len(vectors)), bool))
    assert (
        top_indices == np.argsort(-queries @ vectors.T, kind="stable")[:, :10]
    ).all()
    assert index.rows_scored < 99 * 2_000 + len(vectors)


@pytest.mark.parametrize("dimensions", [3, 8, 64])
def test_batch_peak_memory_is_proportional_to_input_size(dimensions):
    vectors = np.random.default_rng(6).normal(0, 100, (16_384, dimensions)).round()
    index = SortedLists(vectors)
    tracemalloc.start()
    try:
        index.top_k(
            vectors[: index.group_size],
            20,
            np.eye(index.group_size, len(vectors), dtype=bool),
        )
        assert tracemalloc.get_traced_memory()[1] < 2.5 * vectors.nbytes
    finally:
        tracemalloc.stop()


def test_handles_many_queries_with_duplicate_ids_duplicate_vectors_and_nulls(make):
    rng = random.Random(5)
    valid_rows = [
        (i % 280, rng.choice([[], [2, -1], [rng.randint(-9, 9) for _ in range(3)]]))
        for i in range(300)
    ]
    vectors_df = make(
        VECTOR_SCHEMA, *valid_rows, (None, [9]), (1, None), (2, [None, 9])
    )
    matches_by_query = defaultdict(list)
    for query_id, _, vec_id, score in brute_force.top_k(valid_rows, valid_rows, 4):
        matches_by_query[query_id].append((-score, vec_id))
    assert to_sorted_rows(
        top_k_search(vectors_df, vectors_df, 4, skip_own_id=True)
    ) == [
        (query_id, rank, vec_id, -negated_score)
        for query_id, matches in matches_by_query.items()
        for rank, (negated_score, vec_id) in enumerate(sorted(matches)[:4], 1)
    ]


def test_skip_own_id_handles_most_or_all_candidates_excluded(make):
    vectors_df = make(VECTOR_SCHEMA, (1, [2]), (1, [3]), (-1, [-1]))
    assert to_sorted_rows(
        top_k_search(vectors_df, vectors_df.filter("vec_id = 1"), 5, skip_own_id=True)
    ) == [(-1, 1, 1, -2), (-1, 2, 1, -3)]
    assert to_sorted_rows(
        top_k_search(vectors_df.filter("vec_id = 1"), vectors_df, 5, skip_own_id=True)
    ) == [(1, 1, -1, -2), (1, 2, -1, -3)]


def test_blockwise_search_matches_brute_force_on_edge_case_vectors(make):
    rng = random.Random(2)
    valid_rows = [
        (vec_id, [rng.randint(-3, 3) for _ in range(rng.choice([0, 2, 4, 4, 4]))])
        for vec_id in range(120)
    ]
    valid_rows += [
        (200, [2**30 + 1, -(2**30), 1, 1]),
        (201, [2**30 + 1, 2**30 - 1, 0, 1]),
        valid_rows[1],
    ]
    vectors_df = with_conflicting_columns(
        make(VECTOR_SCHEMA, *valid_rows, (300, None), (310, [9, None]), (None, [9, 9]))
    )
    result_df = top_k_search(
        vectors_df.filter("vec_id % 10 = 0"),
        vectors_df,
        7,
        skip_own_id=True,
        candidates_per_block=25,
        queries_per_block=5,
    )
    assert to_sorted_rows(result_df) == brute_force.top_k(
        (row for row in valid_rows if row[0] % 10 == 0), valid_rows, 7
    )


def test_block_sizing_needs_only_the_two_materialization_jobs(spark, shipped):
    vectors_df = spark.range(100).selectExpr(
        "id AS vec_id", "if(id < 30, array(id), NULL) AS vector"
    )
    spark.sparkContext.addJobTag("blocks")
    try:
        result_df = top_k_search(
            vectors_df, vectors_df, 1, candidates_per_block=10, queries_per_block=15
        )
    finally:
        spark.sparkContext.removeJobTag("blocks")
    assert to_sorted_rows(
        result_df.filter("query_id > 0").select("vec_id").distinct()
    ) == [(29,)]
    assert len(spark._jsc.sc().statusTracker().getJobIdsForTag("blocks")) == 2
    assert (shipped["queries"].count(), shipped["candidates"].count()) == (
        3 * 30,
        2 * 30,
    )


@pytest.mark.parametrize(
    "low, high, sent_as",
    [
        (-128, 127, "tinyint"),
        (-129, 0, "smallint"),
        (0, 128, "smallint"),
        (-(2**31), 2**15, "int"),
        (-1, 2**31, "bigint"),
    ],
)
def test_vectors_are_shuffled_as_narrowest_integer_type(
    make, shipped, low, high, sent_as
):
    queries = [(0, [-128, 127])]
    candidates = [(1, [low, high]), (2, [high, low]), (3, [])]
    result_df = top_k_search(
        make(VECTOR_SCHEMA, *queries),
        make(VECTOR_SCHEMA, *candidates, (4, [None, 1]), (5, None)),
        5,
    )
    assert to_sorted_rows(result_df) == brute_force.top_k(queries, candidates, 5)
    assert [dict(df.dtypes)["v"] for df in shipped.values()] == [
        "array<tinyint>",
        f"array<{sent_as}>",
    ]


def test_returns_empty_when_either_input_has_no_valid_rows(make):
    valid_df = make(VECTOR_SCHEMA, (1, [1]))
    invalid_df = make(VECTOR_SCHEMA, (None, [1]), (2, None), (3, [None]))
    for input_df in (
        invalid_df,
        valid_df.filter("false"),
        valid_df.repartition(2).filter("rand() < 0"),
    ):
        assert (
            top_k_search(input_df, valid_df, 5).isEmpty()
            and top_k_search(valid_df, input_df, 5).isEmpty()
        )


def test_handles_fewer_than_k_candidates_and_clamps_scores_to_long_range(make):
    vectors_df = make(VECTOR_SCHEMA, (1, [2**62]), (2, [-(2**62)]))
    assert to_sorted_rows(
        top_k_search(vectors_df.filter("vec_id = 1"), vectors_df, 5)
    ) == [(1, 1, 1, 2**63 - 1), (1, 2, 2, -(2**63))]
    assert top_k_search(vectors_df, make(VECTOR_SCHEMA), 5).isEmpty()


def test_quantize_rounds_down_and_returns_null_for_invalid_vectors(make):
    vectors = [
        [-0.001, 0.999],
        [],
        None,
        [None],
        [float("nan")],
        [float("-inf")],
        [1e30],
    ]
    result_rows = to_sorted_rows(
        make("no int, v array<double>", *enumerate(vectors)).select(
            "no", quantize("v", 64)
        )
    )
    assert [vector for _, vector in result_rows] == [[-1, 63], [], *[None] * 5]
