from __future__ import annotations

from collections import Counter
from fractions import Fraction

import numpy as np
import pytest

from siltline.llm.mixing import Mixture, allocate_capped_targets
from siltline.llm.queries import mixed_word_counts
from siltline.llm.splitting_tree import Node, assign_draws_to_shards
from tests.llm.corpus import with_conflicting_columns
from tests.support import to_sorted_rows, records


def test_redistributes_excess_until_no_source_exceeds_its_cap():
    sizes = {"a": 10, "b": 40, "c": 1000, None: 0, "unweighed": 5}
    weights = {"a": 5, "b": 1, "c": 1, None: 9}
    assert allocate_capped_targets(sizes, weights, Fraction(300), 2) == {
        "a": 20,
        "b": 80,
        "c": 200,
        None: 0,
        "unweighed": 0,
    }
    assert allocate_capped_targets({"a": 10}, {"a": 1}, Fraction(300), 2) == {"a": 20}


def test_splitting_tree_allocates_exact_quotas_with_hypergeometric_distribution():
    quotas, num_shards = [300, 0, 95, 5], 5
    trees = [
        Node(0, num_shards, quotas, [0] * 4).descendants(9, seed)
        for seed in range(1500)
    ]
    allocations = np.array([[leaf.quotas for leaf in leaves] for leaves in trees])
    assert (allocations.sum(axis=1) == quotas).all() and (
        allocations.sum(axis=2) == 80
    ).all()
    probs = np.array(quotas) / 400
    for shard in range(num_shards):
        assert allocations[:, shard].mean(axis=0) == pytest.approx(80 * probs, abs=0.4)
        assert allocations[:, shard].var(axis=0) == pytest.approx(
            80 * probs * (1 - probs) * 320 / 399, rel=0.15
        )


def test_splitting_tree_assigns_each_draw_once_across_tasks(spark):
    draws, shards = zip(
        *to_sorted_rows(
            assign_draws_to_shards(spark, [700, 0, 1301], shards=600, seed=1)
        )
    )
    assert (
        draws == tuple(range(2001))
        and set(shards) == set(range(600))
        and set(Counter(shards).values()) == {3, 4}
    )


def test_shards_are_shuffled_and_match_weights_regardless_of_input_partitioning(
    spark, strained_spark
):
    def sample_mixture(session, num_partitions):
        docs = session.range(0, 6000, 1, num_partitions).selectExpr(
            "id AS doc_id",
            "decode(id % 6, 0, 'rare', 1, NULL, 'hot') AS source",
            "id % 7 + 7 AS n",
        )
        mixture = Mixture(docs, {"hot": 2, "rare": 3, None: 1}, "n", most_passes=3)
        return mixture.rows(shards=4).toPandas()

    pdf = sample_mixture(spark, 2)
    assert pdf.equals(sample_mixture(strained_spark, 5))
    assert (
        pdf["shard"].is_monotonic_increasing
        and not pdf.duplicated(["doc_id", "epoch"]).any()
    )
    word_counts = pdf.fillna("none").pivot_table("n", "shard", "source", "sum")[
        ["hot", "rare", "none"]
    ]
    assert word_counts.sum().tolist() == pytest.approx(
        [19_999, 29_998.5, 9_999.5], abs=6.5
    )
    assert word_counts.to_numpy() == pytest.approx(
        np.tile([5_000, 7_500, 2_500], (4, 1)), abs=1_800
    )
    assert (pdf["source"] != pdf["source"].shift()).mean() > 0.5 and abs(
        pdf["doc_id"].autocorr()
    ) < 0.1


def test_mixture_samples_edge_case_rows_and_preserves_columns(make):
    rows = [(None, "a", 5), (1, "a", None), (2, "a", -4), (3, "a", 5), (3, "a", 5)]
    rows += [(4, "empty", 0), (5, "unweighed", 9)]
    docs = with_conflicting_columns(make("doc_id int, source string, n int", *rows))
    mixture = Mixture(docs, {"a": 1, "empty": 1}, "n", share=9, most_passes=2)
    assert mixture.targets == {"a": 30, "empty": 0, "unweighed": 0}
    sampled_rows = records(mixture.rows(labels=()))
    assert sorted(map(repr, sampled_rows)) == sorted(
        map(repr, records(docs.where("source = 'a'")) * 2)
    )


def test_reports_sampled_word_counts_for_null_and_duplicate_ids(spark, make, tmp_path):
    rows = [(None, "a", "w " * 4), (1, "a", "w"), (1, "a", "w"), (1, None, "w " * 12)]
    make("doc_id bigint, source string, text string", *rows).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    sampled_twice = [(None, 4, 6, 12.0, 8), *[(1, 1, 6, 12.0, 2)] * 2]
    sampled_once = [(1, 12, 12, 15.0, 12)]
    assert (
        to_sorted_rows(mixed_word_counts(spark, str(tmp_path)))
        == sampled_twice + sampled_once
    )
