from __future__ import annotations

import random
from itertools import combinations, pairwise

import numpy as np
import pytest

from siltline.llm.bit_slices import close_pairs
from siltline.llm.components import find_component_roots
from siltline.llm.simhash import (
    drop_near_duplicates,
    compute_fingerprints,
    group_fingerprints,
)
from tests.llm import brute_force
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    prose,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, to_sorted_rows


def generate_clustered_fingerprints(count, seed=0):
    """Generate chains and clusters of fingerprints by flipping up to four bits of an earlier fingerprint."""
    rng = random.Random(seed)
    fingerprints = [0, 2**64 - 1, rng.getrandbits(64)]
    while len(fingerprints) < count:
        fingerprints.append(
            rng.choice(fingerprints)
            ^ sum(1 << bit for bit in rng.sample(range(64), rng.randrange(5)))
        )
    return fingerprints


@pytest.mark.parametrize("radius", [0, 1, 2, 3, 4, 7, 40])
def test_close_pairs_match_brute_force_within_each_bucket(radius):
    fingerprints = generate_clustered_fingerprints(400)
    buckets = np.repeat(np.arange(7), [1, 2, 61, 64, 1, 200, 71])
    batches = close_pairs(np.array(fingerprints, np.uint64), buckets, radius)
    assert sorted(pair for batch in batches for pair in zip(*batch)) == [
        (i, j)
        for i, j in combinations(range(400), 2)
        if buckets[i] == buckets[j]
        and (fingerprints[i] ^ fingerprints[j]).bit_count() <= radius
    ]


@pytest.mark.parametrize("shingle_words", [1, 5])
def test_fingerprints_match_reference_for_custom_shingle_sizes(make, shingle_words):
    texts = [*EDGE_CASE_TEXTS, prose(0)]
    result_rows = to_sorted_rows(
        compute_fingerprints(
            make(DOCUMENT_SCHEMA, *enumerate(texts)), shingle_words=shingle_words
        )
    )
    assert [signed_hash % 2**64 for _, signed_hash in result_rows] == [
        brute_force.simhash(text, shingle_words) for text in texts
    ]


def test_splitting_oversized_buckets_preserves_connected_components(make):
    fingerprints = generate_clustered_fingerprints(500)
    fingerprints_df = make(
        "doc_id int, fingerprint bigint",
        *enumerate(np.array(fingerprints, np.uint64).view(np.int64).tolist()),
    )
    components_df = group_fingerprints(
        fingerprints_df, radius=2, bucket_limit=40
    ).select("doc_id", "component_id")
    assert dict(to_sorted_rows(components_df)) == brute_force.find_connected_components(
        dict(enumerate(fingerprints)), 2
    )


def test_component_root_is_smallest_node_in_chain_and_star_graphs(make):
    chain = random.Random(1).sample(range(40), 40)
    edges_df = make(
        "a int, b int",
        *pairwise(chain),
        *((500, leaf) for leaf in range(100, 300)),
        (7, 7),
        (900, 900),
    )
    expected = [
        *((node, 0) for node in range(1, 40)),
        *((node, 100) for node in [*range(101, 300), 500]),
    ]
    assert to_sorted_rows(find_component_roots(edges_df)) == expected


def test_dedup_keeps_one_row_per_group_with_all_columns(make):
    long_text = prose(1, 3000)
    expected_rows = [
        (None, prose(5)),
        (1, long_text),
        (4, None),
        (7, prose(2)),
        (7, prose(3)),
        (None, prose(4)),
    ]
    duplicate_rows = [
        (2, long_text.upper()),
        (3, f"{long_text} more"),
        (5, ""),
        (6, " "),
        (7, prose(2)),
        (8, prose(2)),
    ]
    duplicate_rows += [(None, prose(4)), (None, prose(3)), (7, long_text)]
    deduplicated_df = drop_near_duplicates(
        with_conflicting_columns(make(DOCUMENT_SCHEMA, *duplicate_rows, *expected_rows))
    )
    assert_same_rows(
        deduplicated_df, with_conflicting_columns(make(DOCUMENT_SCHEMA, *expected_rows))
    )
