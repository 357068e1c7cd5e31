"""Test the connected components, proximity and edit distance operators against brute-force results."""

from __future__ import annotations

import math
import random
from collections import defaultdict
from itertools import combinations, pairwise

import pytest

from siltline.operators.fuzzy import edit_distance_join, generate_candidate_pairs
from siltline.operators.graph import (
    co_occurrence_rank,
    connected_components,
    build_neighbour_bitsets,
)
from siltline.operators.proximity import (
    ProximityThreshold,
    cluster_by_proximity,
    close_pairs,
    with_coordinates,
)
from siltline.session import ROWS_PER_SLICE
from siltline.sources.records import from_records
from tests.support import to_sorted_rows

LINK_THRESHOLDS = ProximityThreshold(km=25, time=100)


def group_by_label(labelled_nodes):
    groups = defaultdict(set)
    for node, label in labelled_nodes:
        groups[label].add(node)
    return sorted(map(sorted, groups.values()))


def find_connected_components(nodes, edges):
    component_by_node = {node: {node} for node in nodes}
    for src, dst in edges:
        merged = component_by_node[src] | component_by_node[dst]
        component_by_node.update(dict.fromkeys(merged, merged))
    return group_by_label(
        (node, min(component)) for node, component in component_by_node.items()
    )


def haversine_km(point_1, point_2):
    (lat_1, lon_1), (lat_2, lon_2) = (
        map(math.radians, point[1:3]) for point in (point_1, point_2)
    )
    lon_term = math.cos(lat_1) * math.cos(lat_2) * math.sin((lon_1 - lon_2) / 2) ** 2
    return (
        2 * 6371 * math.asin(math.sqrt(math.sin((lat_1 - lat_2) / 2) ** 2 + lon_term))
    )


def edit_distance(source, target):
    row = list(range(len(target) + 1))
    for i, source_char in enumerate(source, 1):
        prev_row, row = row, [i]
        for j, target_char in enumerate(target):
            row.append(
                min(
                    prev_row[j] + (source_char != target_char),
                    prev_row[j + 1] + 1,
                    row[-1] + 1,
                )
            )
    return row[-1]


@pytest.fixture(scope="module")
def swarms():
    """Return dense point clusters and their edges. They span the antimeridian and a pole, some just within the link thresholds."""
    rng, coordinates = random.Random(5), []
    for _ in range(45):
        centre = rng.choice(
            [
                (rng.uniform(0, 1), rng.uniform(179.4, 180.6)),
                (rng.uniform(89.3, 89.9), rng.uniform(0, 360)),
            ]
        )
        time = rng.randrange(-200, 200)
        for _ in range(rng.choice([1, 4, 20])):
            lat, lon = (degrees + rng.uniform(-0.04, 0.04) for degrees in centre)
            coordinates += [
                (lat, (lon + 180) % 360 - 180, time + rng.randrange(30))
            ] * rng.choice([1, 1, 1, 3])
    points = [
        (point_id, *coordinate) for point_id, coordinate in enumerate(coordinates)
    ]
    edges = {
        (src[0], dst[0]): distance
        for src, dst in combinations(points, 2)
        if abs(src[3] - dst[3]) <= LINK_THRESHOLDS.time
        and (distance := haversine_km(src, dst)) <= LINK_THRESHOLDS.km
    }
    return points, edges


def make_points_df(spark, points):
    return with_coordinates(
        from_records(spark, points, "no int, north double, east double, time bigint"),
        "north",
        "east",
        "time",
    )


def test_connected_components_handles_long_chain_star_and_cycles(make):
    edges = [
        *pairwise(range(1500)),
        *((2000, leaf) for leaf in range(2001, 2300)),
        (3000, 3000),
        (3001, 3002),
        (3002, 3001),
    ]
    expected = [list(range(1500)), list(range(2000, 2300)), [3000], [3001, 3002]]
    assert (
        group_by_label(
            to_sorted_rows(connected_components(make("a int, b int", *edges)))
        )
        == expected
    )


def test_co_occurrence_rank_is_uniform_for_single_large_set(make):
    sets_df = make("names array<int>", (list(range(3000)),), ([5000],), (None,))
    ranked = to_sorted_rows(co_occurrence_rank(sets_df, "names"))
    assert [row[:2] for row in ranked] == [(node, 2999) for node in range(3000)]
    assert [row[2] for row in ranked] == pytest.approx([1 / 3000] * 3000)


def test_large_set_is_distributed_across_join_keys(spark):
    members_df = spark.range(6400).selectExpr("0 AS group", "6399 AS others", "id")
    row_counts = [
        count
        for *_, count in to_sorted_rows(
            build_neighbour_bitsets(members_df, 6400).groupBy("group", "band").count()
        )
    ]
    assert sum(row_counts) == 6400 * 100 and max(row_counts) < sum(row_counts) / 4


def test_close_pairs_returns_each_pair_exactly_once(either_spark, swarms):
    points, edges = swarms
    actual = to_sorted_rows(
        close_pairs(make_points_df(either_spark, points), "no", LINK_THRESHOLDS)
    )
    assert [pair[:2] for pair in actual] == sorted(edges)
    assert [pair[3] for pair in actual] == pytest.approx(
        [edges[pair] for pair in sorted(edges)], abs=1e-8
    )


@pytest.mark.parametrize("witnesses", [1, 32])
def test_proximity_clusters_are_exact_regardless_of_representatives_per_cell(
    spark, swarms, witnesses
):
    points, edges = swarms
    clusters_df = cluster_by_proximity(
        make_points_df(spark, points), LINK_THRESHOLDS, witnesses
    ).select("no", "component")
    assert group_by_label(to_sorted_rows(clusters_df)) == find_connected_components(
        range(len(points)), edges
    )


def test_edit_distance_join_finds_all_matches_with_common_substrings(either_spark):
    rng = random.Random(6)

    def generate_names():
        words = ("".join(rng.choices("ab😀", k=rng.randrange(7))) for _ in range(120))
        return {
            (
                rng.randrange(2),
                rng.choice(["{}", "school of {}", "{} school"]).format(word),
            )
            for word in words
        }

    probes = generate_names()
    candidates = generate_names()
    input_dfs = (
        from_records(either_spark, rows, "land int, name string")
        for rows in (probes, candidates)
    )
    expected = [
        (country, probe, candidate, distance)
        for country, probe in probes
        for candidate_country, candidate in candidates
        if country == candidate_country
        and (distance := edit_distance(probe, candidate)) <= 2
    ]
    assert to_sorted_rows(
        edit_distance_join(*input_dfs, ["land"], "name", 2)
    ) == sorted(expected)


def test_unsplittable_skewed_block_is_distributed_across_grid_cells(spark):
    session = spark.newSession()
    session.conf.set(ROWS_PER_SLICE, "100")
    names_df = from_records(
        session, [(0, chr(0x4E00 + i)) for i in range(300)], "land int, name string"
    )
    cell_counts_df = (
        generate_candidate_pairs(names_df, names_df, ["land"], "name", 1)
        .groupBy("block", "cell")
        .count()
    )
    pair_counts = [count for *_, count in to_sorted_rows(cell_counts_df)]
    assert sum(pair_counts) >= 300 * 300 and max(pair_counts) < 300 * 300 / 30
