"""Connected components labelled by their smallest node, computed first within a task and then across the cluster."""

from __future__ import annotations

from collections.abc import Iterable

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from siltline.operators.joins import join_skewed
from siltline.sources.workspace import materialize


def find_local_roots(
    num_nodes: int, edge_batches: Iterable[tuple[np.ndarray, np.ndarray]]
) -> np.ndarray:
    """Return the smallest node index in each node's component. Edge batches are streamed and not retained."""
    roots = np.arange(num_nodes)
    for left, right in edge_batches:
        while (needs_merge := roots[left] != roots[right]).any():
            left = roots[left[needs_merge]]
            right = roots[right[needs_merge]]
            np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
            while ((grandparents := roots[roots]) != roots).any():
                roots = grandparents
    return roots


def find_component_roots(pairs_df: DataFrame) -> DataFrame:
    """Given edges ``(a, b)``, map each non-root ``node`` to its ``root``, the smallest node in its component.

    In each iteration, a node picks its smallest neighbour as its parent. That edge is redirected to the grandparent,
    and its other edges to the parents of both endpoints (Liu and Tarjan, 2019). The edge count never grows and path
    lengths halve, so forests from :func:`find_local_roots` converge quickly. Each iteration writes to shared storage.
    """
    edges_df = _materialize_edges(pairs_df.selectExpr("a", "b", "true AS moved"))
    while not edges_df.filter("moved").isEmpty():
        parents_df = materialize(edges_df.groupBy("a").agg(F.min("b").alias("parent")))
        with_b_parent_df = join_skewed(
            edges_df,
            parents_df.selectExpr("a AS b", "parent AS above_b"),
            ["b"],
            "left",
        )
        updated_edges_df = with_b_parent_df.join(parents_df, "a").selectExpr(
            "if(b = parent, a, parent) AS a",
            "coalesce(above_b, b) AS b",
            "b != parent OR above_b IS NOT NULL AS moved",
        )
        edges_df = _materialize_edges(updated_edges_df)
    return edges_df.selectExpr("a AS node", "b AS root")


def _materialize_edges(edges_df: DataFrame) -> DataFrame:
    """Drop self-loops, orient edges so that ``a > b``, then deduplicate and materialize them."""
    grouped_edges = edges_df.filter("a != b").groupBy(
        F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")
    )
    return materialize(grouped_edges.agg(F.bool_or("moved").alias("moved")))
