"""Spatiotemporal proximity: find pairs of nearby events and cluster events into connected components."""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from siltline.functions.geo import chord_to_arc_km, cartesian_km, arc_to_chord_km
from siltline.operators.dedup import top_per_key
from siltline.operators.graph import with_component
from siltline.operators.joins import join_many_to_many, join_skewed
from siltline.sources.workspace import materialize

_SPATIAL_AXES = ("x", "y", "z")
_AXES = (*_SPATIAL_AXES, "t")
# Search grid cell width as a multiple of the threshold. Wider cells mean less row replication but more comparisons.
_GRID_CELL_SCALE = 4


@dataclass(frozen=True)
class ProximityThreshold:
    """Maximum separation of two events: great-circle distance in ``km``, and ``time`` in their time column's unit."""

    km: float
    time: int

    @property
    def chord(self) -> float:
        return arc_to_chord_km(self.km)

    @property
    def clique_side(self) -> float:
        """The side length of a cube in which any two points are within the distance threshold."""
        return self.chord / math.sqrt(3) * (1 - 1e-9)


def with_coordinates(
    events_df: DataFrame, latitude_col: str, longitude_col: str, time_col: str
) -> DataFrame:
    """Add the ``x``, ``y``, ``z`` and ``t`` coordinate columns required by this module's operators."""
    return events_df.withColumns(
        {
            **cartesian_km(latitude_col, longitude_col),
            "t": F.col(time_col).cast("double"),
        }
    )


def close_pairs(
    points_df: DataFrame, id_col: str, threshold: ProximityThreshold
) -> DataFrame:
    """Return one row per pair within the threshold: ``first`` (the smaller ID), ``second``, ``gap``, ``distance_km``.

    Only points that join on a grid cell are compared. The cell width is a small multiple of the threshold, so the
    number of comparisons scales with the output size rather than quadratically with the input.
    """
    bound_exprs = [
        f"{axis} AS {axis}_{bound}" for axis in _AXES for bound in ("low", "high")
    ]
    pairs_df = _find_nearby_box_pairs(
        materialize(points_df.selectExpr(f"{id_col} AS id", *bound_exprs)),
        threshold,
        widest=0.0,
    )
    return pairs_df.select(
        F.least("a.id", "b.id").alias("first"),
        F.greatest("a.id", "b.id").alias("second"),
        F.expr("bigint(b.t_low - a.t_low) AS gap"),
        chord_to_arc_km(F.sqrt(_squared_box_gap())).alias("distance_km"),
    )


def cluster_by_proximity(
    points_df: DataFrame, threshold: ProximityThreshold, sample_size: int = 32
) -> DataFrame:
    """Add each point's connected ``component`` in the graph that links points within the threshold.

    A dense cluster has too many close pairs to enumerate. Points are therefore grouped into bounding boxes small
    enough that all points in a box are linked, and only edges between boxes are computed. Two boxes are linked if
    any pair of their sampled points (up to ``sample_size`` per box) is within the threshold. If no pair is and a box
    has unsampled points, both boxes are bisected along every axis and the child boxes are compared, until every
    pair is either linked or ruled out.
    """
    points_df = materialize(points_df)
    boxes_df = materialize(
        _build_bounding_boxes(points_df, threshold, 0, sample_size).withColumn(
            "id", F.monotonically_increasing_id()
        )
    )
    pairs_df = _find_nearby_box_pairs(
        boxes_df, threshold, threshold.clique_side
    ).selectExpr("a", "b", "struct(a.id AS a, b.id AS b) AS link")
    link_dfs = []
    active_points_df = points_df.select(*_AXES)
    level = 0
    while True:
        candidates_df = materialize(_filter_candidate_pairs(pairs_df, threshold))
        link_dfs.append(candidates_df.filter("linked").select("link"))
        unresolved_df = candidates_df.filter("NOT linked").join(
            link_dfs[-1], "link", "left_anti"
        )
        if unresolved_df.isEmpty():
            break
        parent_cells_df = materialize(
            unresolved_df.select(
                F.explode(F.array("a_cell", "b_cell")).alias("parent")
            ).distinct()
        )
        active_points_df = join_skewed(
            active_points_df.withColumn("parent", _cell(threshold, level)),
            parent_cells_df,
            ["parent"],
            "left_semi",
        )
        active_points_df = materialize(active_points_df)
        level = level + 1
        child_boxes_df = materialize(
            _build_bounding_boxes(
                active_points_df, threshold, level, sample_size, "parent"
            )
        )
        for side in ("a", "b"):
            side_boxes_df = child_boxes_df.selectExpr(
                f"parent AS {side}_cell", f"struct(*) AS {side}"
            )
            unresolved_df = unresolved_df.join(side_boxes_df, f"{side}_cell")
        pairs_df = unresolved_df.filter(_boxes_within_threshold(threshold))

    edges_df = reduce(DataFrame.union, link_dfs).select("link.*")
    components_df = materialize(
        with_component(boxes_df.select("cell", "id"), "id", edges_df).select(
            "cell", "component"
        )
    )
    return join_skewed(
        points_df.withColumn("cell", _cell(threshold, 0)), components_df, ["cell"]
    ).drop("cell")


def _cell(threshold: ProximityThreshold, level: int) -> Column:
    widths = {
        **dict.fromkeys(_SPATIAL_AXES, threshold.clique_side),
        "t": max(threshold.time, 1),
    }
    return F.struct(
        *(
            F.expr(f"floor({axis} / {width!r}D * {2**level}D) AS {axis}")
            for axis, width in widths.items()
        )
    )


def _build_bounding_boxes(
    points_df: DataFrame,
    threshold: ProximityThreshold,
    level: int,
    sample_size: int,
    *extra_cols: str,
) -> DataFrame:
    """Return one row per non-empty cell with its bounds, a sample of its points, and whether the sample is complete."""
    binned_df = points_df.select(
        *_AXES, *extra_cols, _cell(threshold, level).alias("cell")
    )
    all_identical_sql = " AND ".join(f"min({axis}) = max({axis})" for axis in _AXES)
    bounds_df = binned_df.groupBy("cell", *extra_cols).agg(
        F.expr(f"count(*) <= {sample_size} OR {all_identical_sql} AS complete"),
        *(F.expr(f"min({axis}) AS {axis}_low") for axis in _AXES),
        *(F.expr(f"max({axis}) AS {axis}_high") for axis in _AXES),
    )
    sampled_df = top_per_key(
        binned_df, ["cell"], [F.xxhash64(*_AXES)], sample_size, "_rank"
    )
    return bounds_df.join(
        sampled_df.groupBy("cell").agg(
            F.collect_list(F.struct(*_AXES)).alias("witnesses")
        ),
        "cell",
    )


def _find_nearby_box_pairs(
    boxes_df: DataFrame, threshold: ProximityThreshold, widest: float
) -> DataFrame:
    """Return one row per pair of boxes within the threshold, as structs ``a`` and ``b``.

    ``widest`` is an upper bound on a box's spatial width. Box ``b`` is keyed by the grid cell of its minimum corner,
    and the earlier box ``a`` is replicated to every cell that could contain that corner.
    """
    indexed_df = replicated_df = boxes_df.selectExpr("struct(*) AS box")
    for axis in _AXES:
        upper_margin, lower_margin = (
            (max(threshold.time, 1), 0.0)
            if axis == "t"
            else (threshold.chord, threshold.chord + widest)
        )
        low = f"box.{axis}_low"
        high = f"box.{axis}_high"
        width = f"{_GRID_CELL_SCALE * upper_margin!r}D"
        indexed_df = indexed_df.withColumn(axis, F.expr(f"floor({low} / {width})"))
        cell_range_sql = f"sequence(floor(({low} - {lower_margin!r}D) / {width}), floor(({high} + {upper_margin!r}D) / {width}))"
        replicated_df = replicated_df.withColumn(
            axis, F.explode(F.expr(cell_range_sql))
        )
    candidates_df = join_many_to_many(
        replicated_df.withColumnRenamed("box", "a"),
        indexed_df.withColumnRenamed("box", "b"),
        _AXES,
    )
    is_ordered = F.expr("a.t_low < b.t_low OR (a.t_low = b.t_low AND a.id < b.id)")
    return candidates_df.filter(is_ordered & _boxes_within_threshold(threshold)).select(
        "a", "b"
    )


def _box_gap(axis: str) -> str:
    return f"greatest(a.{axis}_low - b.{axis}_high, b.{axis}_low - a.{axis}_high, 0.0D)"


def _squared_box_gap() -> Column:
    return F.expr(" + ".join(f"pow({_box_gap(axis)}, 2)" for axis in _SPATIAL_AXES))


def _boxes_within_threshold(threshold: ProximityThreshold) -> Column:
    return (F.expr(_box_gap("t")) <= threshold.time) & (
        _squared_box_gap() <= threshold.chord**2
    )


def _filter_candidate_pairs(
    pairs_df: DataFrame, threshold: ProximityThreshold
) -> DataFrame:
    """Keep the box pairs that are ``linked`` by their sampled points or cannot be ruled out yet."""
    squared_distance_sql = " + ".join(
        f"pow(p.{axis} - q.{axis}, 2)" for axis in _SPATIAL_AXES
    )
    within_threshold_sql = f"abs(p.t - q.t) <= {threshold.time} AND {squared_distance_sql} <= {threshold.chord**2!r}D"
    return pairs_df.selectExpr(
        "link",
        "a.cell AS a_cell",
        "b.cell AS b_cell",
        "a.complete AND b.complete AS complete",
        f"explode(array(exists(a.witnesses, p -> exists(b.witnesses, q -> {within_threshold_sql})))) AS linked",
    ).filter("linked OR NOT complete")
