"""An exact edit-distance join that uses blocking to avoid an all-pairs comparison."""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from siltline.operators.joins import join_skewed
from siltline.session import get_rows_per_slice
from siltline.sources.workspace import materialize

_GRID_COLUMNS = ("grid_rows", "grid_columns")


def edit_distance_join(
    probes: DataFrame,
    candidates: DataFrame,
    keys: Sequence[str],
    text: str,
    max_distance: int,
) -> DataFrame:
    """Return distinct ``probe``/``candidate`` pairs with equal keys and an ``edit_distance`` up to ``max_distance``."""
    distance = F.levenshtein("probe", "candidate", max_distance).alias("edit_distance")
    scored_pairs = generate_candidate_pairs(
        probes, candidates, keys, text, max_distance
    ).select(*keys, "probe", "candidate", distance)
    return scored_pairs.filter("edit_distance >= 0").distinct()


def generate_candidate_pairs(
    probes: DataFrame,
    candidates: DataFrame,
    keys: Sequence[str],
    text: str,
    max_distance: int,
) -> DataFrame:
    """Return the pairs that may be within ``max_distance``, each with the ``block`` and ``cell`` that produced it.

    When a candidate is split into ``max_distance + 1`` segments, any matching string contains at least one of them
    unchanged at nearly the same position. Only strings that share a segment need to be compared (Li, Deng, Wang and
    Feng, VLDB 2012). Common substrings produce oversized blocks. In those, the shared segment is removed, which
    preserves the edit distance of matching pairs, and the remainders are re-blocked until every block is small. A
    block that cannot be reduced further is partitioned into a grid, limiting each task to one cell's comparisons.
    """

    def prepare_side(df: DataFrame, is_probe: bool, tolerance: int) -> DataFrame:
        texts = df.select(*keys, F.col(text).alias("text")).dropna().distinct()
        return texts.selectExpr(
            "*",
            f"{is_probe} AS is_probe",
            f"xxhash64({', '.join(keys)}) AS block",
            "text AS rest",
            f"explode(sequence(greatest(length(text) - {tolerance}, 0), length(text) + {tolerance})) AS candidate_length",
        )

    max_pairs = get_rows_per_slice(probes.sparkSession)
    cell_size = math.ceil(max_pairs**0.75)
    df, finalized_dfs = (
        prepare_side(probes, True, max_distance).unionByName(
            prepare_side(candidates, False, 0)
        ),
        [],
    )
    while True:
        df = materialize(_block_by_segment(df, max_distance))
        block_stats = materialize(
            df.groupBy("block")
            .agg(
                F.expr("count_if(is_probe) AS probes"),
                F.expr("count_if(NOT is_probe) AS candidates"),
                F.min("candidate_length").alias("shortest"),
            )
            .filter("probes > 0 AND candidates > 0")
            .selectExpr(
                "block",
                f"double(probes) * candidates > {max_pairs} AND shortest > {max_distance} AS crowded",
                f"ceil(probes / {cell_size}) AS grid_rows",
                f"ceil(candidates / {cell_size}) AS grid_columns",
            )
        )
        df = join_skewed(df, block_stats, ["block"])
        finalized_dfs.append(
            df.filter("NOT crowded").select(
                *keys, "block", "is_probe", "text", *_GRID_COLUMNS
            )
        )
        if block_stats.filter("crowded").isEmpty():
            break
        df = df.filter("crowded").drop("crowded", *_GRID_COLUMNS).distinct()

    # Replicate each probe across one row of its block's grid, and each candidate across one column.
    row = "pmod(xxhash64(text), grid_rows) * grid_columns"
    column = "pmod(xxhash64(text), grid_columns)"
    cells = f"""if(is_probe, sequence({row}, {row} + grid_columns - 1),
        sequence({column}, grid_rows * grid_columns - 1, grid_columns))"""
    replicated_df = reduce(DataFrame.union, finalized_dfs).withColumn(
        "cell", F.explode(F.expr(cells))
    )
    join_keys = [*keys, "block", "cell"]
    return (
        replicated_df.filter("is_probe")
        .selectExpr(*join_keys, "text AS probe")
        .join(
            replicated_df.filter("NOT is_probe").selectExpr(
                *join_keys, "text AS candidate"
            ),
            join_keys,
        )
    )


def _block_by_segment(df: DataFrame, max_distance: int) -> DataFrame:
    """Assign each row to one block per segment it could match on, and remove that segment from ``rest``.

    At least one unchanged segment has no more edits before it than there are segments before it, and likewise after
    it. This bounds how far the segment can shift in a probe.
    """
    num_segments = max_distance + 1
    segments_df = (
        df.withColumn("piece", F.expr(f"explode(sequence(0, {max_distance}))"))
        .withColumn(
            "shift", F.expr("explode(if(is_probe, sequence(-piece, piece), array(0)))")
        )
        .filter(
            f"abs(length(rest) - candidate_length - shift) <= {max_distance} - piece"
        )
        .withColumns(
            {
                "start": F.expr(
                    f"int(candidate_length * piece div {num_segments}) + shift"
                ),
                "stop": F.expr(
                    f"int(candidate_length * (piece + 1) div {num_segments}) + shift"
                ),
            }
        )
        .filter("start >= 0 AND stop <= length(rest)")
    )
    return segments_df.withColumns(
        {
            "block": F.expr(
                "xxhash64(block, candidate_length, piece, substring(rest, start + 1, stop - start))"
            ),
            "rest": F.expr("concat(left(rest, start), substring(rest, stop + 1))"),
            "candidate_length": F.expr("candidate_length - (stop - start)"),
        }
    ).select(*df.columns)
