"""Build size-balanced shards with sample-based range partitioning, using only DataFrame operations.

Rows are sorted by key, with a hash of their identity as the tiebreaker. A size-weighted sample gives the boundaries
of many small ranges, whose actual sizes are then measured. Oversized ranges are resampled and split again: between
keys if the range has several, otherwise within its single key. Each shard consists of consecutive ranges, and a task
never needs more than one range. Only the boundaries and one row per range are collected to the driver.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from siltline.functions.columns import as_column, array_literal, deterministic_uniform
from siltline.llm.columns import pack_payload, release
from siltline.sources.workspace import materialize

RANGES_PER_SHARD = 64
SAMPLES_PER_RANGE = 16
# Large shards are split into additional ranges of about RANGE_SIZE, up to MAX_RANGES_FOR_SIZE ranges in total.
RANGE_SIZE = 256 << 20
MAX_RANGES_FOR_SIZE = 100_000

_MIN_KEY = -(1 << 63)
_TIE_BITS = 62

RangeBoundary = tuple[int, int]


def assign_shards(
    df: DataFrame,
    n_shards: int,
    key: Column | str,
    identity: Column | str,
    size: Column | str,
    seed: int = 0,
) -> DataFrame:
    """Add a zero-based ``shard`` id and ``slot``, the row's contiguous zero-based index within that shard.

    Shards and slots are ordered by the integer ``key``, nulls first. Use a hash as the key to distribute rows while
    co-locating equal ones: a key is split only if its total size exceeds both the largest row and 1/32 of a shard,
    which is also roughly the maximum error in a shard's size. Rows with the same key and ``identity`` share a shard.
    A ``size`` that is null or below 1 is treated as 1. If there are too few rows, the trailing shards are empty. The
    result is independent of the input partitioning. The input is read twice.
    """
    if n_shards < 1:
        raise ValueError("there must be at least one shard")
    sort_key = F.struct(
        F.coalesce(as_column(key).cast("bigint"), F.lit(_MIN_KEY)).alias("key"),
        F.shiftrightunsigned(F.xxhash64(identity), 64 - _TIE_BITS).alias("tie"),
    )
    weight = F.greatest(as_column(size).cast("bigint"), F.lit(1))
    # Aggregate exact duplicates first, or the whole group would be no more likely to be sampled than one of its rows.
    key_stats = df.groupBy(sort_key.alias("at")).agg(
        F.count("*").alias("rows"),
        F.sum(weight).alias("size"),
        F.max(weight).alias("largest"),
    )
    boundaries, range_stats = _compute_balanced_ranges(
        materialize(key_stats), n_shards, seed
    )
    shard_ids, slot_offsets = _assign_ranges_to_shards(
        range_stats, len(boundaries) + 1, n_shards
    )

    with_range = pack_payload(df, at=sort_key).withColumn(
        "range", _range_index(boundaries)
    )
    index_in_range = F.row_number().over(Window.partitionBy("range").orderBy("at")) - 1
    shard_cols = {
        "shard": array_literal(shard_ids, "array<int>")[F.col("range")],
        "slot": array_literal(slot_offsets, "array<bigint>")[F.col("range")]
        + index_in_range,
    }
    return release(with_range.withColumns(shard_cols), *shard_cols)


def write_shards(df: DataFrame, path: str) -> None:
    """Write the output of :func:`assign_shards` to a new Parquet directory, partitioned by shard and sorted by slot."""
    df.orderBy("shard", "slot").write.partitionBy("shard").parquet(path)


def _compute_balanced_ranges(
    key_stats: DataFrame, n_shards: int, seed: int
) -> tuple[list[RangeBoundary], list[Row]]:
    boundaries: list[RangeBoundary] = []
    range_stats = _collect_range_stats(key_stats, boundaries)
    if not range_stats:
        return boundaries, range_stats
    (totals,) = range_stats
    target_size = totals.size / max(
        n_shards * RANGES_PER_SHARD, min(totals.size // RANGE_SIZE, MAX_RANGES_FOR_SIZE)
    )
    max_size = max(2 * target_size, totals.largest)
    seeds = count(seed)
    while oversized := [
        row
        for row in range_stats
        if row.size > max_size and not (row.one_key and row.one_tie)
    ]:
        boundaries = sorted(
            {
                *boundaries,
                *_sample_boundaries(
                    key_stats, boundaries, oversized, target_size, next(seeds)
                ),
            }
        )
        range_stats = _collect_range_stats(key_stats, boundaries)
    return boundaries, range_stats


def _collect_range_stats(
    key_stats: DataFrame, boundaries: list[RangeBoundary]
) -> list[Row]:
    """Collect one row of statistics per non-empty range, sorted by range index."""
    totals = key_stats.groupBy(_range_index(boundaries).alias("range")).agg(
        F.expr("sum(rows) AS rows"),
        F.expr("sum(size) AS size"),
        F.expr("max(largest) AS largest"),
        F.expr("min(at.key) = max(at.key) AS one_key"),
        F.expr("min(at.tie) = max(at.tie) AS one_tie"),
    )
    return sorted(totals.collect())


def _sample_boundaries(
    key_stats: DataFrame,
    boundaries: list[RangeBoundary],
    oversized: list[Row],
    target_size: float,
    seed: int,
) -> list[RangeBoundary]:
    """Return boundaries on both sides of each sampled quantile, isolating a hot key or large row in its own range."""
    is_single_key = {row.range: row.one_key for row in oversized}
    is_oversized = array_literal(
        [index in is_single_key for index in range(len(boundaries) + 1)],
        "array<boolean>",
    )
    # Sample with probability proportional to size, then weight each sampled row by the larger of its size and the step.
    step = target_size / SAMPLES_PER_RANGE
    sample = key_stats.filter(
        deterministic_uniform(seed, "at") * step < F.col("size")
    ).withColumn("range", _range_index(boundaries))
    candidates = sample.filter(is_oversized[F.col("range")])
    weight = F.greatest("size", F.lit(step))
    cum_weight = F.sum(weight).over(Window.partitionBy("range").orderBy("at"))
    # The first sample in a range is always selected, so every iteration that samples a row makes progress.
    is_quantile = F.ceil(cum_weight / target_size) > F.ceil(
        (cum_weight - weight) / target_size
    )
    quantiles = (
        candidates.withColumn("chosen", is_quantile)
        .filter("chosen")
        .select("range", "at.key", "at.tie")
    )
    return [
        (key, bound)
        for index, key, tiebreaker in quantiles.collect()
        for bound in (
            (tiebreaker, tiebreaker + 1)
            if is_single_key[index]
            else (0, 1 << _TIE_BITS)
        )
    ]


def _range_index(boundaries: list[RangeBoundary]) -> Column:
    """Return the number of boundaries at or below the sort key ``at``, using binary search."""
    bounds = array_literal(
        [{"key": key, "tie": tie} for key, tie in boundaries],
        "array<struct<key: bigint, tie: bigint>>",
    )
    steps = array_literal(
        [1 << bit for bit in reversed(range(len(boundaries).bit_length()))],
        "array<int>",
    )

    def advance(index: Column, step: Column) -> Column:
        return F.when(
            F.get(bounds, index + step - 1) <= F.col("at"), index + step
        ).otherwise(index)

    return F.aggregate(steps, F.lit(0), advance)


def _assign_ranges_to_shards(
    range_stats: list[Row], n_ranges: int, n_shards: int
) -> tuple[list[int], list[int]]:
    """Return each range's shard id and slot offset, greedily sizing each shard closest to an even share of the rest."""
    shard_ids = [0] * n_ranges
    slot_offsets = [0] * n_ranges
    remaining_size = sum(row.size for row in range_stats)
    shard = shard_size = slot = 0
    for row in range_stats:
        if shard_size and shard_size + row.size / 2 > remaining_size / (
            n_shards - shard
        ):
            shard = shard + 1
            remaining_size = remaining_size - shard_size
            shard_size = 0
            slot = 0
        shard_ids[row.range], slot_offsets[row.range] = shard, slot
        shard_size = shard_size + row.size
        slot = slot + row.rows
    return shard_ids, slot_offsets
