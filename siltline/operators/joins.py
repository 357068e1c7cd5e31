"""Salted, as-of and interval joins, which Spark either lacks or handles poorly on skewed keys."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from siltline.functions.columns import struct_of, row_salt
from siltline.operators.ordered import with_running_max
from siltline.session import get_rows_per_slice
from siltline.sources.workspace import materialize

# Capped because the hot keys are broadcast. Any key beyond the cap accounts for less than 0.01% of the rows.
MAX_HOT_KEYS = 10_000
_SAMPLES_PER_SLICE = 8
_MIN_SALT_BUCKETS = 3

# Timestamps are offset to be positive, and open intervals end at a sentinel greater than any offset timestamp.
_AXIS_ORIGIN = 1 << 60
_OPEN_END = 1 << 61


def join_skewed(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    strategy: str | None = None,
) -> DataFrame:
    """Perform an inner, left, semi or anti equi-join that tolerates skewed join keys in ``left``.

    No shuffle is needed if ``right`` is under the session's broadcast threshold. Otherwise, hot keys in ``left`` are
    detected by sampling, their rows are salted, and matching ``right`` rows are replicated to every salt bucket.
    ``strategy`` is a join hint for the salted join.
    """
    if _under_broadcast_threshold(right):
        return left.join(right, list(keys), how)
    salt = _SaltPlan(left, keys)
    replicas = salt.copied(right)
    return (
        salt.dealt(left)
        .join(
            replicas.hint(strategy) if strategy else replicas, [*keys, salt.name], how
        )
        .drop(salt.name)
    )


def join_many_to_many(
    left: DataFrame, right: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Perform an inner :func:`join_skewed` with two-dimensional salting, to tolerate hot keys on either side."""
    if _under_broadcast_threshold(right):
        return left.join(right, list(keys))
    left_salt = _SaltPlan(left, keys, "_across")
    right_salt = _SaltPlan(right, keys, "_down")
    salts = [left_salt.name, right_salt.name]
    return (
        right_salt.copied(left_salt.dealt(left))
        .join(left_salt.copied(right_salt.dealt(right)), [*keys, *salts])
        .drop(*salts)
    )


def prepare_skewed_join(
    left: DataFrame, stored_right: DataFrame, keys: Sequence[str]
) -> Callable[[DataFrame], DataFrame]:
    """Plan :func:`join_skewed` once, for reuse in a loop whose right sides are about the size of ``stored_right``."""
    if _under_broadcast_threshold(stored_right):
        return lambda right: left.join(F.broadcast(right), list(keys))
    salt = _SaltPlan(left, keys)
    return (
        lambda right: salt.dealt(left)
        .join(salt.copied(right), [*keys, salt.name])
        .drop(salt.name)
    )


def split_affected(
    target: DataFrame, source: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split ``target`` into rows that ``source`` may affect and rows that are guaranteed to be unaffected.

    If only ``source`` is under the broadcast threshold, its keys are broadcast to find the matching rows, so a merge
    can pass the rest through without a shuffle. Otherwise all rows count as affected. Key comparison is null-safe.
    """
    if _under_broadcast_threshold(target) or not _under_broadcast_threshold(source):
        return target, target.limit(0)
    source_keys = F.broadcast(source.select(struct_of(keys).alias("_key")))
    keys_match = struct_of(keys) == F.col("_key")
    return target.join(source_keys, keys_match, "left_semi"), target.join(
        source_keys, keys_match, "left_anti"
    )


def as_of_join(
    probes: DataFrame,
    facts: DataFrame,
    keys: Sequence[str],
    order_col: str,
    value_col: str,
) -> DataFrame:
    """Join each probe row to the maximum ``value_col`` among its key's facts at or before its ``order_col``, or null.

    To get the latest fact, make ``value_col`` a struct that starts with ``order_col`` and any tie-breakers. Probes and
    facts are unioned and sorted once, which avoids generating probe-fact pairs.
    """
    events = materialize(
        facts.select(
            *keys, order_col, F.lit(False).alias("_is_probe"), value_col
        ).unionByName(
            probes.select(
                *keys,
                order_col,
                F.lit(True).alias("_is_probe"),
                struct_of(probes.columns).alias("_probe"),
            ),
            allowMissingColumns=True,
        )
    )
    # Break ties by hash, so that many rows with the same order value can still be split across slices.
    events = events.withColumn("_tie", F.xxhash64(value_col, "_probe"))
    with_max = with_running_max(
        events, keys, [order_col, "_is_probe", "_tie"], _found=value_col
    )
    return with_max.filter("_is_probe").select(
        "_probe.*", F.col("_found").alias(value_col)
    )


def interval_join(
    probes: DataFrame,
    intervals: DataFrame,
    keys: Sequence[str],
    time_col: str,
    start_col: str,
    end_col: str,
    value_col: str,
) -> DataFrame:
    """Join each distinct probe row to the maximum ``value_col`` among its key's intervals containing its ``time_col``.

    ``start_col`` is inclusive, ``end_col`` is exclusive, and a null end is unbounded. Intervals may overlap.

    Every interval spans the midpoint of one aligned block whose length is a power of two. Only its start can exclude
    a timestamp in the block's lower half, and only its end in the upper half, so each half reduces to an as-of join.
    Each probe needs one lookup per block length used by its key: at most 62, regardless of the number of intervals.
    """

    def with_block_position(df: DataFrame) -> DataFrame:
        half_block = F.expr("shiftright(_point, _level)")
        return df.withColumns(
            {
                "_half": half_block,
                "_towards_middle": F.col("_point") * (1 - 2 * (half_block % 2)),
            }
        )

    first = F.unix_micros(start_col) + _AXIS_ORIGIN
    last = F.coalesce(F.unix_micros(end_col) + (_AXIS_ORIGIN - 1), F.lit(_OPEN_END))
    spans = intervals.filter(first <= last).withColumn(
        "_level", F.length(F.bin(first.bitwiseXOR(last))) - 1
    )
    endpoints = with_block_position(
        spans.withColumn("_point", F.explode(F.array(first, last)))
    )
    probe_points = materialize(probes).withColumn(
        "_point", F.unix_micros(time_col) + _AXIS_ORIGIN
    )
    lookups = with_block_position(
        join_skewed(
            probe_points, spans.select(*keys, "_level").distinct(), keys, "left"
        )
    )
    matches = as_of_join(
        lookups.drop("_point"),
        endpoints,
        [*keys, "_level", "_half"],
        "_towards_middle",
        value_col,
    )
    return matches.groupBy(*probes.columns).agg(F.max(value_col).alias(value_col))


def _under_broadcast_threshold(df: DataFrame) -> bool:
    """Return whether the planner estimates ``df`` to be small enough to broadcast automatically."""
    estimated_bytes = df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    return (
        int(str(estimated_bytes)) <= df.sparkSession._jconf.autoBroadcastJoinThreshold()
    )


class _SaltPlan:
    """The hot keys on one side of a join, detected by sampling, and the number of salt buckets for each."""

    def __init__(self, df: DataFrame, keys: Sequence[str], name: str = "_salt"):
        self.name, self._keys = name, keys
        max_buckets = 2 * int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        self._hot_keys = materialize(
            df.select(struct_of(keys).alias("_hot_key"))
            .sample(
                min(1.0, _SAMPLES_PER_SLICE / get_rows_per_slice(df.sparkSession)),
                seed=0,
            )
            .groupBy("_hot_key")
            .count()
            .filter(F.col("count") >= _MIN_SALT_BUCKETS * _SAMPLES_PER_SLICE)
            .orderBy(F.desc("count"))
            .limit(MAX_HOT_KEYS)
            .selectExpr(
                "_hot_key",
                f"least(count div {_SAMPLES_PER_SLICE}, {max_buckets}) AS _parts",
            )
        )

    def dealt(self, df: DataFrame) -> DataFrame:
        """Assign each row to one of its key's salt buckets."""
        return self._salted(
            df, F.when(F.isnull("_parts"), 0).otherwise(F.pmod(row_salt(df), "_parts"))
        )

    def copied(self, df: DataFrame) -> DataFrame:
        """Replicate each row to all of its key's salt buckets."""
        return self._salted(
            df, F.expr("explode(sequence(0L, coalesce(_parts, 1) - 1))")
        )

    def _salted(self, df: DataFrame, salt: Column) -> DataFrame:
        joined = df.join(
            F.broadcast(self._hot_keys),
            struct_of(self._keys) == F.col("_hot_key"),
            "left",
        )
        return joined.withColumn(self.name, salt).drop("_hot_key", "_parts")
