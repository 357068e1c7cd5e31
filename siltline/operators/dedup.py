"""Deduplication and top-k selection by key. Rows are reduced map-side before the shuffle to avoid hot-key skew."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from siltline.functions.columns import struct_of, quoted, deterministic_uniform


def latest_per_key(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    **totals: Column,
) -> DataFrame:
    """Return the row with the largest ``order`` value for each key. Nulls sort lowest.

    ``order`` should end with a tie-breaker. ``totals`` are additional aggregates over all rows of the key; an
    aggregate replaces any existing column of the same name.
    """
    return _select_per_key(rows, keys, order, F.max_by, totals)


def first_per_key(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    **totals: Column,
) -> DataFrame:
    """Like :func:`latest_per_key`, but return the row with the smallest ``order`` value."""
    return _select_per_key(rows, keys, order, F.min_by, totals)


def top_per_key(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    k: int,
    rank: str,
) -> DataFrame:
    """Return the first ``k`` rows for each key, numbered from 1 in the column named by ``rank``.

    Spark plans this pattern with a map-side window group limit, so each task shuffles at most ``k`` rows per key.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return rows.withColumn(rank, row_number).filter(F.col(rank) <= k)


def sample_per_key(
    rows: DataFrame,
    keys: Sequence[str],
    id_col: str,
    k: int,
    seed: int,
    rank: str = "pick_no",
) -> DataFrame:
    """Uniformly sample ``k`` rows per key. The sample depends only on ``seed`` and the unique ids in ``id_col``."""
    return top_per_key(
        rows, keys, [deterministic_uniform(seed, id_col), id_col], k, rank
    )


def exclude_seen(rows: DataFrame, seen: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows whose key is not in ``seen``, using an anti join. Null keys never match."""
    return rows.join(seen.select(*keys).distinct(), list(keys), "left_anti")


def _select_per_key(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    agg_func: Callable[[Column, Column], Column],
    totals: dict[str, Column],
) -> DataFrame:
    value_cols = [
        name for name in rows.columns if name not in keys and name not in totals
    ]
    aggregated = rows.groupBy(*map(quoted, keys)).agg(
        agg_func(struct_of(value_cols), F.struct(*order)).alias("_row"),
        *(agg_expr.alias(name) for name, agg_expr in totals.items()),
    )
    output_cols = dict.fromkeys([*rows.columns, *totals])
    return aggregated.select(
        *(
            f"_row.{quoted(name)}" if name in value_cols else quoted(name)
            for name in output_cols
        )
    )
