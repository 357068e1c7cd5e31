"""Helpers for referencing, comparing and evaluating columns."""

from __future__ import annotations

import json
import math
from collections.abc import Callable, Iterable, Mapping, Sequence
from operator import and_, or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def quoted(name: str) -> str:
    """Quote a column name so that dots, spaces and backticks are treated literally."""
    return "`" + name.replace("`", "``") + "`"


def as_column(value: Column | str) -> Column:
    """Convert a column or column name to a Column, as Spark's built-in functions do."""
    return F.col(value) if isinstance(value, str) else value


def struct_of(column_names: Iterable[str]) -> Column:
    """Pack the named columns into a struct. Structs compare field by field; nulls compare equal and sort first."""
    return F.struct(*map(quoted, column_names))


def array_literal(values: Sequence, data_type: str) -> Column:
    """Build an array from a single JSON literal. ``lit`` would send each element to the JVM separately."""
    return F.from_json(F.lit(json.dumps(values)), data_type)


def array_index_of(array: Column | str, value: Column) -> Column:
    """Return the zero-based index of the first match, or -1 if there is none (``get`` returns null for -1)."""
    return F.array_position(array, value).cast("int") - 1


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with AND. Empty input evaluates to true."""
    return _tree_reduce(and_, [*conditions] or [F.lit(True)])


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with OR. Empty input evaluates to false."""
    return _tree_reduce(or_, [*conditions] or [F.lit(False)])


def concat_matching_names(conditions: Mapping[str, Column]) -> Column:
    """Return the comma-separated names of all true conditions in order, or an empty string if none match."""
    return F.concat_ws(
        ",", *(F.when(condition, name) for name, condition in conditions.items())
    )


def first_matching_name(conditions: Mapping[str, Column]) -> Column:
    """Return the name of the first true condition, or null if none match."""
    return F.coalesce(
        *(F.when(condition, name) for name, condition in conditions.items())
    )


def finite_or_null(value: Column | str) -> Column:
    """Replace NaN and infinite doubles with null."""
    return F.when(F.abs(value) < math.inf, as_column(value))


def deterministic_uniform(seed: int, row_key: Column | str) -> Column:
    """Hash a seed and row key to a uniform value in [0, 1). Unlike ``rand``, this is independent of partitioning."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), row_key), 11) / float(1 << 53)


def row_salt(df: DataFrame) -> Column:
    """Hash each row to a salt that is stable across task retries and differs for duplicates in different partitions."""
    hashable_columns = (
        (
            F.col(quoted(name)).cast("string")
            if "map<" in dtype or "variant" in dtype
            else quoted(name)
        )
        for name, dtype in df.dtypes
    )
    return F.xxhash64(F.spark_partition_id(), *hashable_columns)


def null_safe_row_hash(column_names: Iterable[str]) -> Column:
    """Return a 64-bit hash of the named columns that, unlike Spark's built-in hash, reflects which ones are null."""
    return F.xxhash64(
        *(
            part
            for name in map(quoted, column_names)
            for part in (F.isnull(name), F.col(name))
        )
    )


def evaluate_once(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """Add an expensive column so that downstream filters and projections do not recompute it.

    Catalyst inlines projected expressions during predicate pushdown, which could parse the same payload
    several times. Generator output is never inlined.
    """
    return df.withColumn(name, F.explode(F.array(expr)))


def _tree_reduce(
    combine: Callable[[Column, Column], Column], operands: Sequence[Column]
) -> Column:
    """Reduce operands as a balanced tree; a chain of a thousand conditions would overflow the planner's stack."""
    mid = len(operands) // 2
    return (
        combine(
            _tree_reduce(combine, operands[:mid]), _tree_reduce(combine, operands[mid:])
        )
        if mid
        else operands[0]
    )
