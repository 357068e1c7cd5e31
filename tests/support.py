"""Shared test helpers for running reference SQL and comparing results regardless of row order."""

from __future__ import annotations

import math
import os
from collections.abc import Callable, Hashable, Iterable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from datetime import UTC, datetime
from pathlib import Path
from typing import Any

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.classic.dataframe import DataFrame as ClassicDataFrame

from siltline.sources.datasets import SCHEMAS
from siltline.sources.records import as_schema, from_records


def require_data_folder(name: str) -> str:
    """Return the path to a directory of sample tables. Skip the calling test if TEST_DATA_DIR is not set."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("TEST_DATA_DIR is not set")
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)


@contextmanager
def side_by_side(
    run: Callable[[Any], Any], cases: Iterable[Hashable]
) -> Iterator[dict[Any, Future]]:
    """Run the cases concurrently in a thread pool. On tables this small, a single query leaves the machine mostly idle."""
    pool = ThreadPoolExecutor(6)
    try:
        yield {case: pool.submit(run, case) for case in cases}
    finally:
        pool.shutdown(cancel_futures=True)


def at(iso_timestamp: str) -> datetime:
    """Parse an ISO 8601 string as a UTC datetime."""
    return datetime.fromisoformat(iso_timestamp).replace(tzinfo=UTC)


def run_sql(
    sql: str, data_dir: str, tables: Iterable[str] = tuple(SCHEMAS)
) -> pa.Table:
    """Run DuckDB SQL against the tables in a data directory."""
    with duckdb.connect() as connection:
        for name in tables:
            path = Path(data_dir) / f"{name}.parquet"
            files = path / "*.parquet" if path.is_dir() else path
            # Parquet statistics exclude NaN; without can_have_nan, DuckDB would rely on them to skip range predicates.
            connection.sql(
                f"CREATE VIEW {name} AS FROM read_parquet('{files}', can_have_nan = true)"
            )
        return connection.sql(sql).to_arrow_table()


def records(result: DataFrame | pa.Table) -> list[dict[str, Any]]:
    """Return the result rows as dictionaries, with timestamps in UTC."""
    return _normalise_result(result).to_pylist()


def to_sorted_rows(result: DataFrame | pa.Table) -> list[tuple]:
    """Return the result rows as a sorted list of tuples, nulls first."""
    columns = (column.to_pylist() for column in _normalise_result(result).columns)
    return sorted(zip(*columns), key=lambda row: tuple(map(_sort_key, row)))


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that column names, types and rows match. Doubles use a tolerance, as summation order affects rounding."""
    actual = _normalise_result(actual)
    expected = _normalise_result(expected)
    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types
    assert actual.num_rows == expected.num_rows
    for actual_row, expected_row in zip(
        to_sorted_rows(actual), to_sorted_rows(expected)
    ):
        assert actual_row == expected_row or all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"


def make_input_df(
    spark: SparkSession, table_name: str, *rows: dict[str, Any]
) -> DataFrame:
    """Create a DataFrame with the schema of an input table. Columns missing from a row are null."""
    schema = as_schema(SCHEMAS[table_name])
    return from_records(
        spark, [tuple(map(row.get, schema.names)) for row in rows], schema
    )


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@contextmanager
def watching_writes(notice: Callable[[DataFrame], Any]) -> Iterator[None]:
    """Call ``notice`` with every DataFrame that is about to be written or checkpointed, in any thread."""

    def wrap_with_callback(original: Callable) -> Callable:
        def wrapper(df: DataFrame, *args: Any) -> Any:
            notice(df)
            return original(df, *args)

        return wrapper

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(
            ClassicDataFrame,
            "write",
            property(wrap_with_callback(ClassicDataFrame.write.fget)),
        )
        patch.setattr(
            ClassicDataFrame,
            "checkpoint",
            wrap_with_callback(ClassicDataFrame.checkpoint),
        )
        yield


def _normalise_result(result: DataFrame | pa.Table) -> pa.Table:
    table = result.toArrow() if isinstance(result, DataFrame) else result
    types = (
        pa.timestamp("us", "UTC") if pa.types.is_timestamp(dtype) else dtype
        for dtype in table.schema.types
    )
    return table.cast(pa.schema(zip(table.schema.names, types)))


def _sort_key(value: Any) -> tuple:
    if isinstance(value, float):
        return (2, 0) if math.isnan(value) else (1, float(f"{value:.7g}"))
    return (
        (0, 0)
        if value is None
        else (1, repr(value) if isinstance(value, dict | list) else value)
    )


def _values_match(found: Any, wanted: Any) -> bool:
    if isinstance(found, float) and isinstance(wanted, float):
        return math.isclose(found, wanted, rel_tol=1e-9, abs_tol=1e-9) or (
            math.isnan(found) and math.isnan(wanted)
        )
    return found == wanted
