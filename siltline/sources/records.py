"""Convert small driver-side results, such as a job's run log, to DataFrames or Parquet."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from typing import Any

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def as_schema(schema: StructType | str) -> StructType:
    """Return the schema as a ``StructType``, parsing it if it is a DDL string."""
    return StructType.fromDDL(schema) if isinstance(schema, str) else schema


def from_records(
    spark: SparkSession, records: Iterable[Sequence[Any]], schema: StructType | str
) -> DataFrame:
    """Create a DataFrame from a few tuples. Arrow transfers them to the JVM, so reads start no Python worker."""
    schema = as_schema(schema).toNullable()
    return spark.createDataFrame(_to_arrow_table(records, schema), schema)


def to_parquet_bytes(records: Iterable[Sequence[Any]], schema: StructType) -> bytes:
    """Serialize a few tuples to an in-memory Parquet file."""
    buffer = pa.BufferOutputStream()
    pq.write_table(_to_arrow_table(records, schema.toNullable()), buffer)
    return buffer.getvalue().to_pybytes()


def _to_arrow_table(records: Iterable[Sequence[Any]], schema: StructType) -> pa.Table:
    rows = [dict(zip(schema.names, record, strict=True)) for record in records]
    return pa.Table.from_pylist(rows, to_arrow_schema(schema))
