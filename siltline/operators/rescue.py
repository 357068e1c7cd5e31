"""Parse JSON lines against a schema, preserving corrupt records and mismatched values as rescued data."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from siltline.functions.columns import evaluate_once, quoted
from siltline.sources.json_text import (
    IS_OBJECT,
    parse_raw_entries,
    source_name,
    with_json_fields,
)

RESCUED = "_rescued"
RESCUED_DATA = "_rescued_data"
IS_CORRUPT = "_is_corrupt"
CORRUPT_RECORD = "_corrupt_record"


def parse_with_rescue(df: DataFrame, json_col: str, schema: StructType) -> DataFrame:
    """Parse JSON into the schema's columns, ``_is_corrupt``, and a ``_rescued`` map of field names to raw values.

    A value is rescued if it has the wrong type, such as a quoted number, or if its key has no exact match in the
    schema. Its column is null and the other fields are still parsed. JSON nulls are never rescued. A line that is
    not a JSON object, or that has duplicate keys, is corrupt: all schema columns are null and the whole line is
    rescued as ``_corrupt_record``.
    """
    quoted_names = [quoted(field.name) for field in schema]
    parsed_keys = F.array(
        *(
            F.when(F.isnotnull(name), source_name(field))
            for name, field in zip(quoted_names, schema)
        )
    )
    parsed_df = evaluate_once(
        with_json_fields(df, json_col, schema), "_names", F.json_object_keys(json_col)
    ).withColumns(
        {
            "_unfilled": F.array_except("_names", parsed_keys),
            IS_CORRUPT: F.expr(
                f"NOT coalesce({IS_OBJECT} AND size(array_distinct(_names)) = size(_names), false)"
            ),
        }
    )
    # On most lines every key populates a column, so this second parse is skipped.
    mismatched_fields = F.map_filter(
        F.map_from_entries(parse_raw_entries(json_col)),
        lambda key, value: value.isNotNull() & F.array_contains("_unfilled", key),
    )
    rescued_map = (
        F.when(F.col(IS_CORRUPT), F.create_map(F.lit(CORRUPT_RECORD), json_col))
        .when(F.size("_unfilled") > 0, mismatched_fields)
        .otherwise(F.create_map())
    )
    field_exprs = {
        field.name: F.expr(f"if({IS_CORRUPT}, NULL, {name})")
        for name, field in zip(quoted_names, schema)
    }
    return (
        evaluate_once(parsed_df, RESCUED, rescued_map)
        .withColumns(field_exprs)
        .drop(IS_OBJECT, "_names", "_unfilled")
    )


def with_rescued_data(parsed_df: DataFrame) -> DataFrame:
    """Serialize ``_rescued`` for storage as ``_rescued_data``: a JSON object, or null if nothing was rescued."""
    return parsed_df.withColumn(
        RESCUED_DATA, F.when(F.size(RESCUED) > 0, F.to_json(RESCUED))
    ).drop(RESCUED, IS_CORRUPT)


def is_corrupt_record() -> Column:
    """Return a predicate that is true where a stored row's ``_rescued_data`` holds a corrupt record."""
    return F.coalesce(
        F.col(RESCUED_DATA).startswith(f'{{"{CORRUPT_RECORD}":'), F.lit(False)
    )
