"""Text column expressions, and helpers for passing input columns through an operator without name collisions."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from siltline.functions.columns import as_column, struct_of, quoted

WORD = r"[^\x20\x09-\x0D]+"
_PAYLOAD_COLUMN = "carried"


def sanitize_text(text: Column | str) -> Column:
    """Convert text to valid UTF-8, replacing null with an empty string."""
    return F.make_valid_utf8(F.coalesce(as_column(text).cast("string"), F.lit("")))


def lower_ascii(text: Column | str) -> Column:
    """Lowercase only the letters A-Z. Pure ASCII text uses ``lower``, which is equivalent and much faster."""
    is_ascii = F.octet_length(text) == F.length(text)
    return F.when(is_ascii, F.lower(text)).otherwise(
        F.translate(text, ascii_uppercase, ascii_lowercase)
    )


def word_count(text: Column | str) -> Column:
    """Count words separated by ASCII whitespace. Return 0 for null."""
    return F.regexp_count(sanitize_text(text), F.lit(WORD)).cast("bigint")


def let(value: Column, func: Callable[[Column], Column]) -> Column:
    """Apply ``func`` to ``value``, evaluating ``value`` only once however often it is referenced."""
    return F.transform(F.array(value), lambda x: func(x))[0]


def pack_payload(
    df: DataFrame, subset: Sequence[str] | None = None, **working_columns: Column
) -> DataFrame:
    """Pack all columns, or a ``subset``, into a struct alongside ``working_columns`` to avoid name collisions."""
    payload = struct_of(df.columns if subset is None else subset).alias(_PAYLOAD_COLUMN)
    return df.select(
        payload, *(column.alias(name) for name, column in working_columns.items())
    )


def release(df: DataFrame, *output_columns: str) -> DataFrame:
    """Unpack the :func:`pack_payload` struct and append ``output_columns``, replacing columns of the same name."""
    payload_columns = [
        name
        for name in df.schema[_PAYLOAD_COLUMN].dataType.names
        if name.lower() not in output_columns
    ]
    return df.select(
        *(f"{_PAYLOAD_COLUMN}.{quoted(name)}" for name in payload_columns),
        *output_columns,
    )
