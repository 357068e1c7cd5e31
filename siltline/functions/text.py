"""Strict string parsers that return null for input that does not exactly match the expected format."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from siltline.functions.columns import as_column


def is_blank(text: Column | str) -> Column:
    """Check whether the text is empty or contains only whitespace."""
    return ~as_column(text).rlike(r"\S")


def is_plain_decimal(text: Column | str) -> Column:
    """Check whether the text consists of digits with an optional minus sign and an optional fractional part."""
    return as_column(text).rlike(r"\A-?[0-9]+(\.[0-9]+)?\z")


def plain_decimal(text: Column | str) -> Column:
    """Parse a plain decimal as a double. Unlike a cast, this rejects padding, exponents, NaN and Infinity."""
    return F.when(is_plain_decimal(text), as_column(text).try_cast("double"))


def parse_grouped_integer(text: Column | str, max_digits: int) -> Column:
    """Parse a non-negative integer of up to ``max_digits`` digits, ignoring comma separators as in ``1,204``."""
    digits = F.replace(text, F.lit(","))
    return F.when(
        digits.rlike(rf"\A[0-9]{{1,{max_digits}}}\z"), digits.try_cast("bigint")
    )


def percentage(text: Column | str) -> Column:
    """Parse a string of digits as an integer percentage from 0 to 100."""
    text = as_column(text)
    return F.when(text.rlike(r"\A0*(100|[0-9]{1,2})\z"), text.try_cast("int"))


def first_number(text: Column | str) -> Column:
    """Extract the first integer, e.g. 17 from ``=17`` or 601 from ``601-610``; null if it exceeds nine digits."""
    digits = F.regexp_extract(text, "[0-9]+", 0)
    return F.when(F.length(digits) <= 9, digits.try_cast("int"))


def comma_pieces(text: Column | str) -> Column:
    """Split a comma-separated string into distinct, non-empty values with surrounding spaces trimmed."""
    return F.array_distinct(F.array_remove(F.split(F.trim(text), " *, *"), ""))
