"""Parse CSV text, stored as whole files in ``file_text`` or as lines in ``line_text``, using each file's header.

Spark's CSV source maps every file to a single header by position, so a file with reordered columns silently swaps
values. This module resolves each cell by name against its own file's header. Multiline records are not supported.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from siltline.functions.columns import as_column, evaluate_once, array_index_of

_QUOTED_CELL_PATTERN = r'"(?:[^"]++|"")*+"'


def split_cells(line: Column | str) -> Column:
    """Split a CSV line into unquoted cells, preserving whitespace."""
    line = as_column(line)

    def unquote(text: Column) -> Column:
        inner_text = F.substring(text, 2, F.length(text) - 2)
        return F.when(
            text.rlike(rf"\A{_QUOTED_CELL_PATTERN}\z"),
            F.replace(inner_text, F.lit('""'), F.lit('"')),
        ).otherwise(text)

    raw_cells = F.regexp_extract_all(
        F.concat(F.lit(","), line), F.lit(rf",({_QUOTED_CELL_PATTERN}(?=,|\z)|[^,]*+)")
    )
    return F.when(line.contains('"'), F.transform(raw_cells, unquote)).otherwise(
        F.split(line, ",")
    )


def split_lines(text: Column | str) -> Column:
    """Split file contents into lines, dropping empty lines and any leading byte-order mark (BOM)."""
    return F.array_remove(F.split(F.regexp_replace(text, "\\A\ufeff", ""), "\r?\n"), "")


def with_header(files_df: DataFrame) -> DataFrame:
    """Replace ``file_text`` with ``header`` (the cells of the first line) and ``lines`` (the remaining lines)."""
    header = F.coalesce(split_cells(F.get("lines", 0)), F.array())
    return (
        evaluate_once(files_df, "lines", split_lines("file_text"))
        .withColumns({"header": header, "lines": F.slice("lines", 2, F.size("lines"))})
        .drop("file_text")
    )


def with_line_order(lines_df: DataFrame) -> DataFrame:
    """Drop empty lines and replace ``split_start`` with ``line_order``, a sort key for the lines within a file."""
    sort_key = F.struct(
        "split_start", F.monotonically_increasing_id().alias("position")
    )
    return (
        lines_df.filter("line_text != ''")
        .withColumn("line_order", sort_key)
        .drop("split_start")
    )


def extract_file_headers(lines_df: DataFrame) -> DataFrame:
    """Return ``header`` and its sort key ``header_order`` per ``file_path``. Only one line per split is shuffled."""
    first_line = F.min_by("line_text", "line_order").alias("line_text")
    first_lines_df = lines_df.groupBy("file_path").agg(
        F.min("line_order").alias("header_order"), first_line
    )
    return first_lines_df.select(
        "file_path", "header_order", split_cells("line_text").alias("header")
    )


def get_header_names() -> Column:
    """Return the distinct, non-empty column names in ``header``, in order of first occurrence."""
    return F.array_remove(F.array_distinct("header"), "")


def parse_csv_records(files_df: DataFrame) -> DataFrame:
    """Explode files into one row per record, with ``header``, ``line_no``, ``cells`` and the file's other columns."""
    lines_df = with_header(files_df).select(
        "*", F.posexplode("lines").alias("line_no", "line")
    )
    return evaluate_once(lines_df, "cells", split_cells("line")).drop("lines", "line")


def cell(name: Column | str) -> Column:
    """Look up a cell by column name, returning null if it is empty or missing from the record or header."""
    return F.nullif(F.get("cells", array_index_of("header", F.lit(name))), F.lit(""))
