"""Shared fragments for the ``sql`` modules, which define each query's expected result in plain DuckDB SQL.

The reference SQL favours readability over scalability. The tests run it on the same tables and compare the results.
"""

from __future__ import annotations

PLAIN_DECIMAL = r"-?[0-9]+(\.[0-9]+)?"


def utc(timestamp: str) -> str:
    """Return SQL that converts ``timestamp`` to a UTC timestamp without a time zone."""
    return f"make_timestamp(epoch_us({timestamp}))"


def utc_day(timestamp: str) -> str:
    return f"CAST({utc(timestamp)} AS DATE)"


def json_object(text: str) -> str:
    """Return SQL that parses ``text`` as a JSON object, yielding null for anything else."""
    return f"CASE WHEN json_type(TRY_CAST({text} AS JSON)) = 'OBJECT' THEN TRY_CAST({text} AS JSON) END"


def json_string(path: str) -> str:
    """Return SQL that extracts the string at ``path`` in the ``doc`` column, yielding null for any other type."""
    return (
        f"CASE WHEN json_type(doc, '$.{path}') = 'VARCHAR' THEN doc ->> '$.{path}' END"
    )


def json_number(path: str) -> str:
    is_number = f"json_type(doc, '$.{path}') IN ('BIGINT', 'UBIGINT', 'DOUBLE')"
    return f"CASE WHEN {is_number} THEN TRY_CAST(doc ->> '$.{path}' AS DOUBLE) END"


def json_integer(path: str) -> str:
    is_integer = f"json_type(doc, '$.{path}') IN ('BIGINT', 'UBIGINT')"
    return f"CASE WHEN {is_integer} THEN TRY_CAST(doc ->> '$.{path}' AS BIGINT) END"


def plain_decimal(text: str, type_name: str = "DOUBLE") -> str:
    return f"CASE WHEN regexp_full_match({text}, '{PLAIN_DECIMAL}') THEN TRY_CAST({text} AS {type_name}) END"


def split_distinct_csv(text: str) -> str:
    return f"list_distinct([trim(piece, ' ') FOR piece IN string_split({text}, ',') IF trim(piece, ' ') <> ''])"


def response_objects(table: str, path: str = "$") -> str:
    """Return SQL that unnests the objects in each successful response's array into ``doc`` and ``element_no``."""
    return f"""
    SELECT * EXCLUDE (items) FROM (
        SELECT *, unnest(items) AS doc, CAST(generate_subscripts(items, 1) - 1 AS INT) AS element_no
        FROM (
            SELECT * EXCLUDE (body), json_extract(TRY_CAST(body AS JSON), '{path}[*]') AS items
            FROM {table} WHERE http_status = 200
        )
    ) WHERE json_type(doc) = 'OBJECT'"""


def csv_ctes(table: str) -> str:
    """Return the ``headers`` and ``records`` CTEs for a table of CSV files. Read a cell with :func:`csv_cell`."""
    return f"""
lines AS (
    SELECT file_name, modified_at, unnest(texts) AS line, generate_subscripts(texts, 1) AS line_no
    FROM (
        SELECT *, [text FOR text IN regexp_split_to_array(ltrim(file_text, chr(65279)),
            '\\r?\\n') IF text <> ''] AS texts
        FROM {table}
    )
),
split_lines AS (
    SELECT file_name, modified_at, line_no, [
        CASE WHEN cell LIKE '"%"' THEN replace(cell[2:-2], '""', '"') ELSE cell END
        FOR cell IN regexp_extract_all(',' || line, ',("(?:[^"]|"")*"|[^,]*)', 1)
    ] AS cells
    FROM lines
),
headers AS (SELECT file_name, modified_at, cells AS header FROM split_lines WHERE line_no = 1),
records AS (SELECT split_lines.*, header FROM split_lines JOIN headers USING (file_name) WHERE line_no > 1)"""


def csv_cell(column_name: str) -> str:
    return f"nullif(cells[list_position(header, '{column_name}')], '')"
