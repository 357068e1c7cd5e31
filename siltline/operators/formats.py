"""Parse raw landed text into table rows, with additive schema evolution.

Columns are never dropped and their types never change. Each field records its source name from the payload, because
the column name may have to differ.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Callable, Collection, Iterable, Mapping
from dataclasses import dataclass, field
from itertools import count

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
)

from siltline.functions.columns import (
    array_literal,
    evaluate_once,
    array_index_of,
    quoted,
)
from siltline.functions.text import is_blank, is_plain_decimal
from siltline.operators.inference import (
    csv_column_types,
    csv_header_counts,
    json_field_tallies,
    majority_type,
)
from siltline.operators.joins import join_skewed
from siltline.operators.rescue import (
    CORRUPT_RECORD,
    IS_CORRUPT,
    RESCUED,
    parse_with_rescue,
    with_rescued_data,
)
from siltline.sources.csv_text import (
    cell,
    parse_csv_records,
    extract_file_headers,
    get_header_names,
    split_cells,
    with_line_order,
)
from siltline.sources.json_text import parse_raw_entries, source_name, make_mapped_field
from siltline.sources.schema_log import get_added_fields
from siltline.sources.workspace import materialize

_TYPES = {
    "string": StringType(),
    "long": LongType(),
    "double": DoubleType(),
    "boolean": BooleanType(),
}
# Column names reserved for internal use by parsing and storage.
_RESERVED_COLUMNS = {
    *(
        "_batch_id",
        "_partition",
        "_metadata",
        "_rescued",
        "_rescued_data",
        "_is_corrupt",
    ),
    *(
        "_is_object",
        "_json",
        "_fault",
        "_names",
        "_unfilled",
        "_entries",
        "_values",
        "_texts",
    ),
    *("header", "cells", "line_no"),
}

# Building expressions takes longer than running them on a small batch, so a step builds them once and reuses them.
Step = Callable[[DataFrame], DataFrame]
SinglePass = Callable[[DataFrame, Observation], DataFrame]


class TextFormat(ABC):
    def prepare(self, df: DataFrame) -> DataFrame:
        """Apply any preprocessing shared by schema discovery and parsing, so that callers can cache the result."""
        return df

    @abstractmethod
    def discover(self, df: DataFrame, schema: StructType) -> list[StructField]:
        """Return the fields in the prepared DataFrame that are missing from ``schema``."""

    @abstractmethod
    def parse(self, df: DataFrame, schema: StructType) -> DataFrame:
        """Replace the raw text in the prepared DataFrame with the schema's columns."""

    def single_pass(self, schema: StructType) -> SinglePass | None:
        """Combine :meth:`prepare` and :meth:`parse`, or return None if new fields cannot be detected while parsing.

        The returned function observes two metrics: ``rows``, the row count, and ``unfamiliar``, the number of rows
        in which :meth:`discover` would find a new field.
        """
        return None


@dataclass(frozen=True)
class JsonLines(TextFormat):
    """Parse one JSON object per ``line_text`` into typed columns. Nonconforming values go to ``_rescued_data``.

    Fields in ``hints`` are always columns, and names that differ from a hint only by case are rescued. With
    ``evolve``, any other field is added as a column once it has a value. Its type is the majority type of its values,
    or string if ``infer_types`` is disabled.
    """

    hints: StructType = field(default_factory=StructType)
    infer_types: bool = True
    evolve: bool = True

    def discover(self, lines: DataFrame, schema: StructType) -> list[StructField]:
        hinted = get_added_fields(schema, self.hints)
        if not self.evolve:
            return hinted
        known_schema = StructType([*schema, *hinted])
        drifted_df = lines.filter(
            F.size(
                F.array_except(F.json_object_keys("line_text"), _known(known_schema))
            )
            > 0
        )
        matches_hint = F.lower("field_name").isin(
            [source_name(hint).lower() for hint in self.hints]
        )
        field_stats = json_field_tallies(drifted_df, "line_text").filter(
            (F.col("filled_count") > 0) & ~matches_hint
        )
        types = field_stats.select(
            "field_name", majority_type() if self.infer_types else F.lit("string")
        )
        return hinted + build_unique_fields(
            find_unknown_fields(types, known_schema),
            [*known_schema.names, *lines.columns],
        )

    def parse(self, lines: DataFrame, schema: StructType) -> DataFrame:
        parsed = parse_with_rescue(
            lines.filter(~is_blank("line_text")), "line_text", schema
        )
        return with_rescued_data(parsed).drop("line_text")


@dataclass(frozen=True)
class JsonDocuments(TextFormat):
    """Parse one JSON object per ``file_text``, with each top-level field as a string column.

    Strings are decoded and numbers keep their original formatting. Non-blank text that is not a JSON object is
    flagged with ``_is_corrupt`` and preserved in ``_rescued_data``. ``renames`` maps field names to column names.
    """

    renames: Mapping[str, str] = field(default_factory=dict)

    def prepare(self, files: DataFrame) -> DataFrame:
        return self._preparing()(files)

    def discover(self, documents: DataFrame, schema: StructType) -> list[StructField]:
        new_fields = find_unknown_fields(
            documents.select(F.explode("_names"), F.lit("string")).distinct(), schema
        )
        return build_unique_fields(
            new_fields, [*schema.names, *documents.columns], self.renames
        )

    def parse(self, documents: DataFrame, schema: StructType) -> DataFrame:
        return self._parsing(schema)(documents)

    def single_pass(self, schema: StructType) -> SinglePass:
        prepare = self._preparing()
        parse = self._parsing(schema)
        has_new_fields = F.size(F.array_except("_names", _known(schema))) > 0
        metrics = F.count("*").alias("rows"), F.count_if(has_new_fields).alias(
            "unfamiliar"
        )
        return lambda files, observation: parse(
            prepare(files).observe(observation, *metrics)
        )

    def _preparing(self) -> Step:
        # Reverse the entries so that lookups return the last occurrence of a duplicate key.
        entries = F.reverse(parse_raw_entries("file_text"))
        has_text = ~is_blank("file_text")
        corrupt_text = F.when(F.isnull("_names"), F.col("file_text"))

        def prepare(files: DataFrame) -> DataFrame:
            documents = evaluate_once(
                files.filter(has_text), "_entries", entries
            ).selectExpr(
                "*",
                "inline(array(struct(_entries.key AS _names, _entries.value AS _values)))",
            )
            return documents.withColumn("file_text", corrupt_text).drop("_entries")

        return prepare

    def _parsing(self, schema: StructType) -> Step:
        def get_last_value(name: Column) -> Column:
            return F.get("_values", array_index_of("_names", name))

        extra_fields = _build_value_map(
            F.array_except("_names", _known(schema)), get_last_value
        )
        is_corrupt = F.isnull("_names")
        rescued = F.when(
            is_corrupt, F.create_map(F.lit(CORRUPT_RECORD), "file_text")
        ).otherwise(extra_fields)
        with_text_columns = _make_text_columns_step(schema, get_last_value)

        def parse(documents: DataFrame) -> DataFrame:
            parsed = with_rescued_data(
                with_text_columns(documents).withColumn(RESCUED, rescued)
            )
            return parsed.withColumn(IS_CORRUPT, is_corrupt).drop(
                "file_text", "_names", "_values"
            )

        return parse


@dataclass(frozen=True)
class CsvFiles(TextFormat):
    """Parse one CSV file per ``file_text`` into one row per record and one column per header name.

    Columns are strings unless declared as ``long`` or ``double`` in ``hints``, or inferred as such by ``infer_types``.
    Values that do not match their column's type go to ``_rescued_data``. ``renames`` maps headers to column names.
    """

    hints: Mapping[str, str] = field(default_factory=dict)
    infer_types: bool = False
    renames: Mapping[str, str] = field(default_factory=dict)

    def discover(self, files: DataFrame, schema: StructType) -> list[StructField]:
        columns = self._names_and_types(files)
        known_names = set(map(source_name, schema))
        hinted = {
            name: type_name
            for name, type_name in self.hints.items()
            if name not in known_names
        }
        new_fields = hinted | {
            name: type_name
            for name, type_name in find_unknown_fields(columns, schema)
            if name not in hinted
        }
        return build_unique_fields(
            new_fields.items(), [*schema.names, *files.columns], self.renames
        )

    def parse(self, files: DataFrame, schema: StructType) -> DataFrame:
        numeric_cols = [column for column in schema if column.dataType != StringType()]
        raw_values = {column: F.col(quoted(column.name)) for column in numeric_cols}
        casts = {
            column.name: F.when(is_plain_decimal(raw), raw.try_cast(column.dataType))
            for column, raw in raw_values.items()
        }
        failed_casts = F.array(
            *(
                F.when(F.isnull(quoted(column.name)), source_name(column))
                for column in numeric_cols
            )
        )
        rescued_names = F.concat(
            F.array_except(get_header_names(), _known(schema)), failed_casts
        )
        typed_df = _make_text_columns_step(schema, cell)(
            self._records(files)
        ).withColumns(casts)
        records = typed_df.withColumn(RESCUED, _build_value_map(rescued_names, cell))
        return with_rescued_data(records).drop("header", "cells")

    def _names_and_types(self, files: DataFrame) -> DataFrame:
        if self.infer_types:
            return csv_column_types(files).select("column_name", "inferred_type")
        return csv_header_counts(files).select("column_name", F.lit("string"))

    def _records(self, files: DataFrame) -> DataFrame:
        return parse_csv_records(files)


@dataclass(frozen=True)
class CsvLines(CsvFiles):
    """A :class:`CsvFiles` variant that parses lines from ``LandingFolder.stream_splits`` to support any file size.

    Types must be declared rather than inferred, and records have no ``line_no``.
    """

    infer_types: bool = field(default=False, init=False)

    def prepare(self, lines: DataFrame) -> DataFrame:
        return with_line_order(lines)

    def _names_and_types(self, lines: DataFrame) -> DataFrame:
        return (
            extract_file_headers(lines)
            .select(F.explode(get_header_names()), F.lit("string"))
            .distinct()
        )

    def _records(self, lines: DataFrame) -> DataFrame:
        data_lines = join_skewed(
            lines, materialize(extract_file_headers(lines)), ["file_path"]
        ).filter("line_order != header_order")
        records = evaluate_once(data_lines, "cells", split_cells("line_text"))
        return records.drop("file_path", "line_text", "line_order", "header_order")


def parse_batch(df: DataFrame, text_format: TextFormat) -> DataFrame:
    """Parse a batch using a schema inferred from the union of its fields."""
    prepared = text_format.prepare(df)
    return text_format.parse(
        prepared, StructType(text_format.discover(prepared, StructType()))
    )


def get_payload_column(schema: StructType, source: str) -> Column:
    """Return the string column for a payload field, or a null literal if the field is not in the schema."""
    for column in schema:
        if source_name(column) == source:
            return F.col(quoted(column.name))
    return F.lit(None).cast("string")


def build_unique_fields(
    new_fields: Iterable[tuple[str, str]],
    existing_names: Collection[str],
    renames: Mapping[str, str] | None = None,
) -> list[StructField]:
    """Build schema fields from (source name, type name) pairs.

    Names that collide get a numeric suffix. The comparison is case-insensitive, as it is in Spark.
    """
    renames = renames or {}
    used_names = {
        name.lower()
        for name in (*existing_names, *renames.values(), *_RESERVED_COLUMNS, "")
    }
    columns = []
    for source, type_name in new_fields:
        # Spark substitutes ${...} anywhere in SQL text, even inside a quoted identifier.
        base_name = source.replace("${", "$_{")
        candidates = (
            base_name if suffix == 1 else f"{base_name}_{suffix}" for suffix in count(1)
        )
        name = renames.get(source) or next(
            candidate for candidate in candidates if candidate.lower() not in used_names
        )
        used_names.add(name.lower())
        columns.append(make_mapped_field(name, _TYPES[type_name], source))
    return columns


def find_unknown_fields(
    names_and_types: DataFrame, schema: StructType
) -> list[tuple[str, str]]:
    """Return sorted (name, type) pairs for the fields that are missing from ``schema``."""
    unknown = names_and_types.toDF("name", "type").filter(
        ~F.array_contains(_known(schema), F.col("name"))
    )
    return sorted(map(tuple, unknown.collect()))


def _known(schema: StructType) -> Column:
    return array_literal([source_name(column) for column in schema], "array<string>")


def _make_text_columns_step(
    schema: StructType, get_value: Callable[[Column], Column]
) -> Step:
    """Build a step that adds the schema's columns as strings.

    A single ``transform`` looks up all values, which keeps the query plan small for very wide tables.
    """
    values = F.transform(_known(schema), get_value)
    select_exprs = [
        f"_texts[{position}] AS {quoted(name)}"
        for position, name in enumerate(schema.names)
    ]
    return (
        lambda df: evaluate_once(df, "_texts", values)
        .selectExpr("*", *select_exprs)
        .drop("_texts")
    )


def _build_value_map(names: Column, get_value: Callable[[Column], Column]) -> Column:
    """Build a map from each name to its value, omitting null values."""
    non_null_names = F.filter(names, lambda name: get_value(name).isNotNull())
    return F.map_from_entries(
        F.transform(non_null_names, lambda name: F.struct(name, get_value(name)))
    )
