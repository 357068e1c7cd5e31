"""Strict parsing of JSON string columns.

Spark's parser is lenient by default and stops after the first complete value. Here, single quotes, NaN, truncated
input and trailing content all invalidate a document, while a type mismatch in one field leaves the others intact.
"""

from __future__ import annotations

from collections.abc import Callable
from uuid import uuid4

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    MapType,
    StringType,
    StructField,
    StructType,
    VariantType,
)

from siltline.functions.columns import as_column, evaluate_once, array_index_of, quoted
from siltline.sources.records import as_schema

IS_OBJECT = "_is_object"
STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

_STRING_PATTERN = r'"(?:[^"\\]++|\\.)*+"'
_NUMBER_PATTERN = r"[\d-][\d.eE+-]*+"
# Matches a closing bracket, or a scalar or opening bracket with its preceding key, if any.
_TOKEN_PATTERN = rf'[}}\]]|(?:{_STRING_PATTERN}\s*+:\s*+)?(?:{_STRING_PATTERN}|[{{\[]|[^\s,:"{{}}\[\]]++)'
_STRING_PREFIX = "_"
# This name lacks the string prefix, so no prefixed key can collide with the corrupt record column.
_NO_CORRUPT_RECORD_OPTIONS = {"columnNameOfCorruptRecord": "none"}
# Key of the envelope's last field, randomized so that a payload cannot spoof it.
_ENVELOPE_SENTINEL = f"seal_{uuid4().hex}"


def source_name(field: StructField) -> str:
    """Return the field's name in the source payload, defaulting to its column name."""
    return field.metadata.get("source", field.name)


def make_mapped_field(column: str, data_type: DataType, source: str) -> StructField:
    """Create a schema field that maps the payload field ``source`` to ``column``."""
    return StructField(column, data_type, metadata={"source": source})


def with_json_fields(
    df: DataFrame,
    text: Column | str,
    schema: StructType | str,
    any_as_text: bool = False,
) -> DataFrame:
    """Parse a JSON object and add one column per schema field, plus an ``_is_object`` flag.

    Missing fields and type mismatches yield null. With ``any_as_text``, string columns instead accept any JSON
    value as text. Field names are case-sensitive.
    """
    schema = as_schema(schema)
    fields = F.inline(F.array("_json")).alias(*schema.names, "_fault")
    parsed_df = evaluate_once(df, "_json", _parse_object(text, schema))
    parsed_df = parsed_df.select(
        "*", F.isnotnull("_json").alias(IS_OBJECT), fields
    ).drop("_json", "_fault")
    if any_as_text:
        return parsed_df

    # Spark coerces any value in a string field to text. Only values that resemble other JSON need a second parse.
    prefixed_json = _prefix_strings(text)
    json_like_pattern = F.lit(rf'\A(?:[\[{{"]|(?:true|false|{_NUMBER_PATTERN})\z)')

    def nullify_non_string(field: StructField) -> Column:
        value = F.expr(quoted(field.name))
        prefixed_name = _STRING_PREFIX + source_name(field)
        prefixed_value = F.from_json(
            prefixed_json,
            StructType().add(prefixed_name, StringType()),
            _NO_CORRUPT_RECORD_OPTIONS,
        )[prefixed_name]
        return F.when(~F.rlike(value, json_like_pattern), value).when(
            prefixed_value.startswith(_STRING_PREFIX), value
        )

    return parsed_df.withColumns(
        {
            field.name: nullify_non_string(field)
            for field in schema
            if field.dataType == StringType()
        }
    )


def parse_json_objects(
    df: DataFrame,
    text: Column | str,
    schema: StructType | str,
    any_as_text: bool = False,
) -> DataFrame:
    """Filter to rows whose text is a JSON object and add its fields as in :func:`with_json_fields`."""
    return (
        with_json_fields(df, text, schema, any_as_text)
        .filter(IS_OBJECT)
        .drop(IS_OBJECT)
    )


def parse_string_map(text: Column | str) -> Column:
    """Parse a JSON object into a map of strings, preserving duplicate keys. Return null for any other input."""
    return _parse_whole(text, MapType(StringType(), StringType()))


def parse_variant_entries(text: Column | str) -> Column:
    """Return :func:`parse_string_map` entries with variant values. Nested duplicate keys keep their last value."""
    fallback_entries = F.zip_with(
        F.map_entries(parse_string_map(text)),
        F.map_values(parse_string_map(_prefix_strings(text))),
        lambda entry, marked: F.struct(
            entry["key"].alias("key"),
            _to_variant(entry["value"], marked).alias("value"),
        ),
    )
    return F.coalesce(
        F.map_entries(_parse_whole(text, MapType(StringType(), VariantType()))),
        fallback_entries,
    )


def parse_raw_entries(text: Column | str) -> Column:
    """Return :func:`parse_string_map` entries, preserving numeric literals such as ``1.50`` and ``1e3`` verbatim.

    Spark normalizes all numbers except plain integers, so the originals are recovered by quoting them and reparsing.
    """
    quoted_numbers = F.regexp_replace(
        text, rf'\G((?:[^"\d-]++|{_STRING_PATTERN})*+)({_NUMBER_PATTERN})', '$1"$2"'
    )

    def restore_numeric_literals(entries: Column) -> Column:
        needs_reparse = F.exists(
            entries, lambda entry: entry["value"].rlike(r'\A(?:-?\d+\.\d|0\z|")')
        )
        raw_entries = F.zip_with(
            entries,
            F.map_entries(parse_string_map(quoted_numbers)),
            lambda parsed, raw: F.when(
                parsed["value"].rlike(r"\A[\[{]"), parsed
            ).otherwise(raw),
        )
        return F.when(needs_reparse, raw_entries).otherwise(entries)

    return _evaluate_once(
        F.map_entries(parse_string_map(text)), restore_numeric_literals
    )


def elements(text: Column | str, within: str | None = None) -> Column:
    """Parse a JSON array into an array of variants. Return null for any other input.

    ``within`` names the field of a top-level object that holds the array. Duplicate keys at any depth keep
    their last value.
    """
    prefixed_elements = _parse_array(
        _prefix_strings(text), StringType(), within and _STRING_PREFIX + within
    )
    fallback_elements = F.zip_with(
        _parse_array(text, StringType(), within), prefixed_elements, _to_variant
    )
    return F.coalesce(_parse_array(text, VariantType(), within), fallback_elements)


def is_object(text: Column | str) -> Column:
    """Check whether the text is exactly one complete JSON object."""
    return _parse_whole(text, StructType()).isNotNull()


def is_array(text: Column | str, within: str | None = None) -> Column:
    """Check whether the text is exactly one complete JSON array, or an object whose ``within`` field is an array."""
    return _parse_array(text, StringType(), within).isNotNull()


def _prefix_strings(text: Column | str) -> Column:
    """Prefix every key and string value to distinguish JSON strings from other values coerced to text."""
    return F.regexp_replace(text, f'"({_STRING_PATTERN[1:]})', f'"{_STRING_PREFIX}$1')


def _to_variant(text: Column, marked: Column) -> Column:
    """Convert a value parsed as text to a variant. Variants reject duplicate keys, so keep each key's last value."""
    parsed = F.coalesce(
        F.try_parse_json(text), F.try_parse_json(_deduplicate_json_keys(text))
    )
    return F.when(
        marked.startswith(_STRING_PREFIX), text.try_cast("variant")
    ).otherwise(parsed)


def _deduplicate_json_keys(text: Column) -> Column:
    """Deduplicate object keys in valid JSON, keeping the last value for each key.

    Tokens are pushed onto a stack, and each closing bracket collapses its container into one serialized entry.
    """

    def make_entry(key: Column, fragment: Column, is_open: Column) -> Column:
        return F.array(
            F.struct(
                key.alias("name"), fragment.alias("text"), is_open.alias("is_open")
            )
        )

    def close_container(stack: Column, bracket: Column, member_count: Column) -> Column:
        opening_entry = stack[member_count]
        members = F.slice(stack, 1, member_count)
        deduplicated = F.filter(
            members,
            lambda member, i: F.coalesce(
                array_index_of(stack["name"], member["name"]), i
            )
            == i,
        )
        serialized = F.concat(
            opening_entry["text"],
            F.array_join(F.reverse(deduplicated["text"]), ","),
            bracket,
        )
        return F.concat(
            make_entry(opening_entry["name"], serialized, F.lit(False)),
            F.slice(stack, member_count + 2, F.size(stack)),
        )

    def process_token(stack: Column, token: Column) -> Column:
        key = F.try_parse_json(
            F.regexp_extract(token, rf"\A({_STRING_PATTERN})\s*:", 1)
        ).cast("string")
        closed = _evaluate_once(
            array_index_of(stack["is_open"], F.lit(True)),
            lambda member_count: close_container(stack, token, member_count),
        )
        pushed = F.concat(
            make_entry(key, token, F.right(token, F.lit(1)).isin("{", "[")), stack
        )
        return F.when(token.isin("}", "]"), closed).otherwise(pushed)

    empty_stack = F.array().cast(
        "array<struct<name: string, text: string, is_open: boolean>>"
    )
    return F.get(
        F.aggregate(
            F.regexp_extract_all(text, F.lit(_TOKEN_PATTERN), 0),
            empty_stack,
            process_token,
        ),
        0,
    )["text"]


def _parse_array(
    text: Column | str, element_type: DataType, within: str | None
) -> Column:
    if within is None:
        return _parse_whole(text, ArrayType(element_type))
    return _parse_whole(text, StructType().add(within, ArrayType(element_type)))[within]


def _parse_object(text: Column | str, schema: StructType) -> Column:
    """Return a struct of the schema's fields plus a corrupt record field, or null unless the text is one JSON object.

    Spark continues after errors within a field and ignores content after the closing brace. A document therefore
    needs a second, slower validation unless it parsed cleanly and its only closing brace is its last character.
    """
    source_schema = StructType(
        [StructField(source_name(field), field.dataType) for field in schema]
    )
    corrupt_record_column = "_" * (1 + max(map(len, source_schema.names), default=0))
    options = {
        **STRICT_JSON_OPTIONS,
        "columnNameOfCorruptRecord": corrupt_record_column,
    }

    def parse(document: Column) -> Column:
        is_flat = F.octet_length(
            F.substring_index(document, "}", 1)
        ) + 1 == F.octet_length(document)
        return _evaluate_once(
            F.from_json(
                document,
                source_schema.add(corrupt_record_column, StringType()),
                options,
            ),
            lambda record: F.when(
                (is_flat & record[corrupt_record_column].isNull())
                | is_object(document),
                record,
            ),
        )

    return _evaluate_once(as_column(text), parse)


def _parse_whole(text: Column | str, data_type: DataType) -> Column:
    """Parse exactly one JSON value, wrapping it in a two-field envelope to detect truncation or trailing content."""
    envelope = F.concat(
        F.lit('{"values":['), text, F.lit(f'],"{_ENVELOPE_SENTINEL}":true}}')
    )
    schema = (
        StructType()
        .add("values", ArrayType(data_type))
        .add(_ENVELOPE_SENTINEL, BooleanType())
    )
    # The text can inject an envelope field only if a key follows a closing bracket, so count keys only in that case.
    has_no_extra_fields = F.when(
        as_column(text).rlike(r'\]\s*,\s*"'), F.size(F.json_object_keys(envelope)) == 2
    )

    def extract_single_value(parsed: Column) -> Column:
        is_valid = (
            parsed[_ENVELOPE_SENTINEL]
            & (F.size(parsed["values"]) == 1)
            & has_no_extra_fields.otherwise(True)
        )
        return F.when(is_valid, F.get(parsed["values"], 0))

    return _evaluate_once(
        F.from_json(envelope, schema, STRICT_JSON_OPTIONS), extract_single_value
    )


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Apply ``func`` to ``value``, evaluating ``value`` once regardless of how often ``func`` references it."""
    return F.get(F.transform(F.array(value), func), 0)
