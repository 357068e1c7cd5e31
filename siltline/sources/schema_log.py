"""A versioned, append-only schema that is persisted between runs."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructField, StructType

from siltline.sources.filesystem import Location


class SchemaMismatchError(ValueError):
    """Raised when incoming columns or types do not match the target table's schema."""


def require_same_types(
    stored_schema: StructType, incoming_fields: Collection[StructField]
) -> None:
    """Raise ``SchemaMismatchError`` if an incoming column is already stored with a different type."""
    stored_types = {
        field.name.lower(): field.dataType.simpleString() for field in stored_schema
    }
    for field in incoming_fields:
        actual = field.dataType.simpleString()
        if (expected := stored_types.get(field.name.lower(), actual)) != actual:
            raise SchemaMismatchError(
                f"column {field.name!r} is stored as {expected}, not {actual}"
            )


def get_added_fields(
    stored_schema: StructType, incoming_fields: Collection[StructField]
) -> list[StructField]:
    """Return the fields missing from the stored schema, made nullable. Existing fields must keep their types."""
    require_same_types(stored_schema, incoming_fields)
    stored_names = {name.lower() for name in stored_schema.names}
    return (
        StructType(
            [
                field
                for field in incoming_fields
                if field.name.lower() not in stored_names
            ]
        )
        .toNullable()
        .fields
    )


def conform_to_schema(df: DataFrame, stored_schema: StructType) -> DataFrame:
    """Align a DataFrame to a table's schema, filling missing columns with nulls. Reject new columns and type changes."""
    if added_fields := get_added_fields(stored_schema, df.schema):
        raise SchemaMismatchError(
            f"the table has no column {', '.join(repr(field.name) for field in added_fields)}"
        )
    return df.to(stored_schema)


class SchemaLog:
    """Schema history, stored as a folder with one JSON file per version."""

    def __init__(self, spark: SparkSession, path: str):
        self._folder = Location(spark, path)

    def versions(self) -> list[StructType]:
        """Return all saved schema versions, oldest first."""
        return [self._read(file_name) for file_name in self._file_names()]

    def latest(self) -> StructType:
        """Return the latest schema, or an empty schema if none has been saved."""
        file_names = self._file_names()
        return self._read(file_names[-1]) if file_names else StructType()

    def extend(self, fields: Collection[StructField]) -> StructType:
        """Append any new fields and return the full schema. A version is saved only if the schema changed."""
        schema = self.latest()
        if added_fields := get_added_fields(schema, fields):
            schema = StructType([*schema, *added_fields])
            (self._folder / f"{len(self._file_names()) + 1:08d}.json").publish_json(
                schema.jsonValue()
            )
        return schema

    def _file_names(self) -> list[str]:
        return [name for name in self._folder.names() if name.endswith(".json")]

    def _read(self, file_name: str) -> StructType:
        return StructType.fromJson((self._folder / file_name).read_json())
