"""Strictly typed access to JSON variants. Spark's casts would coerce ``"7"``, ``7.9`` and ``true`` to integers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Maps each target column type to the variant types it accepts from parsed JSON.
JSON_TYPES = {
    "string": ("STRING",),
    "boolean": ("BOOLEAN",),
    "long": ("BIGINT",),
    "double": ("BIGINT", "DECIMAL", "DOUBLE"),
}


def variant_as_type(variant: Column, type_name: str) -> Column:
    """Convert a variant to ``string``, ``boolean``, ``long`` or ``double``, or null if its JSON type does not match."""
    is_compatible = F.substring_index(F.schema_of_variant(variant), "(", 1).isin(
        *JSON_TYPES[type_name]
    )
    return F.when(is_compatible, F.try_variant_get(variant, "$", type_name))


def get_typed_field(variant: Column | str, path: str, type_name: str) -> Column:
    """Extract the value at a path such as ``$.a[0]``, or null if it is missing or has a different type."""
    return variant_as_type(F.try_variant_get(variant, path, "variant"), type_name)


def get_text_field(variant: Column | str, path: str) -> Column:
    """Extract the value at a path as a string regardless of its type, so ``7`` and ``"7"`` compare equal."""
    return F.try_variant_get(variant, path, "string")


def variant_to_map(variant: Column | str) -> Column:
    """Convert a JSON object to a map of field names to variants. Return null for any other value."""
    return F.try_variant_get(variant, "$", "map<string,variant>")
