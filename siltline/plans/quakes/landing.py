"""Flatten captured GeoJSON responses into typed JSON Lines records in the landing zone."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from siltline.functions.variants import variant_to_map, get_typed_field
from siltline.plans.quakes.events import EVENT_SCHEMA
from siltline.sources.datasets import load
from siltline.sources.landing import overwrite_json_lines
from siltline.sources.responses import explode_response_elements
from siltline.sources.workspace import make_scratch_path

# JSON path of each event field within a GeoJSON feature.
FEATURE_PATHS = {
    "event_id": "$.id",
    "title": "$.properties.title",
    "magnitude": "$.properties.mag",
    "place": "$.properties.place",
    "event_time": "$.properties.time",
    "longitude": "$.geometry.coordinates[0]",
    "latitude": "$.geometry.coordinates[1]",
    "depth_km": "$.geometry.coordinates[2]",
    "tsunami_flag": "$.properties.tsunami",
}
# Default values for null fields in landed events.
LANDING_DEFAULTS = {"magnitude": 0.0, "tsunami_flag": 0}
# Lineage fields that link a landed event to its API request.
TRACE_FIELDS = ("request_id", "feature_no")


def flatten_features(responses: DataFrame) -> DataFrame:
    """Return one row per feature with its request metadata, ``feature_no`` and event fields.

    Fields that are missing or have the wrong type are null.
    """
    features = explode_response_elements(responses, within="features").filter(
        variant_to_map("element").isNotNull()
    )
    fields = (
        get_typed_field(
            "element", FEATURE_PATHS[field.name], field.dataType.typeName()
        ).alias(field.name)
        for field in EVENT_SCHEMA
    )
    return features.select(
        "request_id", "fetched_at", F.col("element_no").alias("feature_no"), *fields
    )


def land_snapshot(
    responses: DataFrame, batch_dir: str, max_features_per_document: int | None = None
) -> DataFrame:
    """Overwrite ``batch_dir`` with the events in ``responses`` as JSON Lines, and return the rows read back."""
    events = flatten_features(responses).drop("fetched_at").fillna(LANDING_DEFAULTS)
    if max_features_per_document is not None:
        events = events.filter(F.col("feature_no") < max_features_per_document)
    return overwrite_json_lines(events, batch_dir)


def quakes_land_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land every feature in the captured responses and return the landed rows."""
    return land_snapshot(
        load(spark, data_dir, "quake_responses"),
        f"{make_scratch_path(spark, 'quake-landing')}/batch_1",
    )
