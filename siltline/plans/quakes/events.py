"""Schemas, validation rules and deduplication for seismic event reports."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import UTC, date, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StringType, StructField, StructType

from siltline.functions.times import utc_day
from siltline.operators.dedup import latest_per_key
from siltline.operators.migration import Migration
from siltline.operators.quality import Constraint
from siltline.operators.rescue import RESCUED_DATA
from siltline.sources.json_text import make_mapped_field

# Queries use a fixed clock so that their results are reproducible. Job entry points accept any clock.
QUERY_CLOCK = datetime(2026, 3, 15, tzinfo=UTC)

RISK_SCORE = "aftershock_risk_score"
SENSOR_DATA = "unauthorized_sensor_data"

# Schemas of a landed report: the nine original fields, extended first by an approved field, then an unapproved one.
EVENT_SCHEMA = StructType(
    [
        StructField("event_id", StringType()),
        StructField("title", StringType()),
        StructField("magnitude", DoubleType()),
        StructField("place", StringType()),
        StructField("event_time", LongType()),
        StructField("longitude", DoubleType()),
        StructField("latitude", DoubleType()),
        StructField("depth_km", DoubleType()),
        StructField("tsunami_flag", LongType()),
    ]
)
APPROVED_SCHEMA = StructType(
    [
        *EVENT_SCHEMA,
        make_mapped_field(RISK_SCORE, DoubleType(), "AFTERSHOCK_RISK_SCORE"),
    ]
)
KNOWN_SCHEMA = StructType(
    [
        *APPROVED_SCHEMA,
        make_mapped_field(SENSOR_DATA, StringType(), "UNAUTHORIZED_SENSOR_DATA"),
    ]
)

EVENT_KEY = ["event_id"]
SEQUENCE_COLUMNS = ["event_time"]
REPORT_ORDER = ["event_time", "arrival_id"]
TRACKED_COLUMNS = ["magnitude", "depth_km", "event_time"]
LINEAGE_COLUMNS = ["_ingested_at", "_source_file"]
CLUSTER_BY = ["event_id", "event_time"]

SILVER_MIGRATION = Migration(renames={"place": "location_name"}, drops=["_row_num"])
MAGNITUDE_RANGE = Constraint(
    "check_magnitude_range", "magnitude IS NULL OR magnitude BETWEEN 0 AND 10"
)

EVENT_FIELDS = EVENT_SCHEMA.names
MIGRATED_FIELDS = [SILVER_MIGRATION.renames.get(name, name) for name in EVENT_FIELDS]


def is_clean() -> Column:
    """Return a predicate matching bronze rows with a non-null key and no rescued data."""
    return F.isnotnull("event_id") & F.isnull(RESCUED_DATA)


def has_valid_magnitude() -> Column:
    return F.col("magnitude").between(0, 10)


def has_valid_coordinates() -> Column:
    return F.expr("latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180")


def load_day() -> Column:
    """Return the UTC ingestion date, which identifies a bronze row's load."""
    return utc_day("_ingested_at").alias("load_day")


def count_rows_by_load(bronze: DataFrame) -> dict[date, int]:
    """Return the row count of each load in date order. Collecting is safe, as there is at most one load per day."""
    return dict(sorted(bronze.groupBy(load_day()).count().collect()))


def contract_violations() -> dict[str, Column]:
    """Return the predicates that detect data contract violations in bronze rows, keyed by violation name."""
    return {
        "rescued": F.isnotnull(RESCUED_DATA),
        "unapproved": F.isnotnull(SENSOR_DATA),
    }


def staged_events(
    bronze: DataFrame, columns: Sequence[str], per: Sequence[str] = ()
) -> DataFrame:
    """Select ``columns`` from each event's latest clean report, optionally within groups defined by ``per``.

    Rescued rows are filtered out before deduplication, so a newer corrupt report never replaces an older clean one.
    """
    keys = [*per, *EVENT_KEY]
    clean_reports = bronze.filter(is_clean()).select(
        *dict.fromkeys([*keys, *columns, *REPORT_ORDER])
    )
    return latest_per_key(clean_reports, keys, REPORT_ORDER).select(
        *dict.fromkeys([*keys, *columns])
    )
