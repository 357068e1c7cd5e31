"""Spatial and temporal reports built from the latest valid record for each event."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from siltline.operators.dedup import top_per_key
from siltline.operators.joins import join_skewed
from siltline.operators.proximity import (
    ProximityThreshold,
    cluster_by_proximity,
    close_pairs,
    with_coordinates,
)
from siltline.plans.quakes.events import (
    has_valid_magnitude,
    has_valid_coordinates,
    staged_events,
)
from siltline.sources.catalog import Namespace
from siltline.sources.datasets import load
from siltline.sources.records import from_records
from siltline.sources.workspace import materialize

# Event times are in milliseconds.
DUPLICATE_THRESHOLD = ProximityThreshold(km=50, time=60_000)
AFTERSHOCK_THRESHOLD = ProximityThreshold(km=25, time=86_400_000)


def region_rollup(bronze: DataFrame) -> DataFrame:
    """Aggregate events by region and magnitude band, with a subtotal per region and a grand total."""
    region = F.nullif(F.trim(F.substring_index("place", ",", -1)), F.lit(""))
    events = (
        staged_events(bronze, ["magnitude", "place", "tsunami_flag"])
        .filter(has_valid_magnitude())
        .select(
            F.coalesce(region, F.lit("unknown")).alias("region_name"),
            F.floor("magnitude").cast("int").alias("band"),
            "magnitude",
            "tsunami_flag",
        )
    )
    # A rollup over empty input has no grand total, so add an all-null row, which does not affect the aggregates.
    null_row = from_records(
        bronze.sparkSession, [(None,) * len(events.columns)], events.schema
    )
    totals = (
        events.union(null_row)
        .rollup("region_name", "band")
        .agg(
            F.expr(
                "CASE grouping_id() WHEN 0 THEN 'band' WHEN 1 THEN 'region' ELSE 'total' END AS grain"
            ),
            F.count("magnitude").alias("event_count"),
            F.count_if(F.col("tsunami_flag") == 1).alias("tsunami_count"),
            F.avg("magnitude").alias("avg_magnitude"),
            F.max("magnitude").alias("max_magnitude"),
        )
    )
    return totals.filter("event_count > 0 OR grain = 'total'").select(
        "grain", *totals.drop("grain").columns
    )


def get_strongest_per_cell(
    bronze: DataFrame, cell_degrees: int = 10, top_n: int = 3
) -> DataFrame:
    """Return the ``top_n`` events by magnitude in each grid cell, with the cell's event count."""
    cell_columns = {
        name: F.expr(
            f"int(floor(floor({coordinate}) / {cell_degrees}) * {cell_degrees})"
        )
        for name, coordinate in (("cell_lat", "latitude"), ("cell_lon", "longitude"))
    }
    events = staged_events(bronze, ["magnitude", "latitude", "longitude"])
    binned = events.filter(has_valid_magnitude() & has_valid_coordinates()).withColumns(
        cell_columns
    )
    cell_counts = binned.groupBy(*cell_columns).agg(F.count("*").alias("cell_events"))
    strongest = top_per_key(
        binned, list(cell_columns), [F.desc("magnitude"), "event_id"], top_n, "rank_no"
    )
    return strongest.join(cell_counts, list(cell_columns)).select(
        *cell_columns, "rank_no", "event_id", "magnitude", "cell_events"
    )


def find_near_duplicate_events(
    bronze: DataFrame, threshold: ProximityThreshold = DUPLICATE_THRESHOLD
) -> DataFrame:
    """Return pairs of events close enough in space and time to be the same earthquake under different IDs."""
    pairs = close_pairs(_get_epicentres(bronze), "event_id", threshold)
    return pairs.toDF("first_event_id", "second_event_id", "gap_ms", "distance_km")


def cluster_aftershock_sequences(
    bronze: DataFrame, threshold: ProximityThreshold = AFTERSHOCK_THRESHOLD
) -> DataFrame:
    """Assign each event to an aftershock sequence and identify that sequence's main shock.

    A sequence is a connected component in which events are linked if they are within ``threshold`` of each other.
    """
    main_shock_order = F.when(
        has_valid_magnitude(), F.struct(-F.col("magnitude"), "event_id")
    )
    clustered = cluster_by_proximity(_get_epicentres(bronze, "magnitude"), threshold)
    events = materialize(clustered.select("event_id", "magnitude", "component"))
    sequences = events.groupBy("component").agg(
        F.min("event_id").alias("sequence_id"),
        F.count("*").alias("sequence_size"),
        F.min_by("event_id", main_shock_order).alias("main_event_id"),
    )
    return join_skewed(events.drop("magnitude"), sequences, ["component"]).drop(
        "component"
    )


def quakes_region_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the rollup by region and magnitude band to a catalog table, and read it back by name."""
    rollup = region_rollup(load(spark, data_dir, "quake_bronze"))
    return Namespace.scratch(spark, "quakes").overwrite("region_rollup", rollup)


def quakes_strongest_per_cell(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three strongest events in each ten-degree grid cell."""
    return get_strongest_per_cell(load(spark, data_dir, "quake_bronze"))


def quakes_twin_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return earthquakes reported under two IDs, which key-based deduplication cannot detect."""
    return find_near_duplicate_events(load(spark, data_dir, "quake_bronze"))


def quakes_sequence_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each event with its aftershock sequence."""
    return cluster_aftershock_sequences(load(spark, data_dir, "quake_bronze"))


def _get_epicentres(bronze: DataFrame, *extra_columns: str) -> DataFrame:
    coordinate_columns = ["latitude", "longitude", "event_time"]
    events = staged_events(bronze, [*coordinate_columns, *extra_columns]).filter(
        has_valid_coordinates() & F.isnotnull("event_time")
    )
    return with_coordinates(events, *coordinate_columns).drop(*coordinate_columns)
