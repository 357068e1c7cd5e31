"""Data quality checks for the medallion layers and for each load."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from siltline.functions.columns import any_of
from siltline.operators.dedup import sample_per_key
from siltline.operators.joins import join_skewed
from siltline.operators.profile import profile_columns
from siltline.operators.rescue import RESCUED_DATA
from siltline.plans.quakes.events import (
    MAGNITUDE_RANGE,
    RISK_SCORE,
    SENSOR_DATA,
    contract_violations,
    is_clean,
    load_day,
    staged_events,
)
from siltline.sources.datasets import load
from siltline.sources.json_text import parse_string_map
from siltline.sources.snapshot_table import SnapshotTable
from siltline.sources.workspace import materialize, make_scratch_path

PROFILE_COLUMNS = ["magnitude", "longitude", "latitude", "depth_km", RISK_SCORE]

# Log2 of the HyperLogLog register count: 16 KB per sketch, for a standard error under 1%.
_SKETCH_PRECISION = 14


def compute_layer_metrics(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return one row of quality metrics per table. A metric is null if the table lacks the column it requires."""

    def compute_table_metrics(name: str, df: DataFrame) -> DataFrame:
        conditions = {
            "out_of_range_rows": ("magnitude", ~MAGNITUDE_RANGE.holds()),
            "rescued_rows": (RESCUED_DATA, F.isnotnull(RESCUED_DATA)),
            "active_rows": ("is_current", F.col("is_current")),
            "expired_rows": ("is_current", ~F.col("is_current")),
        }
        count_exprs = (
            (
                F.count_if(condition)
                if column in df.columns
                else F.lit(None).cast("bigint")
            ).alias(metric)
            for metric, (column, condition) in conditions.items()
        )
        row_count = F.coalesce(F.sum("row_count"), F.lit(0))
        return (
            df.groupBy("event_id")
            .agg(F.count("*").alias("row_count"), *count_exprs)
            .agg(
                F.lit(name).alias("table_name"),
                row_count.alias("row_count"),
                F.count("*").alias("distinct_keys"),
                (row_count == F.count("*")).alias("keys_unique"),
                F.min("event_id").alias("smallest_key"),
                *(
                    F.coalesce(
                        F.sum(metric), F.lit(0 if column in df.columns else None)
                    ).alias(metric)
                    for metric, (column, _) in conditions.items()
                ),
            )
        )

    return reduce(
        DataFrame.unionByName,
        (compute_table_metrics(name, df) for name, df in tables.items()),
    )


def score_quality_by_load(bronze: DataFrame) -> DataFrame:
    """Count duplicates, null keys, contract violations, new events and late rows per load.

    A row is late if an earlier load contains a newer clean report for the same event.
    """
    df = bronze.select("*", load_day())
    load_counts = df.groupBy("load_day").agg(
        F.count("*").alias("row_count"),
        (F.count("*") - F.count_distinct("arrival_id")).alias("repeated_rows"),
        F.count_if(F.isnull("event_id")).alias("null_key_rows"),
        F.count(RESCUED_DATA).alias("rescued_rows"),
        F.count(SENSOR_DATA).alias("unapproved_rows"),
        F.count_if(~MAGNITUDE_RANGE.holds()).alias("out_of_range_rows"),
        F.count_if(is_clean()).alias("clean_rows"),
    )

    # Pre-aggregate to one row per event and load so that frequently reported events do not skew the window.
    event_load_key = ["event_id", "load_day"]
    prior_loads_window = (
        Window.partitionBy("event_id")
        .orderBy("load_day")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    clean_reports = df.filter(is_clean()).select(*event_load_key, "event_time")
    event_load_stats = materialize(
        clean_reports.groupBy(*event_load_key)
        .agg(F.min("event_time").alias("oldest"), F.max("event_time").alias("newest"))
        .withColumn("known_time", F.max("newest").over(prior_loads_window))
        .withColumn("is_new", F.count("*").over(prior_loads_window) == 0)
    )
    new_event_counts = event_load_stats.groupBy("load_day").agg(
        F.count_if("is_new").alias("new_events")
    )
    late_event_loads = event_load_stats.filter("oldest < known_time").select(
        *event_load_key, "known_time"
    )
    late_row_counts = (
        join_skewed(
            clean_reports.groupBy(*clean_reports.columns).count(),
            late_event_loads,
            event_load_key,
        )
        .filter("event_time < known_time")
        .groupBy("load_day")
        .agg(F.sum("count").alias("late_rows"))
    )
    metrics = load_counts.join(new_event_counts, "load_day", "left").join(
        late_row_counts, "load_day", "left"
    )
    return metrics.fillna(0, ["new_events", "late_rows"])


def rescued_fields(bronze: DataFrame) -> DataFrame:
    """Count the affected rows and files per load and rescued field, with the minimum raw value as an example."""
    rescued_values = bronze.filter(F.isnotnull(RESCUED_DATA)).select(
        load_day(),
        "_source_file",
        F.explode(parse_string_map(RESCUED_DATA)).alias("field_name", "text"),
    )
    return rescued_values.groupBy("load_day", "field_name").agg(
        F.count("*").alias("rescued_values"),
        F.count_distinct("_source_file").alias("source_files"),
        F.min("text").alias("example"),
    )


def summarize_source_lineage(bronze: DataFrame) -> DataFrame:
    """Count each source file's rows, contract-violating rows, and events whose latest clean report it contains."""
    file_counts = bronze.groupBy("_source_file").agg(
        F.count("*").alias("row_count"),
        F.count_if(any_of(contract_violations().values())).alias("violating_rows"),
    )
    staged_counts = (
        staged_events(bronze, ["_source_file"])
        .groupBy("_source_file")
        .agg(F.count("*").alias("staged_events"))
    )
    return file_counts.join(staged_counts, "_source_file", "left").fillna(
        0, ["staged_events"]
    )


def sample_for_audit(
    bronze: DataFrame, sample_size: int = 10, seed: int = 0
) -> DataFrame:
    """Draw a reproducible stratified sample of each load's valid and violating rows, after deduplication."""
    stratum_key = ["load_day", "stratum"]
    stratum = (
        F.when(any_of(contract_violations().values()), "violating")
        .otherwise("valid")
        .alias("stratum")
    )
    audit_columns = ["arrival_id", "event_id", "magnitude"]
    distinct_rows = bronze.select(load_day(), stratum, *audit_columns).distinct()
    stratum_sizes = distinct_rows.groupBy(*stratum_key).agg(
        F.count("*").alias("stratum_rows")
    )
    sample = sample_per_key(distinct_rows, stratum_key, "arrival_id", sample_size, seed)
    return sample.join(stratum_sizes, stratum_key).select(
        *stratum_key, "pick_no", "stratum_rows", *audit_columns
    )


def store_event_sketches(bronze: DataFrame, sketch_table: SnapshotTable) -> None:
    """Upsert a HyperLogLog sketch of event IDs for each load in ``bronze``, preserving other loads' sketches."""
    sketches = bronze.groupBy(load_day()).agg(
        F.count("*").alias("row_count"),
        # Prefix each ID because hll_sketch_agg ignores empty strings.
        F.hll_sketch_agg(F.concat(F.lit("#"), "event_id"), _SKETCH_PRECISION).alias(
            "sketch"
        ),
    )
    if sketch_table.exists():
        sketches = materialize(sketches)
        sketches = sketches.unionByName(
            sketch_table.read().join(sketches, "load_day", "left_anti")
        )
    sketch_table.overwrite(sketches)


def estimate_distinct_events(sketches: DataFrame) -> DataFrame:
    """Estimate per-load and cumulative distinct event counts using only the stored sketches (one per day)."""
    cumulative_window = Window.orderBy("load_day").rowsBetween(
        Window.unboundedPreceding, 0
    )
    return sketches.select(
        "load_day",
        "row_count",
        F.hll_sketch_estimate("sketch").alias("approx_events"),
        F.hll_sketch_estimate(F.hll_union_agg("sketch").over(cumulative_window)).alias(
            "approx_events_to_date"
        ),
    )


def quakes_layer_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report key uniqueness and total, rescued, active, expired and out-of-range row counts for bronze and silver."""
    layers = ("quake_bronze", "quake_current", "quake_history")
    return compute_layer_metrics({name: load(spark, data_dir, name) for name in layers})


def quakes_quality_by_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute data quality metrics for each bronze load."""
    return score_quality_by_load(load(spark, data_dir, "quake_bronze"))


def quakes_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact per-load statistics of the measurement columns, to help choose constraints and detect drift."""
    measurements = load(spark, data_dir, "quake_bronze").select(
        load_day(), *PROFILE_COLUMNS
    )
    return profile_columns(measurements, ["load_day"], PROFILE_COLUMNS)


def quakes_rescued_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the rescued fields in each load so that the upstream producer knows what to fix."""
    return rescued_fields(load(spark, data_dir, "quake_bronze"))


def quakes_source_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each source file's contribution to silver, for impact analysis when a file turns out to be bad."""
    return summarize_source_lineage(load(spark, data_dir, "quake_bronze"))


def quakes_audit_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample up to ten valid and ten violating rows per load for manual review."""
    return sample_for_audit(load(spark, data_dir, "quake_bronze"))


def quakes_approx_distinct_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate per-load and cumulative distinct event counts."""
    sketch_table = SnapshotTable(spark, make_scratch_path(spark, "event-sketches"))
    store_event_sketches(load(spark, data_dir, "quake_bronze"), sketch_table)
    return estimate_distinct_events(sketch_table.read())
