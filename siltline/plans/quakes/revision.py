"""Bulk revision of an event table, for example after a seismic network's clocks and instruments are recalibrated."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from siltline.functions.columns import deterministic_uniform
from siltline.plans.quakes.events import RISK_SCORE
from siltline.sources.datasets import load

# Offsets added to every event time, and to the measurements of the event with the minimum ID.
TIME_SHIFT_MS = 3_600_000
ADJUSTMENTS = {"magnitude": 0.5, "depth_km": 2.1}


def revise_events(
    events: DataFrame,
    shift_ms: int = TIME_SHIFT_MS,
    adjustments: Mapping[str, float] = ADJUSTMENTS,
    seed: int = 0,
) -> DataFrame:
    """Shift all times, adjust the event with the minimum ID, and assign every event a random risk score from 0 to 10.

    The minimum ID is computed in a scalar subquery, so the whole revision runs as a single query plan.
    """
    min_event_id = events.agg(F.min("event_id")).scalar()
    adjusted_columns = {
        name: F.when(F.col("adjusted"), F.col(name) + offset).otherwise(F.col(name))
        for name, offset in adjustments.items()
    }
    score = F.round(deterministic_uniform(seed, "event_id") * 10, 2)
    return events.withColumn("adjusted", F.col("event_id") == min_event_id).withColumns(
        {
            **adjusted_columns,
            "event_time": F.col("event_time") + shift_ms,
            RISK_SCORE: score,
        }
    )


def quakes_bulk_revision(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current-state table with the default revision applied."""
    revised = revise_events(load(spark, data_dir, "quake_current"))
    return revised.select(
        "event_id", "event_time", *ADJUSTMENTS, "adjusted", RISK_SCORE
    )
