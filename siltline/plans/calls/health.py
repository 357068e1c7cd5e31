"""Report on captured API calls that failed, or that succeeded with an unusable response body."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from siltline.functions.columns import first_matching_name
from siltline.functions.times import utc_day
from siltline.sources.datasets import load
from siltline.sources.json_text import is_array, is_object
from siltline.sources.responses import HTTP_OK, HTTP_RATE_LIMITED

OUTCOMES = ("timeouts", "rate_limited", "other_failures", "usable", "unusable")


def summarize_call_health(sources: Mapping[str, tuple[DataFrame, Column]]) -> DataFrame:
    """Count calls by outcome for each source and UTC day.

    ``sources`` maps each source name to its calls and a predicate that is true for a usable response body.
    """

    def classify_calls(
        source_name: str, calls_df: DataFrame, is_usable: Column
    ) -> DataFrame:
        status = F.col("http_status")
        conditions = (
            status.isNull(),
            status == HTTP_RATE_LIMITED,
            status != HTTP_OK,
            is_usable,
            F.lit(True),
        )
        return calls_df.select(
            F.lit(source_name).alias("source_name"),
            utc_day("fetched_at").alias("call_day"),
            first_matching_name(dict(zip(OUTCOMES, conditions))).alias("outcome"),
        )

    outcomes_df = reduce(
        DataFrame.unionByName,
        (classify_calls(name, *source) for name, source in sources.items()),
    )
    return outcomes_df.groupBy("source_name", "call_day").agg(
        F.count("*").alias("call_count"),
        *(F.count_if(F.col("outcome") == name).alias(name) for name in OUTCOMES),
    )


def api_call_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily counts of timeouts, rate limits, other failures, and usable and unusable responses per source."""
    body_checks = {
        "quote": is_object("body"),
        "news": is_array("body"),
        "quake": is_array("body", within="features"),
        "directory": is_array("body"),
    }
    return summarize_call_health(
        {
            name: (load(spark, data_dir, f"{name}_responses"), check)
            for name, check in body_checks.items()
        }
    )
