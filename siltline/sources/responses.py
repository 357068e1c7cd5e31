"""Helpers for captured API responses, stored as one row per request with ``http_status`` and ``body``."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from siltline.sources.json_text import elements

HTTP_OK = 200
HTTP_RATE_LIMITED = 429


def filter_successful_responses(responses_df: DataFrame) -> DataFrame:
    """Filter to HTTP 200 responses. Failed responses are dropped even if their body is valid."""
    return responses_df.filter(F.col("http_status") == HTTP_OK)


def explode_response_elements(
    responses_df: DataFrame, within: str | None = None
) -> DataFrame:
    """Explode each successful response's JSON array into a zero-based ``element_no`` and a variant ``element``.

    The array is the body itself or the field named by ``within``. Error objects and truncated bodies produce no rows.
    """
    exploded = F.posexplode(elements("body", within)).alias("element_no", "element")
    return filter_successful_responses(responses_df).select("*", exploded).drop("body")
