"""Siltline: turn raw files, API payloads and message streams into clean, queryable Parquet tables on vanilla Spark."""

__version__ = "0.1.0"
