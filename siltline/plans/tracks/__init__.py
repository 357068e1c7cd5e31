"""Music chart pipelines: incremental CSV ingestion, a tracks table, and reports."""
