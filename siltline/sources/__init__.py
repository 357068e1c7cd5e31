"""Data sources and sinks: landing folders, topics, captured API responses and Parquet tables."""
