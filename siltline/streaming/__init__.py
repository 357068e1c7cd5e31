"""Structured Streaming jobs that process all available data exactly once and then stop."""
