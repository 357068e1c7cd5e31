"""Market news pipeline: land captured feeds as JSON files, ingest them into bronze and report on the articles."""
