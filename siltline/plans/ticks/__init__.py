"""Price ticks: publish captured quotes to a message topic, ingest them into typed tables and report on the stream."""
