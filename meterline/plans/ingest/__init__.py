"""The ingestion pipeline and its sources and sinks, run on archived files or historical records."""
