"""Output sinks: Parquet directories, catalog tables and change logs."""
