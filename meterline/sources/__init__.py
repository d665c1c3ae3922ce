"""Input sources: the landing directory, its line-level archive and Parquet tables."""
