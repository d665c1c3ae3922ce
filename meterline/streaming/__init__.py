"""Structured Streaming jobs that load records and incrementally maintain related tables."""
