"""Streaming monitors run over all available records in a data directory."""
