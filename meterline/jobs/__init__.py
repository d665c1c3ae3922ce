"""Batch write jobs for record ingestion and dataset maintenance."""
