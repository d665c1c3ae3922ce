"""Audits of records and their source files."""
