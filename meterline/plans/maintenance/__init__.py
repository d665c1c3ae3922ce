"""Maintenance jobs run on a scratch copy of the loaded data."""
