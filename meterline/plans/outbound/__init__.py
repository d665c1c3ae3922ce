"""Data exports for brands, accounting and external analysts."""
