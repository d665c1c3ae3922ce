"""Charges, balances and bundles."""
