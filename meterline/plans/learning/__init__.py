"""Machine learning models trained on historical records."""
