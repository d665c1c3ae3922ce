"""Models trained on accepted records."""
