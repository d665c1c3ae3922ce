"""Individual casting, enrichment and validation rules applied to historical records."""
