"""Currency master data: ingestion of keyed JSON files through bronze into the currency dimension."""
