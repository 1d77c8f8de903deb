"""Country master data: CSV ingestion through bronze, silver and gold, with data quality checks."""
