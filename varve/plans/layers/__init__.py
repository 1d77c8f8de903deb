"""Lakehouse layer setup, landing file ingestion and table inventory."""
