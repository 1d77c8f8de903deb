"""Validation, consolidation, aggregation and imputation of the daily bronze company profiles."""
