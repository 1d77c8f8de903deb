"""Readers and parsers that load source data into DataFrames."""
