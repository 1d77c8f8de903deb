"""Reusable, table-agnostic DataFrame transformations.

Each is designed for skewed inputs, where a single key may account for a large share of the rows.
"""
