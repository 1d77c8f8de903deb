"""Helpers for adding columns that are expensive to compute."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, inline, struct


def with_expensive_columns(rows: DataFrame, **exprs: Column) -> DataFrame:
    """Add new columns that are evaluated once per row, however often they are referenced downstream.

    Predicate pushdown inlines a projection's expressions into each downstream filter, so a document
    would be parsed again for every predicate on it. Wrapping the expressions in a generator prevents this.
    """
    return rows.select(
        "*", inline(array(struct(*(expr.alias(name) for name, expr in exprs.items()))))
    )
