"""Row-level data quality checks."""

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import and_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, array_compact, coalesce, col, length, lit, when


class ValidationResult(NamedTuple):
    """Rows that passed validation, and rejected rows with a ``reason`` column."""

    accepted: DataFrame
    rejected: DataFrame


def all_not_null(columns: Sequence[str]) -> Column:
    """Return a condition that is true if none of the columns is null."""
    return reduce(and_, (col(name).isNotNull() for name in columns))


def first_match(
    conditions: Mapping[str, Column], otherwise: str | None = None
) -> Column:
    """Return the name of the first condition that is true for the row."""
    labels = [when(condition, name) for name, condition in conditions.items()]
    return coalesce(*labels, lit(otherwise))


def all_matches(conditions: Mapping[str, Column]) -> Column:
    """Return the names of all conditions that are true for the row."""
    return array_compact(
        array(*(when(condition, name) for name, condition in conditions.items()))
    )


def validate_rows(
    df: DataFrame, rejection_rules: Mapping[str, Column]
) -> ValidationResult:
    """Split rows into accepted and rejected, recording the first matching rejection rule as ``reason``."""
    reason = first_match(rejection_rules)
    return ValidationResult(
        accepted=df.where(reason.isNull()),
        rejected=df.where(reason.isNotNull()).withColumn("reason", reason),
    )


def build_length_checks(max_lengths: Mapping[str, int]) -> dict[str, Column]:
    """Build rules for ``validate_rows`` that reject values exceeding their column's character limit."""
    return {
        f"{name}_too_long": length(name) > limit for name, limit in max_lengths.items()
    }
