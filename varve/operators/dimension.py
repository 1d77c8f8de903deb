"""Shared helpers for slowly changing dimension (SCD) loads: column names, and closing and opening versions.

Every load takes the dimension and a source and returns the new dimension, with a ``merge_action``
per row. All its decisions are therefore based on a single snapshot of the dimension. Composite
keys must match on every column, and a key that contains a null never matches.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from varve.errors import require_columns
from varve.operators.checks import all_not_null
from varve.operators.merge import ACTION, INSERTED, UNCHANGED

EXPIRED = "expired"
DEACTIVATED = "deactivated"


@dataclass(frozen=True)
class Dimension:
    """Column names of a dimension table.

    ``changed_at`` is the source's change timestamp. ``surrogate_key`` identifies one version;
    if two source rows have the same key and timestamp, the higher surrogate key takes precedence.
    """

    keys: Sequence[str]
    changed_at: str
    valid_from: str = "valid_from"
    valid_to: str = "valid_to"
    is_current: str = "is_current"
    is_active: str = "is_active"
    surrogate_key: str | None = None

    def __post_init__(self) -> None:
        if isinstance(self.keys, str) or not self.keys:
            raise ValueError(
                f"a dimension needs a list of key columns, not {self.keys!r}"
            )

    def check(
        self, dimension: DataFrame, source: DataFrame, *extra_columns: str
    ) -> None:
        """Raise ``MissingColumnsError`` unless both sides have the key, change timestamp and extra columns."""
        common_columns = set(dimension.columns) & set(source.columns)
        require_columns(
            common_columns,
            [*self.keys, self.changed_at, *extra_columns],
            "the source or the dimension",
        )

    def check_history(self, dimension: DataFrame, *extra_columns: str) -> None:
        """Raise ``MissingColumnsError`` unless the dimension has the validity columns and extra columns."""
        require_columns(
            dimension.columns,
            [self.valid_from, self.valid_to, self.is_current, *extra_columns],
            "the dimension",
        )

    def has_key(self) -> Column:
        """Return a condition that is true if none of the key columns is null."""
        return all_not_null(self.keys)


def aggregate_key_state(
    dimension: DataFrame, spec: Dimension, *extra_aggs: Column
) -> DataFrame:
    """Return one row per key with a ``_known`` flag, the ``_oldest_current`` change timestamp and ``extra_aggs``."""
    oldest = F.min(when(col(spec.is_current), col(spec.changed_at)))
    return dimension.groupBy(*spec.keys).agg(
        oldest.alias("_oldest_current"), lit(True).alias("_known"), *extra_aggs
    )


def close_versions(
    rows: DataFrame, spec: Dimension, closing: Column, end: Column
) -> DataFrame:
    """Expire the rows that match ``closing`` as of ``end``, leaving the others unchanged."""
    end = end.cast(rows.schema[spec.valid_to].dataType)
    return rows.withColumns(
        {
            spec.is_current: when(closing, False).otherwise(col(spec.is_current)),
            spec.valid_to: when(closing, end).otherwise(col(spec.valid_to)),
            ACTION: when(closing, EXPIRED).otherwise(UNCHANGED),
        }
    )


def open_versions(
    rows: DataFrame, dimension: DataFrame, spec: Dimension, start: Column
) -> DataFrame:
    """Convert source rows to new versions with the dimension's schema."""
    return rows.select(
        build_version_columns(
            {name: col(name) for name in rows.columns}, dimension, spec, start
        )
    )


def build_version_columns(
    values: Mapping[str, Column],
    dimension: DataFrame,
    spec: Dimension,
    start: Column,
    overrides: Mapping[str, Column] | None = None,
) -> list[Column]:
    """Build the columns of a new version, which is open-ended, current and active unless overridden."""
    defaults = {
        spec.valid_from: start,
        spec.valid_to: None,
        spec.is_current: True,
        spec.is_active: True,
    }
    row_values = {**values, **defaults, **(overrides or {})}
    columns = [
        lit(row_values.get(field.name)).cast(field.dataType).alias(field.name)
        for field in dimension.schema
    ]
    return [*columns, lit(INSERTED).alias(ACTION)]
