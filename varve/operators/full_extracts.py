"""SCD Type 2 loads from a full source extract, which should contain each active key exactly once.

Exact duplicates in an extract count once. A key with multiple distinct rows is a conflict.
"""

from collections.abc import Mapping, Sequence
from datetime import datetime
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    count_if,
    inline,
    isnull,
    lit,
    struct,
    when,
)

from varve.operators.dimension import (
    DEACTIVATED,
    EXPIRED,
    Dimension,
    open_versions,
    build_version_columns,
)
from varve.operators.joins import lookup, salted_full_join, salted_lookup
from varve.operators.merge import ACTION, UNCHANGED
from varve.storage.scratch import materialize, materialize_and_count

_IN_CONFLICT = "_in_conflict"


class Extract(NamedTuple):
    """An extract's raw ``rows`` and its ``entries``: one row per non-null key, with a conflict flag."""

    rows: DataFrame
    entries: DataFrame
    spec: Dimension

    def undisputed_rows(self) -> DataFrame:
        """Return one row for each non-null key that has no conflict."""
        return self.entries.where(~col(_IN_CONFLICT)).select(*self.rows.columns)

    def keyless_rows(self) -> DataFrame:
        """Return the distinct rows with a null key column, tagged with a rejection ``reason``."""
        return (
            self.rows.where(~self.spec.has_key())
            .distinct()
            .withColumn("reason", lit("missing_key"))
        )


def materialize_extract(rows: DataFrame, spec: Dimension) -> tuple[Extract, DataFrame]:
    """Return the extract, aggregated and materialized for reuse, and its distinct conflicting rows with a ``reason``.

    The extract is rescanned for these rows only if a conflict was detected.
    """
    entries, conflict_count = materialize_and_count(
        _aggregate_by_key(rows, spec), col(_IN_CONFLICT)
    )
    conflict_keys = entries.where(_IN_CONFLICT).select(*spec.keys)
    conflict_rows = (
        lookup(rows, conflict_keys, spec.keys, "left_semi").distinct()
        if conflict_count
        else rows.limit(0)
    )
    return Extract(rows, entries, spec), conflict_rows.withColumn(
        "reason", lit("conflicting_rows")
    )


def merge_extract(
    dimension: DataFrame,
    extract: DataFrame | Extract,
    spec: Dimension,
    close_deleted_at: datetime | None = None,
) -> DataFrame:
    """Merge a full extract into the dimension, soft-deleting keys that are missing from the extract.

    Each current row that is older than its source row is expired at the source timestamp and gets a new
    version. New keys and rows with a null key are inserted. All rows of a missing key are deactivated
    and, if still open, closed at ``close_deleted_at``. Conflicting keys are left unchanged.

    A single outer join handles the current rows, each producing up to two output rows. Closed rows, the bulk
    of the history, contribute only their keys, so that a fully expired key isn't mistaken for a new one.
    """
    rows = extract.rows if isinstance(extract, Extract) else extract
    spec.check(dimension, rows)
    spec.check_history(dimension, spec.is_active)
    if rows is extract:
        extract = Extract(rows, _aggregate_by_key(rows, spec), spec)
    unchanged = struct(*dimension.columns, lit(UNCHANGED).alias(ACTION))
    end = coalesce(spec.valid_to, lit(close_deleted_at))
    deactivated = _update_fields(
        unchanged, {spec.is_active: False, spec.valid_to: end, ACTION: DEACTIVATED}
    )

    is_current = col(spec.is_current)
    has_no_conflict = ~col(_IN_CONFLICT)
    history = dimension.where(~is_current.eqNullSafe(True))
    history_keys = history.select(*spec.keys, lit(False).alias(spec.is_current))
    source_values = {name: col(f"_source_{name}") for name in rows.columns}
    source = extract.entries.select(
        *spec.keys,
        _IN_CONFLICT,
        *(col(name).alias(f"_source_{name}") for name in rows.columns),
    )
    target = dimension.where(is_current).unionByName(
        history_keys, allowMissingColumns=True
    )

    source_time = source_values[spec.changed_at]
    expired = _update_fields(
        unchanged, {spec.is_current: False, spec.valid_to: source_time, ACTION: EXPIRED}
    )
    inserted = struct(
        *build_version_columns(source_values, dimension, spec, source_time)
    )
    output_rows = (
        when(is_current.isNull(), array(inserted))
        .when(isnull(_IN_CONFLICT), array(deactivated))
        .when(
            has_no_conflict & (col(spec.changed_at) < source_time),
            array(expired, inserted),
        )
        .otherwise(array(unchanged))
    )
    joined = salted_full_join(target, source, spec.keys).where(
        coalesce(is_current, has_no_conflict)
    )
    null_key_versions = open_versions(
        extract.keyless_rows(), dimension, spec, col(spec.changed_at)
    )
    merged = joined.select(inline(output_rows)).union(null_key_versions)
    if history.isEmpty():
        return merged

    # Materialize only newly deleted keys: they are usually few enough to broadcast, avoiding a history shuffle.
    needs_update = ~col(spec.is_active).eqNullSafe(False) | ~end.eqNullSafe(
        col(spec.valid_to)
    )
    deleted_keys = (
        history.where(needs_update)
        .select(*spec.keys)
        .distinct()
        .join(source, list(spec.keys), "left_anti")
    )
    flagged = salted_lookup(
        history, materialize(deleted_keys.withColumn("_vanished", lit(True))), spec.keys
    )
    history_row = when(col("_vanished") | ~spec.has_key(), deactivated).otherwise(
        unchanged
    )
    return merged.union(flagged.select(inline(array(history_row))))


def detect_content_changes(
    source: DataFrame, dimension: DataFrame, spec: Dimension, attributes: Sequence[str]
) -> DataFrame:
    """Return the source rows (one per key) that are new or whose ``attributes`` differ from an older current row."""
    spec.check(dimension, source, *attributes)
    incoming = source.select(
        *spec.keys,
        col(spec.changed_at).alias("_source_time"),
        struct(*attributes).alias("_source_content"),
    )
    current = dimension.where(spec.is_current).select(
        *spec.keys, spec.changed_at, *attributes
    )
    changed_keys = (
        salted_lookup(current, incoming, spec.keys, "inner")
        .where(
            (col(spec.changed_at) < col("_source_time"))
            & (struct(*attributes) != col("_source_content"))
        )
        .select(*spec.keys, lit(True).alias("_outdated"))
    )
    unchanged_keys = (
        changed_keys.union(dimension.select(*spec.keys, lit(False)))
        .groupBy(*spec.keys)
        .agg(bool_or("_outdated").alias("_outdated"))
        .where(~col("_outdated"))
    )
    return source.join(unchanged_keys, list(spec.keys), "left_anti")


def preview_merge(
    dimension: DataFrame, extract: DataFrame, spec: Dimension
) -> DataFrame:
    """Dry-run the merge, returning row counts and the ``planned_action`` for each non-null key."""
    spec.check(dimension, extract)
    in_source = col("_in_source")
    changed_at = col(spec.changed_at)
    is_current = col(spec.is_current)
    combined = (
        extract.distinct()
        .select(
            *spec.keys,
            changed_at,
            lit(False).alias(spec.is_current),
            lit(True).alias("_in_source"),
        )
        .union(dimension.select(*spec.keys, changed_at, is_current, lit(False)))
    )
    source_count, target_count, current_count = map(
        count_if, (in_source, ~in_source, is_current)
    )
    source_time = F.max(when(in_source, changed_at))
    planned_action = (
        when(source_count > 1, "reject")
        .when(source_count == 0, "deactivate")
        .when(target_count == 0, "insert")
        .when(current_count == 0, "closed_only")
        .when(source_time > F.min(when(is_current, changed_at)), "new_version")
        .when(source_time < F.max(when(is_current, changed_at)), "stale")
        .otherwise("unchanged")
    )
    return (
        combined.where(spec.has_key())
        .groupBy(*spec.keys)
        .agg(
            source_count.alias("source_rows"),
            target_count.alias("target_rows"),
            current_count.alias("current_rows"),
            planned_action.alias("planned_action"),
        )
    )


def _aggregate_by_key(extract: DataFrame, spec: Dimension) -> DataFrame:
    """Return one row per non-null key, flagging a conflict if the key's minimum and maximum rows differ."""
    row = struct(*(name for name in extract.columns if name not in spec.keys))
    return (
        extract.where(spec.has_key())
        .groupBy(*spec.keys)
        .agg(F.min(row).alias("_row"), (F.min(row) != F.max(row)).alias(_IN_CONFLICT))
        .select(*spec.keys, "_row.*", _IN_CONFLICT)
    )


def _update_fields(row: Column, values: Mapping[str, object]) -> Column:
    for name, value in values.items():
        row = row.withField(name, lit(value))
    return row
