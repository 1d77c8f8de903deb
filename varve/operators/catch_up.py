"""Backfill several missed SCD Type 2 loads in a single pass over the dimension."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    bool_or,
    coalesce,
    col,
    collect_list,
    greatest,
    isnull,
    lead,
    lit,
    when,
)

from varve.operators.dimension import (
    DEACTIVATED,
    Dimension,
    close_versions,
    aggregate_key_state,
    build_version_columns,
)
from varve.operators.joins import salted_lookup
from varve.operators.merge import ACTION
from varve.storage.scratch import materialize


def replay_batches(
    dimension: DataFrame,
    changes: DataFrame,
    spec: Dimension,
    batch_col: str,
    deleted_col: str,
) -> DataFrame:
    """Return the dimension as if the changes had been loaded batch by batch, in ascending ``batch_col`` order.

    ``changes`` must have at most one row per key and batch, which bounds the window partitions and collected lists.
    A delete deactivates all rows that exist for its key at that point. Any other change inserts a new version if
    its key has no rows or has older current rows, and closes those older rows.
    """
    spec.check(dimension, changes)
    spec.check_history(dimension, spec.is_active)
    effective = materialize(
        _get_effective_changes(dimension, changes, spec, batch_col, deleted_col)
    )
    changed_at = col(spec.changed_at)
    is_deleted = col(deleted_col)

    changes_by_key = effective.groupBy(*spec.keys).agg(
        collect_list(when(~is_deleted, changed_at)).alias("_starts"),
        bool_or(is_deleted).alias("_deleted"),
    )
    replaced_at = when(
        col(spec.is_current),
        array_min(F.filter("_starts", lambda start: start > changed_at)),
    )
    joined = salted_lookup(dimension, changes_by_key, spec.keys).withColumn(
        "_end", replaced_at
    )
    existing_versions = close_versions(
        joined, spec, col("_end").isNotNull(), col("_end")
    ).withColumns(
        {
            spec.is_active: when(col("_deleted"), False).otherwise(col(spec.is_active)),
            ACTION: when(col("_deleted"), DEACTIVATED).otherwise(col(ACTION)),
        }
    )

    next_start = lead(changed_at).over(
        Window.partitionBy(*spec.keys).orderBy(batch_col)
    )
    final_state = {
        spec.valid_to: next_start,
        spec.is_current: next_start.isNull(),
        spec.is_active: coalesce(col(batch_col) > col("_last_deletion"), lit(True)),
    }
    values = {name: col(name) for name in changes.columns}
    new_versions = effective.where(~is_deleted).select(
        build_version_columns(values, dimension, spec, changed_at, final_state)
    )
    return existing_versions.select(new_versions.columns).union(new_versions)


def _get_effective_changes(
    dimension: DataFrame,
    changes: DataFrame,
    spec: Dimension,
    batch_col: str,
    deleted_col: str,
) -> DataFrame:
    """Return the deletes and the changes that create a version, each with the batch of its key's last delete.

    A change that creates a version becomes its key's oldest current row. A change therefore takes effect if and only
    if it is later than both the initial oldest current row and the key's changes in earlier batches.
    """
    changed_at = col(spec.changed_at)
    is_deleted = col(deleted_col)
    key_window = Window.partitionBy(*spec.keys).orderBy(batch_col)
    preceding_window = key_window.rowsBetween(Window.unboundedPreceding, -1)
    full_window = key_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    all_versions_closed = col("_known").isNotNull() & isnull("_oldest_current")
    return (
        changes.join(aggregate_key_state(dimension, spec), list(spec.keys), "left")
        .withColumns(
            {
                "_bar": greatest(
                    "_oldest_current",
                    F.max(when(~is_deleted, changed_at)).over(preceding_window),
                ),
                "_last_deletion": F.max(when(is_deleted, col(batch_col))).over(
                    full_window
                ),
            }
        )
        .where(
            is_deleted
            | (~all_versions_closed & (isnull("_bar") | (changed_at > col("_bar"))))
        )
        .select(*changes.columns, "_last_deletion")
    )
