"""Slowly changing dimension (SCD) loads: Type 1 (overwrite), Type 2 (history) and Type 3 (previous value).

Staged data is treated as incremental, so keys missing from it are never deleted or deactivated.
"""

from collections.abc import Mapping
from datetime import date, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, isnull, lit, when

from varve.functions.times import utc_date
from varve.operators.dedupe import latest_per_key
from varve.operators.dimension import (
    Dimension,
    close_versions,
    aggregate_key_state,
    open_versions,
)
from varve.operators.joins import salted_lookup, salted_join
from varve.operators.merge import Insert, Update, from_source, merge


def get_latest_versions(
    source_df: DataFrame, spec: Dimension, tie_break: str | None = None
) -> DataFrame:
    """Return the latest source row for each complete business key.

    Timestamp ties are resolved by the highest ``tie_break``. It defaults to the surrogate key, or to
    the whole row if there is none, so the result never depends on input order.
    """
    order = [spec.changed_at, tie_break or spec.surrogate_key or "*"]
    return latest_per_key(source_df.where(spec.has_key()), spec.keys, order)


def filter_newer_than_current(
    source_df: DataFrame,
    dim_df: DataFrame,
    spec: Dimension,
    previous: Mapping[str, str],
) -> DataFrame:
    """Join each source row to every older current dimension row with the same key.

    ``previous`` maps additional output column names to the dimension columns they are taken from.
    """
    spec.check(dim_df, source_df)
    is_comparable = spec.has_key() & col(spec.changed_at).isNotNull()
    current_df = dim_df.where(col(spec.is_current) & is_comparable).select(
        *spec.keys,
        col(spec.changed_at).alias("_stored_at"),
        *(col(column).alias(name) for name, column in previous.items()),
    )
    joined_df = salted_join(source_df.where(is_comparable), current_df, spec.keys)
    return joined_df.where(col(spec.changed_at) > col("_stored_at")).select(
        *source_df.columns, *previous
    )


def detect_new_or_changed(
    source_df: DataFrame, dim_df: DataFrame, spec: Dimension
) -> DataFrame:
    """Return the source rows that need a new version, with their ``change_type``.

    Each row is evaluated independently: it is ``new`` if its key is not in the dimension and
    ``changed`` if a current row is older. A key with only expired rows is retired and is not reactivated.
    """
    spec.check(dim_df, source_df)
    joined_df = salted_lookup(source_df, aggregate_key_state(dim_df, spec), spec.keys)
    change_type = _change_type(spec)
    return joined_df.where(change_type.isNotNull()).select(
        *source_df.columns, change_type.alias("change_type")
    )


def get_versions_to_insert(
    source_df: DataFrame,
    dim_df: DataFrame,
    spec: Dimension,
    tie_break: str | None = None,
) -> DataFrame:
    """Return the rows an SCD Type 2 load inserts: the latest source row per key, if new or changed.

    Rows with an incomplete key never match, so they are deduplicated and treated as new. Both sides
    are reduced to one row per key before the join, so hot keys don't skew it.
    """
    spec.check(dim_df, source_df)
    spec.check_history(dim_df)
    joined_df = get_latest_versions(source_df, spec, tie_break).join(
        aggregate_key_state(dim_df, spec), list(spec.keys), "left"
    )
    changes_df = joined_df.where(_change_type(spec).isNotNull()).select(
        *source_df.columns
    )
    return changes_df.union(source_df.where(~spec.has_key()).distinct())


def _change_type(spec: Dimension) -> Column:
    """Classify a source row joined to its key's state as ``new``, ``changed`` or null."""
    return when(isnull("_known"), "new").when(
        col("_oldest_current") < col(spec.changed_at), "changed"
    )


def expire_keys(
    dim_df: DataFrame, keys: DataFrame, spec: Dimension, as_of: date | datetime
) -> DataFrame:
    """Expire the current rows for ``keys`` at ``as_of``. The keys must be distinct."""
    return _expire_current_rows(dim_df, keys, spec, lit(as_of))


def expire_and_insert(
    dim_df: DataFrame,
    changes_df: DataFrame,
    spec: Dimension,
    as_of: date | datetime | None = None,
) -> DataFrame:
    """Apply SCD Type 2: expire the current rows of each changed key and insert the change as current.

    ``changes_df`` must have at most one row per complete key, and is read twice. Changes take effect
    at ``as_of`` if given, otherwise at their own timestamps.
    """
    start = col(spec.changed_at) if as_of is None else lit(as_of)
    return _expire_current_rows(dim_df, changes_df, spec, start).unionByName(
        open_versions(changes_df, dim_df, spec, start)
    )


def _expire_current_rows(
    dim_df: DataFrame, changes_df: DataFrame, spec: Dimension, end: Column
) -> DataFrame:
    """Expire the current rows for the keys in ``changes_df``.

    ``changes_df`` must have one row per key, and ``end`` is evaluated against it.
    """
    expirations_df = changes_df.select(
        *spec.keys, end.alias("_end"), lit(True).alias("_hit")
    )
    should_expire = col("_hit") & col(spec.is_current)
    return close_versions(
        salted_lookup(dim_df, expirations_df, spec.keys),
        spec,
        should_expire,
        col("_end"),
    ).drop("_end", "_hit")


def apply_scd1(target: DataFrame, source: DataFrame, spec: Dimension) -> DataFrame:
    """Apply an SCD Type 1 upsert: overwrite older rows with the latest source row per key and insert new keys.

    Surrogate keys are preserved, so facts that reference them stay valid.
    """
    spec.check(target, source)
    common_cols = [name for name in source.columns if name in target.columns]
    update_cols = [name for name in common_cols if name != spec.surrogate_key]
    return merge(
        target,
        get_latest_versions(source, spec),
        spec.keys,
        matched=[Update(from_source(*update_cols), source_is_newer(spec.changed_at))],
        source_only=[Insert(from_source(*common_cols))],
    )


def apply_scd3(
    target: DataFrame,
    source: DataFrame,
    spec: Dimension,
    attribute: str,
    previous: str,
    changed_on: str,
    action: str = "changed",
) -> DataFrame:
    """Apply SCD Type 3: when ``attribute`` changes, move its old value to ``previous`` and record the UTC date.

    Source rows with a null attribute are ignored. New keys are inserted.
    """
    spec.check(target, source, attribute)
    old_value = col(f"target.{attribute}")
    new_value = col(f"source.{attribute}")
    updates = {
        attribute: new_value,
        previous: old_value,
        changed_on: utc_date(f"source.{spec.changed_at}"),
    }
    common_cols = [name for name in source.columns if name in target.columns]
    return merge(
        target,
        get_latest_versions(source.where(col(attribute).isNotNull()), spec),
        spec.keys,
        matched=[
            Update(
                updates,
                source_is_newer(spec.changed_at) & ~old_value.eqNullSafe(new_value),
                action,
            )
        ],
        source_only=[Insert(from_source(*common_cols))],
    )


def source_is_newer(changed_at: str) -> Column:
    """Return a merge condition that is true when the target timestamp is null or earlier than the source's."""
    target_ts = col(f"target.{changed_at}")
    return target_ts.isNull() | (target_ts < col(f"source.{changed_at}"))
