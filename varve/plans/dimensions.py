"""Generic dimension loads. Each commits a new table version atomically.

Each load returns the table's rows with the ``merge_action`` applied to each one.
"""

from collections.abc import Callable, Mapping, Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from varve.operators import scd
from varve.operators.dimension import Dimension
from varve.operators.merge import ACTION, UNCHANGED, Delete, Insert, Update, merge
from varve.storage.partitions import build_partition_filter
from varve.storage.scratch import materialize
from varve.storage.table import Table


def load_dimension(
    table: Table, source: DataFrame, spec: Dimension, scd_type: int, **options: object
) -> DataFrame:
    """Load an SCD Type 1, 2 or 3 dimension from staged rows.

    Type 2 accepts the ``as_of`` option. Type 3 requires three column names: ``attribute`` (the
    tracked column), ``previous`` (its previous value) and ``changed_on`` (the change date).
    """
    match scd_type:
        case 1:
            return table.rewrite(scd.apply_scd1(table.read(), source, spec, **options))
        case 2:
            return add_versions(
                table,
                scd.get_versions_to_insert(source, table.read(), spec),
                spec,
                **options,
            )
        case 3:
            return table.rewrite(scd.apply_scd3(table.read(), source, spec, **options))
    raise ValueError(f"the dimension types are 1, 2 and 3, not {scd_type!r}")


def load_scd2_between_tables(
    spark: SparkSession,
    source_name: str,
    target_name: str,
    keys: Sequence[str],
    run_date: date | datetime,
    surrogate_key: str | None = None,
) -> DataFrame:
    """Run an SCD Type 2 load from the named source table into the named target table.

    Both tables must have the ``keys`` columns and ``created_at``. The target also needs
    ``is_current``, ``effective_date`` and ``expiry_date``.
    """
    source = Table(spark, source_name).require()
    target = Table(spark, target_name).require()
    spec = Dimension(
        keys, "created_at", "effective_date", "expiry_date", surrogate_key=surrogate_key
    )
    return load_dimension(target, source.read(), spec, 2, as_of=run_date)


def add_versions(
    table: Table,
    changes: DataFrame,
    spec: Dimension,
    as_of: date | datetime | None = None,
) -> DataFrame:
    """Insert each change (one per key) as the current version, effective from ``as_of`` or its own timestamp.

    The changes are materialized first so they are computed only once and, when small enough, Spark
    broadcasts them instead of shuffling the dimension. If there are none, the table isn't rewritten.
    """
    return add_materialized_versions(table, materialize(changes), spec, as_of)


def add_materialized_versions(
    table: Table,
    changes: DataFrame,
    spec: Dimension,
    as_of: date | datetime | None = None,
) -> DataFrame:
    """Insert versions like ``add_versions``, from changes that are already materialized."""
    return rewrite_current(
        table, spec, lambda df: scd.expire_and_insert(df, changes, spec, as_of)
    )


def expire_in_table(
    table: Table, keys_to_expire: DataFrame, spec: Dimension, as_of: date | datetime
) -> DataFrame:
    """Expire the table's current rows whose key appears in ``keys_to_expire``."""
    distinct_keys = materialize(keys_to_expire.select(*spec.keys).distinct())
    return rewrite_current(
        table, spec, lambda df: scd.expire_keys(df, distinct_keys, spec, as_of)
    )


def merge_into(
    table: Table,
    source: DataFrame,
    keys: Sequence[str],
    matched: Sequence[Update | Delete] = (),
    source_only: Sequence[Insert] = (),
    target_only: Sequence[Update | Delete] = (),
) -> DataFrame:
    """Merge ``source`` into ``table`` using ordered, conditional merge clauses."""
    return table.rewrite(
        merge(table.read(), source, keys, matched, source_only, target_only)
    )


def rewrite_current(
    table: Table,
    spec: Dimension,
    transform: Callable[[DataFrame], DataFrame],
    properties: Mapping[str, str] | None = None,
) -> DataFrame:
    """Replace the current rows with the output of ``transform`` and set ``properties`` in the same commit.

    Expired rows, which make up most of the history, are neither joined nor shuffled. Only partitions
    with changed or inserted rows are rewritten; all others keep their existing files.
    """
    dimension = table.read()
    is_current = col(spec.is_current).eqNullSafe(True)
    existing_df = dimension.withColumn(ACTION, lit(UNCHANGED))
    updated_df = transform(dimension.where(is_current))
    expired_df = existing_df.where(~is_current)
    partition_by = table.layout().partition_by
    if table.is_registered():
        return table.rewrite(updated_df, properties, expired_df)
    partition_filter = build_partition_filter(
        updated_df.where(col(ACTION) != UNCHANGED), partition_by
    )
    if partition_filter is None and not properties:
        return existing_df
    # If the table is partitioned by a validity column, expiring a row also changes its original partition.
    if not partition_by or {spec.is_current, spec.valid_to} & set(partition_by):
        return table.rewrite(updated_df, properties, expired_df)
    predicate = lit(False) if partition_filter is None else partition_filter
    return table.rewrite(
        updated_df.where(predicate), properties, expired_df.where(predicate), predicate
    ).unionByName(existing_df.where(~predicate))
