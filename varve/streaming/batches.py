"""Idempotent operations for writing a micro-batch to a table."""

import math
from collections.abc import Callable, Sequence
from functools import reduce
from operator import or_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    col,
    collect_set,
    count,
    expr,
    lit,
    pmod,
    struct,
    xxhash64,
)
from pyspark.sql.streaming import DataStreamWriter

from varve.operators.joins import lookup
from varve.storage import files, scratch
from varve.storage.table import Table, rebalance_for_write

BUCKET_COLUMN = "key_bucket"
BUCKET_BYTES = 32 * 2**20
_BUCKETS_PROPERTY = "varve.buckets"


def for_each_batch(
    stream_df: DataFrame,
    checkpoint_path: str,
    process_batch: Callable[[DataFrame], None],
) -> DataStreamWriter:
    """Return a writer that calls ``process_batch`` on each micro-batch and checkpoints to ``checkpoint_path``."""

    def process_in_scratch_scope(batch_df: DataFrame, _batch_id: int) -> None:
        with scratch.scope():
            process_batch(batch_df)

    return stream_df.writeStream.foreachBatch(process_in_scratch_scope).option(
        "checkpointLocation", checkpoint_path
    )


class BatchFilters(NamedTuple):
    """Predicates for the ``partitions`` a batch affects and the existing ``rows`` it may duplicate."""

    partitions: Column
    rows: Column


def build_batch_filters(
    batch_df: DataFrame, partition_column: str, *id_exprs: str
) -> BatchFilters:
    """Build filters from the batch's partition values and the range of each ID column or SQL expression.

    IDs mostly increase over time, so a small batch's range skips most files in its date partition.
    """
    range_aggs = (
        struct(F.min(id_column), F.max(id_column)) for id_column in map(expr, id_exprs)
    )
    partition_values, *bounds = batch_df.agg(
        collect_set(partition_column), *range_aggs
    ).first()
    partition_filter = col(partition_column).isin(partition_values)
    range_filters = [
        expr(id_expr).between(low, high)
        for id_expr, (low, high) in zip(id_exprs, bounds)
    ]
    return BatchFilters(
        partition_filter,
        partition_filter & reduce(or_, range_filters) if id_exprs else partition_filter,
    )


def get_new_rows(
    table: Table, df: DataFrame, keys: Sequence[str], candidate_filter: Column
) -> DataFrame:
    """Return deduplicated rows whose ``keys`` aren't in the table. Rows sharing a key must be identical.

    Only the key columns of existing rows matching ``candidate_filter`` are read. A single aggregation
    deduplicates within the batch and against the table, so key comparison is null-safe and partial
    aggregation reduces heavily duplicated keys before the shuffle.
    """
    existing_keys_df = (
        table.read().where(candidate_filter).select(*keys, lit(True).alias("_stored"))
    )
    value_aggs = [
        any_value(name).alias(name) for name in df.columns if name not in keys
    ]
    return (
        df.unionByName(existing_keys_df, allowMissingColumns=True)
        .groupBy(*keys)
        .agg(count("_stored").alias("_stored"), *value_aggs)
        .where(col("_stored") == 0)
        .drop("_stored")
    )


def append_new_rows(
    table: Table, df: DataFrame, keys: Sequence[str], candidate_filter: Column
) -> None:
    """Append the rows returned by ``get_new_rows``."""
    table.append(get_new_rows(table, df, keys, candidate_filter))


def create_bucketed_table(table: Table, schema_ddl: str) -> None:
    """Create a table partitioned by key hash for ``upsert_buckets``, if it doesn't exist."""
    table.create(f"{schema_ddl}, {BUCKET_COLUMN} int", {_BUCKETS_PROPERTY: "1"})


def upsert_buckets(
    table: Table,
    batch_df: DataFrame,
    keys: Sequence[str],
    merge_fn: Callable[[DataFrame], DataFrame],
    bucket_bytes: int = BUCKET_BYTES,
) -> None:
    """Upsert a batch by applying ``merge_fn`` to the existing and incoming rows for its keys.

    Only those rows are shuffled. Other rows in the affected buckets are copied unchanged, and all other
    buckets keep their files. The bucket count grows with the table, so each bucket holds about
    ``bucket_bytes`` and a batch of a given size rewrites a decreasing fraction of the table.
    """
    num_buckets = int(table.layout().properties[_BUCKETS_PROPERTY])
    batch_df = _with_bucket(batch_df, keys, num_buckets)
    changed_keys_df = scratch.materialize(
        batch_df.select(*keys, BUCKET_COLUMN).distinct()
    )
    existing_df = table.read().where(
        build_batch_filters(changed_keys_df, BUCKET_COLUMN).partitions
    )
    matched_df, unchanged_df = (
        lookup(existing_df, changed_keys_df.drop(BUCKET_COLUMN), keys, how)
        for how in ("left_semi", "left_anti")
    )
    merged_df = rebalance_for_write(
        merge_fn(matched_df.select(*batch_df.columns).union(batch_df)), [BUCKET_COLUMN]
    )
    table.overwrite_partitions(merged_df.unionByName(unchanged_df), grouped=True)

    # Rebucket only once the table has doubled, to keep the total rebucketing cost linear in table size.
    target_buckets = math.ceil(
        files.total_bytes(table.spark, table.layout().location) / bucket_bytes
    )
    if target_buckets > 2 * num_buckets:
        table.rewrite(
            _with_bucket(table.read(), keys, target_buckets),
            {_BUCKETS_PROPERTY: str(target_buckets)},
        )


def _with_bucket(df: DataFrame, keys: Sequence[str], num_buckets: int) -> DataFrame:
    return df.withColumn(
        BUCKET_COLUMN, pmod(xxhash64(*keys), lit(num_buckets)).cast("int")
    )
