"""Deduplication by row or by key. Rows are reduced map-side before any shuffle."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    max_by,
    min_by,
    row_number,
    struct,
)

from varve.operators.joins import is_broadcastable, lookup
from varve.storage.scratch import materialize


def latest_per_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[Column | str]
) -> DataFrame:
    """Return the row with the highest ``order`` value for each key. Nulls sort lowest."""
    return _deduplicate_by_key(rows, keys, order, max_by)


def get_earliest_per_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[Column | str]
) -> DataFrame:
    """Return the row with the lowest ``order`` value for each key. Nulls sort lowest."""
    return _deduplicate_by_key(rows, keys, order, min_by)


def _deduplicate_by_key(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    agg_func: Callable[[Column, Column], Column],
) -> DataFrame:
    value_columns = [name for name in rows.columns if name not in keys]
    deduplicated = rows.groupBy(*keys).agg(
        agg_func(struct(*value_columns), struct(*order)).alias("_picked")
    )
    return deduplicated.select(
        *(name if name in keys else f"_picked.{name}" for name in rows.columns)
    )


def get_top_n_per_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str], n: int
) -> DataFrame:
    """Return the first ``n`` distinct rows for each key, sorted by ``order``.

    Spark applies the rank limit in each task before the shuffle, so the window receives at most
    ``n`` rows per key and task.
    """
    if n == 1:
        return get_earliest_per_key(rows, keys, order)
    rank = row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return (
        rows.distinct().withColumn("_rank", rank).where(col("_rank") <= n).drop("_rank")
    )


def drop_exact_duplicates(rows: DataFrame, id_columns: Sequence[str]) -> DataFrame:
    """Drop duplicate rows, assuming that rows with the same non-null ``id_columns`` are identical.

    Duplicates are detected from the ID columns alone. If the duplicate IDs are small enough to broadcast,
    only their rows are shuffled; otherwise all rows are shuffled once.
    """
    duplicate_ids = materialize(
        rows.groupBy(*id_columns).count().where(col("count") > 1).drop("count")
    )
    if not is_broadcastable(duplicate_ids):
        return rows.distinct()
    unique_rows, duplicate_rows = (
        lookup(rows, duplicate_ids, id_columns, how)
        for how in ("left_anti", "left_semi")
    )
    return unique_rows.union(duplicate_rows.distinct())


def deduplicate_reloads(
    rows: DataFrame, timestamp_column: str = "ingested_time"
) -> DataFrame:
    """Deduplicate rows that differ only in their ingestion timestamp.

    Adds ``first_ingested``, ``last_ingested``, ``row_count`` and ``load_count`` (distinct timestamps).
    """
    return rows.groupBy(
        *(name for name in rows.columns if name != timestamp_column)
    ).agg(
        F.min(timestamp_column).alias("first_ingested"),
        F.max(timestamp_column).alias("last_ingested"),
        count("*").alias("row_count"),
        count_distinct(timestamp_column).alias("load_count"),
    )
