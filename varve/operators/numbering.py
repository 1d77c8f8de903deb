"""Consecutive row numbering without a single-partition sort."""

from collections.abc import Mapping, Sequence
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    col,
    element_at,
    expr,
    inline,
    lit,
    monotonically_increasing_id,
    shiftright,
    spark_partition_id,
    struct,
)

from varve.operators.joins import lookup
from varve.storage.scratch import materialize

# Number of low bits that monotonically_increasing_id uses for a row's position in its partition.
_POSITION_BITS = 33


def add_row_numbers(
    df: DataFrame, order: Sequence[str], output_col: str, within: Sequence[str] = ()
) -> DataFrame:
    """Add a 1-based bigint row number sorted by ``order``, globally or per ``within`` group.

    Rows are range-partitioned, sorted and materialized with their position in the partition. Only
    the partition row counts are collected, to compute each partition's offset. Tied rows get
    consecutive numbers, with the source partition ID as a tiebreaker so that even a large run of
    equal rows is spread across several partitions.
    """
    sort_keys = [*within, *order, "_origin"]
    sorted_df = materialize(
        df.withColumn("_origin", spark_partition_id())
        .repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
        .withColumn("_id", monotonically_increasing_id())
        .drop("_origin")
    )
    partition_id = shiftright("_id", _POSITION_BITS).cast("int")
    row_counts = dict(sorted_df.groupBy(partition_id).count().collect())
    offsets = accumulate(
        (row_counts.get(i, 0) for i in range(max(row_counts, default=0))), initial=1
    )
    partition_offset = expr(f"array({', '.join(f'{offset}L' for offset in offsets)})")[
        partition_id
    ]
    numbered_df = sorted_df.withColumn(
        output_col, partition_offset + col("_id") % 2**_POSITION_BITS
    ).drop("_id")
    return (
        _restart_per_group(numbered_df, output_col, within) if within else numbered_df
    )


def _restart_per_group(
    numbered_df: DataFrame, number_col: str, within: Sequence[str]
) -> DataFrame:
    """Restart consecutive row numbers at 1 in each group. The join key is a struct, so it is null-safe.

    The group offsets are materialized so that, when there are few, the join avoids another shuffle.
    """
    keyed_df = numbered_df.withColumn("_group", struct(*within))
    offsets_df = materialize(
        keyed_df.groupBy("_group").agg(F.min(number_col).alias("_first"))
    )
    renumbered_df = lookup(keyed_df, offsets_df, ["_group"]).withColumn(
        number_col, col(number_col) - col("_first") + 1
    )
    return renumbered_df.drop("_group", "_first")


def with_dense_keys(df: DataFrame, keys: Mapping[str, Sequence[str]]) -> DataFrame:
    """Add surrogate keys that each number the distinct values of their string columns, ascending from 1.

    A key's last column identifies the entity and the preceding columns qualify it, as in
    ``["country", "city"]``. The key is null when its last column is. All keys are numbered in one pass.
    """
    key_structs = [
        struct(lit(name).alias("_key"), array(*columns).alias("_values"))
        for name, columns in keys.items()
    ]
    values_df = df.select(inline(array(*key_structs))).where(
        element_at("_values", -1).isNotNull()
    )
    numbered_df = materialize(
        add_row_numbers(values_df.distinct(), ["_values"], "_number", within=["_key"])
    )
    for name, columns in keys.items():
        lookup_df = numbered_df.where(col("_key") == name).select(
            "_values", col("_number").alias(name)
        )
        df = lookup(
            df.withColumn("_values", array(*columns)), lookup_df, ["_values"]
        ).drop("_values")
    return df


def assign_batches(
    df: DataFrame, within: Sequence[str], order: Sequence[str], size: int
) -> DataFrame:
    """Split each group into batches of ``size`` rows, sorted by ``order``.

    Adds ``batch_no`` and ``batch_position``, both 1-based. Only a group's last batch may be partial.
    """
    if size < 1:
        raise ValueError(f"a batch holds at least one row, not {size}")
    row_index = col("_number") - 1
    batch_cols = {
        "batch_no": call_function("div", row_index, lit(size)) + 1,
        "batch_position": (row_index % size + 1).cast("int"),
    }
    return (
        add_row_numbers(df, order, "_number", within)
        .withColumns(batch_cols)
        .drop("_number")
    )
