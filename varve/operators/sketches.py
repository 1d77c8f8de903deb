"""Single-pass data profiling with mergeable sketches whose size is independent of the input."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    call_function,
    col,
    count,
    count_if,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    isnull,
    lit,
    percentile_approx,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from varve.functions.numbers import finite

# 2^14 HyperLogLog buckets give a standard error of 0.8 percent.
_LOG_BUCKETS = 14
# The quantile sketch's relative rank error is at most 1 / accuracy.
_QUANTILE_ACCURACY = 1000
# The frequent-items sketch's count error is less than this factor * rows / tracked items.
_FREQUENT_ITEMS_ERROR = 3.5
# Maximum number of intermediate sketches after the first merge stage.
_MERGE_GROUPS = 1024


def estimate_daily_cardinalities(
    df: DataFrame, date_col: str, columns: Sequence[str]
) -> DataFrame:
    """Compute exact row and null counts and approximate distinct counts per day and column.

    ``distinct_estimate`` covers a single day. ``running_estimate`` also includes all earlier days,
    and is computed by merging the daily sketches rather than rescanning the data.
    """

    def profile_column(name: str) -> Column:
        # Hash first to support any data type, as well as empty strings, which the sketch would skip.
        value_hash = when(col(name).isNotNull(), xxhash64(name))
        return struct(
            lit(name).alias("column_name"),
            count("*").alias("row_count"),
            count_if(isnull(name)).alias("null_count"),
            hll_sketch_agg(value_hash, _LOG_BUCKETS).alias("sketch"),
        )

    daily_df = df.groupBy(date_col).agg(
        array(*map(profile_column, columns)).alias("profiles")
    )
    running_window = Window.partitionBy("column_name").orderBy(date_col)
    return (
        daily_df.select(date_col, inline("profiles"))
        .withColumns(
            {
                "distinct_estimate": hll_sketch_estimate("sketch"),
                "running_estimate": hll_sketch_estimate(
                    hll_union_agg("sketch").over(running_window)
                ),
            }
        )
        .drop("sketch")
    )


def estimate_quantiles(
    df: DataFrame,
    within: Sequence[str],
    measures: Sequence[str],
    percentiles: Sequence[int],
) -> DataFrame:
    """Compute approximate percentiles of the finite values for each group and measure."""
    values_df = (
        df.select(
            *within,
            *(finite(col(name).cast("double")).alias(name) for name in measures)
        )
        .unpivot(list(within), list(measures), "measure_name", "value")
        .where(col("value").isNotNull())
    )
    probabilities = [percentile / 100 for percentile in percentiles]
    quantiles_df = values_df.groupBy(*within, "measure_name").agg(
        count("*").alias("value_count"),
        percentile_approx("value", probabilities, _QUANTILE_ACCURACY).alias(
            "quantile_value"
        ),
        lit(list(percentiles)).alias("percent_point"),
    )
    exploded_quantiles = inline(arrays_zip("percent_point", "quantile_value"))
    return quantiles_df.select(
        *within, "measure_name", "value_count", exploded_quantiles
    ).select(*within, "measure_name", "percent_point", "value_count", "quantile_value")


def find_hot_keys(df: DataFrame, key_col: str, min_share: float = 0.01) -> DataFrame:
    """Return the non-null hot keys (heavy hitters) as strings, with ``total_rows`` and ``estimated_rows``.

    The estimation error is below ``min_share / 4``, so every key with at least ``min_share`` of the
    rows is returned and none with less than half that share. Only one sketch per task is shuffled,
    and the sketches are merged in two stages so that no single task receives them all.
    """
    tolerance = min_share / 4
    threshold = min_share - tolerance
    max_items_tracked = math.ceil(_FREQUENT_ITEMS_ERROR / tolerance)
    max_hot_keys = math.ceil(1 / (threshold - tolerance))
    sketch = call_function(
        "approx_top_k_accumulate", col("item"), lit(max_items_tracked)
    )
    merged_sketch = call_function(
        "approx_top_k_combine", col("sketch"), lit(max_items_tracked)
    )
    frequent_items = call_function(
        "approx_top_k_estimate", merged_sketch, lit(max_hot_keys)
    )
    return (
        df.select(
            col(key_col).cast("string").alias("item"),
            (spark_partition_id() % _MERGE_GROUPS).alias("group"),
        )
        .groupBy("group")
        .agg(count("*").alias("rows"), sketch.alias("sketch"))
        .groupBy(lit(True))
        .agg(F.sum("rows").alias("total_rows"), frequent_items.alias("frequent"))
        .select("total_rows", inline("frequent"))
        .where(
            col("item").isNotNull() & (col("count") >= threshold * col("total_rows"))
        )
        .select(
            col("item").alias("key_value"),
            "total_rows",
            col("count").alias("estimated_rows"),
        )
    )
