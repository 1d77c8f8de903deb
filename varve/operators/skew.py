"""Data skew detection: find groups that are too large for one task, so joins and windows can split them."""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, create_map, desc, lit, when, xxhash64

# Maximum total number of splits across all hot groups of an input. This bounds the metadata that is
# collected and broadcast, regardless of input size.
MAX_SPLITS = 10_000
# Splits are hash-partitioned, so several per task are needed to balance the load.
_SPLITS_PER_TASK = 4
# Sample one in every N rows.
_SAMPLE_EVERY = 100
# With fewer sampled rows, a split's size estimate is unreliable and the split is too small to justify a task.
_MIN_SAMPLES_PER_SPLIT = 15
# Minimum row pairs for a join cell (one left split by one right split) to justify a task.
_MIN_PAIRS_PER_CELL = 2_500


@dataclass(frozen=True)
class HotGroups:
    """The skewed groups of an input. Falsy if there are none.

    ``pieces`` maps each group's key hash to its number of splits, each of about ``piece_rows`` rows.
    These values are embedded in query plans as literals, so sampling affects only load balancing,
    never the result, and task retries are deterministic.
    """

    keys: Sequence[str]
    pieces: Mapping[int, int]
    piece_rows: int

    def __bool__(self) -> bool:
        return bool(self.pieces)

    def key_hash(self) -> Column:
        """Return the hash of the key columns, which identifies a row's group."""
        return xxhash64(*self.keys)

    def contains_row(self) -> Column:
        """Return a condition that is true for rows in a hot group."""
        return self.key_hash().isin(list(self.pieces)) if self else lit(False)

    def piece_count(self) -> Column:
        """Return the number of splits for a row's group, or 1 if the group isn't hot."""
        splits_by_hash = create_map(
            *(lit(value) for entry in self.pieces.items() for value in entry)
        )
        return when(self.contains_row(), splits_by_hash[self.key_hash()]).otherwise(1)


def find_hot_groups(df: DataFrame, keys: Sequence[str]) -> HotGroups:
    """Sample the key columns to find groups with at least half the average number of rows per task."""
    # The rollup adds a grand total row, which sorts first.
    top_groups = (
        df.select(xxhash64(*keys).alias("key_hash"))
        .sample(1 / _SAMPLE_EVERY, seed=0)
        .rollup("key_hash")
        .count()
        .where(col("count") >= 2 * _MIN_SAMPLES_PER_SPLIT)
        .orderBy(desc("count"), "key_hash")
        .limit(MAX_SPLITS)
        .collect()
    )
    sample_size = top_groups[0]["count"] if top_groups else 0
    samples_per_split = max(
        sample_size // _target_split_count(df) + 1, _MIN_SAMPLES_PER_SPLIT
    )
    splits = {
        key_hash: count // samples_per_split
        for key_hash, count in top_groups[1:]
        if count >= 2 * samples_per_split
    }
    return HotGroups(keys, splits, samples_per_split * _SAMPLE_EVERY)


def find_hot_join_keys(
    left_df: DataFrame, right_df: DataFrame, keys: Sequence[str]
) -> tuple[HotGroups, HotGroups]:
    """Count both sides of a join to find keys that produce at least half the average output rows per task.

    Returns each side's split counts for those keys, chosen so that each join cell has roughly the
    same number of left and right rows.
    """
    key_hashes_df = left_df.select(
        xxhash64(*keys).alias("key_hash"), lit(True).alias("is_left")
    ).union(right_df.select(xxhash64(*keys), lit(False)))
    is_left = col("is_left")
    counts_df = key_hashes_df.groupBy("key_hash").agg(
        count_if(is_left).alias("left"), count_if(~is_left).alias("right")
    )
    pair_count = col("left").cast("double") * col("right")
    observation = Observation()
    candidates_df = counts_df.observe(
        observation, F.sum(pair_count).alias("pairs")
    ).where(pair_count >= 2 * _MIN_PAIRS_PER_CELL)
    top_keys = (
        candidates_df.orderBy(pair_count.desc(), "key_hash").limit(MAX_SPLITS).collect()
    )
    total_pairs = int(observation.get["pairs"]) if top_keys else 0
    pairs_per_cell = max(
        total_pairs // _target_split_count(left_df) + 1, _MIN_PAIRS_PER_CELL
    )
    left_splits, right_splits = {}, {}
    for key_hash, left_count, right_count in top_keys:
        if (num_cells := left_count * right_count // pairs_per_cell) >= 2:
            left_splits[key_hash] = min(
                max(left_count // math.isqrt(pairs_per_cell), 1), num_cells
            )
            right_splits[key_hash] = num_cells // left_splits[key_hash]
    return HotGroups(keys, left_splits, math.isqrt(pairs_per_cell)), HotGroups(
        keys, right_splits, math.isqrt(pairs_per_cell)
    )


def get_shuffle_parallelism(df: DataFrame) -> int:
    """Return the larger of the session's shuffle partition count and its default parallelism."""
    spark = df.sparkSession
    return max(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        spark.sparkContext.defaultParallelism,
    )


def _target_split_count(df: DataFrame) -> int:
    return min(get_shuffle_parallelism(df) * _SPLITS_PER_TASK, MAX_SPLITS)
