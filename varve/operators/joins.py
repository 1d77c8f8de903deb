"""Joins that handle skewed keys.

No broadcast hints are used: Spark broadcasts a side only if its estimated size is under the threshold.
"""

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    spark_partition_id,
    when,
)

from varve.functions.text import quoted
from varve.operators.skew import (
    HotGroups,
    find_hot_groups,
    find_hot_join_keys,
    get_shuffle_parallelism,
)

_SALT = "_salt"
_UNHASHABLE_TYPE = re.compile("map<|variant")


def lookup(
    rows: DataFrame, entries: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join ``rows`` to the lookup table ``entries``, which has at most one row per key. Null keys never match.

    ``how`` is ``left``, ``inner``, ``left_semi`` or ``left_anti``. Adaptive query execution (AQE) splits
    skewed partitions only if both sides of the join come directly from a shuffle, and a lookup table that
    was just aggregated by the join keys would not be reshuffled. A redundant null-safe comparison on
    one key forces a separate shuffle on each side without changing the result.
    """
    key_aliases = {key: f"_entry_{key}" for key in keys}
    condition = [col(key) == col(entry_key) for key, entry_key in key_aliases.items()]
    condition.append(col(keys[0]).eqNullSafe(col(key_aliases[keys[0]])))
    return rows.join(entries.withColumnsRenamed(key_aliases), condition, how).drop(
        *key_aliases.values()
    )


def salted_lookup(
    rows: DataFrame, entries: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Run a ``lookup`` with hot keys salted, handling skew well below the AQE threshold.

    A hot key's rows are distributed across several salts, and its lookup row is replicated to each. Detecting
    hot keys takes an extra scan of the key columns, so ``rows`` should be read directly from storage.
    Detection is skipped if Spark will broadcast ``entries``. If there are no hot keys, a lookup table
    that was just aggregated by the join keys isn't reshuffled.
    """
    if is_broadcastable(entries):
        return lookup(rows, entries, keys, how)
    if not (hot_groups := find_hot_groups(rows, keys)):
        joined = rows.join(entries, list(keys), how)
        return joined.selectExpr(
            *map(quoted, dict.fromkeys([*rows.columns, *joined.columns]))
        )
    if not _can_salt(rows, entries, hot_groups):
        return lookup(rows, entries, keys, how)
    return lookup(
        _with_salt(rows, hot_groups),
        _explode_salts(entries, hot_groups),
        [*keys, _SALT],
        how,
    ).drop(_SALT)


def salted_full_join(
    rows: DataFrame, entries: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Run the full outer equivalent of ``salted_lookup``, which also keeps unmatched ``entries``.

    AQE never splits the partitions of a full outer join, so salting is the only protection against skew.
    If ``rows`` is small enough to broadcast, it can't overload a task and isn't sampled.
    """
    if is_broadcastable(rows) or not _can_salt(
        rows, entries, hot_groups := find_hot_groups(rows, keys)
    ):
        return rows.join(entries, list(keys), "full")
    is_hot = hot_groups.contains_row()
    salted = _with_salt(rows, hot_groups).withColumn("_has_row", lit(True))
    joined = salted.join(_explode_salts(entries, hot_groups), [*keys, _SALT], "full")
    # An entry that is unmatched for one salt may match another, so find unmatched hot entries separately.
    filtered = joined.where(col("_has_row") | ~is_hot).drop(_SALT, "_has_row")
    unmatched_hot_entries = anti_join(entries.where(is_hot), rows.where(is_hot), keys)
    return filtered.unionByName(unmatched_hot_entries, allowMissingColumns=True)


def salted_join(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Run a many-to-many inner join, salting both sides to distribute the output evenly across tasks.

    AQE detects skew from a task's input size, so it misses cases where a few thousand rows on each
    side produce millions of output rows. Such keys are salted in two dimensions: each row is assigned
    one salt for its own side and is replicated to every salt of the other side.

    Salts are assigned by row position, which also distributes duplicates. Both sides must therefore be
    read directly from storage, so that a retried task sees the rows in the same order.
    """
    left_hot, right_hot = find_hot_join_keys(left, right, keys)
    if not _can_salt(left, right, left_hot):
        return left.join(right, list(keys))
    salted_keys = [*keys, "_left_piece", "_right_piece"]

    def salt_side(
        df: DataFrame,
        own_salt: str,
        own_hot: HotGroups,
        other_salt: str,
        other_hot: HotGroups,
    ) -> DataFrame:
        position = monotonically_increasing_id() + spark_partition_id()
        salted = _explode_salts(
            df.withColumn(own_salt, pmod(position, own_hot.piece_count()).cast("int")),
            other_hot,
        )
        # An explicit partition count stops AQE from coalescing partitions with small inputs.
        return salted.withColumnRenamed(_SALT, other_salt).repartition(
            get_shuffle_parallelism(df), *salted_keys
        )

    joined = salt_side(left, "_left_piece", left_hot, "_right_piece", right_hot).join(
        salt_side(right, "_right_piece", right_hot, "_left_piece", left_hot),
        salted_keys,
    )
    return joined.drop("_left_piece", "_right_piece")


def is_broadcastable(rows: DataFrame) -> bool:
    """Return whether Spark's size estimate is within the broadcast threshold, as it is for small stored datasets."""
    threshold = (
        rows.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return (
        int(str(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))
        <= threshold
    )


def anti_join(rows: DataFrame, other: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows whose key is missing from ``other`` or contains a null. Expects one row per key in ``rows``."""
    return rows.join(other.select(*keys).distinct(), list(keys), "left_anti")


def _can_salt(rows: DataFrame, entries: DataFrame, hot_groups: HotGroups) -> bool:
    """Check that hot keys exist and key types match, since hot keys are identified by type-dependent hashes."""
    return (
        bool(hot_groups)
        and rows.select(*hot_groups.keys).dtypes
        == entries.select(*hot_groups.keys).dtypes
    )


def _with_salt(rows: DataFrame, hot_groups: HotGroups) -> DataFrame:
    hashable_columns = [
        quoted(name)
        for name, dtype in rows.dtypes
        if not _UNHASHABLE_TYPE.search(dtype)
    ]
    # The partition ID also distributes exact duplicates. Unlike a random value, it is stable across retries.
    salt = pmod(
        F.hash(spark_partition_id(), *hashable_columns), hot_groups.piece_count()
    )
    return rows.withColumn(_SALT, when(hot_groups.contains_row(), salt).otherwise(0))


def _explode_salts(entries: DataFrame, hot_groups: HotGroups) -> DataFrame:
    return entries.withColumn(
        _SALT, explode(sequence(lit(0), hot_groups.piece_count() - 1))
    )
