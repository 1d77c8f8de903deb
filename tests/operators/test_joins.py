import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, create_map, lit

from tests.support import (
    FIXED_SHUFFLE_CONF,
    assert_rows,
    largest_task_share,
    get_physical_plan,
    settings,
)
from varve.operators.joins import lookup, salted_full_join, salted_lookup, salted_join
from varve.operators.skew import find_hot_groups


@pytest.fixture
def entries(spark) -> DataFrame:
    return spark.range(0, 6000, 2).selectExpr("id AS key", "id + 1 AS entry")


def test_hot_group_split_count_scales_with_size(flooded):
    hot_groups = find_hot_groups(flooded, ["key"])
    split_counts = dict(
        flooded.where(hot_groups.contains_row())
        .select("key", hot_groups.piece_count())
        .distinct()
        .collect()
    )
    assert set(split_counts) == {0, None}
    assert split_counts[0] > split_counts[None] > 1


def test_uniform_small_and_empty_inputs_have_no_hot_groups(flooded):
    assert not find_hot_groups(flooded, ["position"])
    assert not find_hot_groups(flooded.where("position < 900"), ["key"])
    assert not find_hot_groups(flooded.where("position < 0"), ["key"])


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
@pytest.mark.parametrize("join", [lookup, salted_lookup])
def test_lookups_match_native_join(spark, flooded, entries, join, how):
    with settings(spark, FIXED_SHUFFLE_CONF):
        assert_rows(
            join(flooded, entries, ["key"], how), flooded.join(entries, "key", how)
        )


def test_salted_full_join_emits_each_unmatched_right_row_once(spark, flooded, entries):
    # Duplicate rows in one partition get the same salt, so the other salt values have no matching left row.
    for left_df in (flooded, flooded.select("key").coalesce(1)):
        with settings(spark, FIXED_SHUFFLE_CONF):
            assert_rows(
                salted_full_join(left_df, entries, ["key"]),
                left_df.join(entries, "key", "full"),
            )


@pytest.mark.parametrize(
    ("left_copies", "right_copies"), [(700, 700), (1, 90_000), (90_000, 1), (5, 5)]
)
def test_salted_join_distributes_hot_key_output_across_tasks(
    spark, left_copies, right_copies
):
    def create_skewed_df(hot_key_rows: int, column_name: str) -> DataFrame:
        return spark.range(-hot_key_rows, 100, numPartitions=1).selectExpr(
            "nullif(greatest(id, -1), 7) AS key", f"id AS {column_name}"
        )

    left_df = create_skewed_df(left_copies, "a")
    right_df = create_skewed_df(right_copies, "b")
    agg_exprs = [count("*"), F.sum(F.hash("key", "a", "b"))]
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        joined_df = salted_join(left_df, right_df, ["key"])
        assert_rows(
            joined_df.agg(*agg_exprs), left_df.join(right_df, "key").agg(*agg_exprs)
        )
        assert largest_task_share(joined_df) < 1 / 3 or left_copies * right_copies < 100


def test_salting_supports_map_columns_and_mismatched_key_types(flooded, entries):
    left_df = flooded.withColumn("attributes", create_map(lit("value"), "value"))
    for key_type in ("bigint", "int"):
        right_df = entries.withColumn("key", col("key").cast(key_type))
        assert (
            salted_lookup(left_df, right_df, ["key"], "inner").count()
            == left_df.join(right_df, "key").count()
        )


def test_salting_distributes_hot_key_with_identical_rows(spark, entries):
    duplicates_df = spark.range(64_000, numPartitions=32).selectExpr(
        "id DIV 64000 AS key"
    )
    with settings(spark, FIXED_SHUFFLE_CONF):
        assert largest_task_share(duplicates_df.join(entries, "key", "left")) == 1
        for join in (salted_lookup, salted_full_join):
            assert largest_task_share(join(duplicates_df, entries, ["key"])) < 1 / 3


def test_aqe_skew_join_applies_to_lookup_against_unmaterialized_aggregate(
    spark, flooded
):
    low_threshold_conf = {
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    }
    with settings(spark, FIXED_SHUFFLE_CONF | low_threshold_conf):
        joined_df = lookup(flooded, flooded.groupBy("key").count(), ["key"])
        joined_df.collect()
        assert "skew=true" in get_physical_plan(joined_df)
