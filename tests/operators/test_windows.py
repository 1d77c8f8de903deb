from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, expr, lag, lead, row_number

from tests.support import (
    FIXED_SHUFFLE_CONF,
    assert_rows,
    largest_task_share,
    get_physical_plan,
    settings,
)
from varve.operators.windows import Last, Lead, OrderedGroups, Lag, RunningCount


def test_sliced_window_functions_match_native_window_functions(flooded):
    value = col("value")
    position = col("position")
    groups = OrderedGroups.of(flooded, ["key"], ["position"]).with_columns(
        before=Lag(value),
        after=Lead(value),
        last=Last(position),
        number=RunningCount(),
        ones=RunningCount(value == 1),
    )
    window = Window.partitionBy("key").orderBy("position")
    expected_df = flooded.select(
        "*",
        lag(value).over(window),
        lead(value).over(window),
        F.max(position).over(Window.partitionBy("key")),
        row_number().over(window),
        count_if(value == 1).over(window),
    )
    assert_rows(groups.rows(), expected_df)


def test_window_functions_skip_slices_emptied_by_filter(flooded):
    outside_range = ~col("position").between(5_000, 55_000)
    groups = OrderedGroups.of(flooded, ["key"], ["position"]).where(outside_range)
    window = Window.partitionBy("key").orderBy("position")
    assert_rows(
        groups.with_columns(after=Lead(col("position")), number=RunningCount()).rows(),
        flooded.where(outside_range).select(
            "*", lead("position").over(window), row_number().over(window)
        ),
    )


def test_hash_collisions_do_not_merge_groups(flooded):
    # Spark's hash functions skip nulls, so (0, null) and (null, 0) collide.
    df = flooded.selectExpr(
        "if(value = 1, key, NULL) AS a",
        "if(value = 1, NULL, key) AS b",
        "value",
        "position",
    )
    groups = OrderedGroups.of(df, ["a", "b"], ["value", "position"]).with_columns(
        number=RunningCount()
    )
    window = Window.partitionBy("a", "b").orderBy("value", "position")
    assert_rows(groups.rows(), df.select("*", row_number().over(window)))


def test_deduplicates_rows_in_hot_group(flooded):
    groups = OrderedGroups.of(
        flooded.where("key = 0").drop("position"), ["key"], ["value"]
    )
    assert_rows(
        groups.with_columns(number=RunningCount()).rows(),
        [(0, None, 1), (0, 1, 2), (0, 2, 3), (0, 3, 4)],
    )


def test_hot_group_is_distributed_across_tasks(spark, flooded):
    single_group_df = flooded.withColumn("key", expr("position DIV 60000"))
    with settings(spark, FIXED_SHUFFLE_CONF):
        groups = OrderedGroups.of(single_group_df, ["key"], ["position"]).with_columns(
            number=RunningCount()
        )
        assert largest_task_share(groups.rows()) < 1 / 3


def test_small_groups_are_shuffled_once(flooded):
    groups = OrderedGroups.of(
        flooded.where("key > 0"), ["key"], ["position"]
    ).with_columns(number=RunningCount())
    assert (
        get_physical_plan(groups.aggregate(["value"], F.max("number"))).count(
            "Exchange"
        )
        == 1
    )
