import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tests.support import FIXED_SHUFFLE_CONF, assert_rows, create_df, settings
from varve.operators.numbering import assign_batches, add_row_numbers, with_dense_keys


@pytest.mark.parametrize("within", [[], ["key"]])
def test_row_numbers_match_native_window_function(spark, flooded, within):
    df = flooded.drop("position")
    with settings(spark, FIXED_SHUFFLE_CONF):
        numbered_df = add_row_numbers(df, ["value", "key"], "number", within)
    assert_rows(
        numbered_df,
        df.select(
            "*",
            F.row_number().over(Window.partitionBy(*within).orderBy("value", "key")),
        ),
    )


def test_duplicate_rows_are_numbered_across_multiple_tasks(spark, flooded):
    with settings(spark, FIXED_SHUFFLE_CONF):
        numbered_df = add_row_numbers(
            flooded.where("key = 0").select("key"), ["key"], "number"
        )
    assert len(numbered_df.inputFiles()) > 1
    assert_rows(numbered_df, [(0, row_number) for row_number in range(1, 20_001)])


def test_assigns_dense_keys_to_composite_natural_keys(spark):
    places = [("B", "Ash"), ("A", "Ash"), (None, "Elm"), ("A", None), ("A", "Ash")]
    keyed_df = with_dense_keys(
        create_df(spark, "country string, city string", places),
        {"country_key": ["country"], "city_key": ["country", "city"]},
    )
    assert_rows(
        keyed_df,
        [
            (*place, *key)
            for place, key in zip(
                places, [(2, 3), (1, 2), (None, 1), (1, None), (1, 2)]
            )
        ],
    )


def test_only_last_batch_in_each_group_is_partial(spark):
    lines_df = create_df(
        spark, "feed string, line int", [("a", 9), ("a", 1), ("a", 5), ("b", 2)]
    )
    assert_rows(
        assign_batches(lines_df, ["feed"], ["line"], size=2),
        [("a", 1, 1, 1), ("a", 5, 1, 2), ("a", 9, 2, 1), ("b", 2, 1, 1)],
    )
    with pytest.raises(ValueError, match="at least one row"):
        assign_batches(lines_df, ["feed"], ["line"], size=0)
