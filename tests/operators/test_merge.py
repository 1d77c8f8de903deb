import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, lit

from tests.support import assert_rows, create_df
from varve.errors import MissingColumnsError
from varve.operators.merge import Delete, Insert, Update, from_source, merge

COLUMNS = "id int, amount int"


def test_applies_first_satisfied_clause_for_each_match_type(spark):
    target_df = create_df(
        spark,
        COLUMNS,
        [(1, 10), (2, 20), (2, 20), (3, 30), (4, 40), (5, 0), (None, 60)],
    )
    source_df = create_df(
        spark, COLUMNS, [(1, 0), (2, 21), (3, None), (7, 70), (8, 0), (None, 90)]
    )
    source_amount = col("source.amount")
    merged_df = merge(
        target_df,
        source_df,
        ["id"],
        matched=[
            Delete(source_amount == 0),
            Update(
                {"amount": source_amount + col("target.amount")}, source_amount >= 0
            ),
        ],
        source_only=[
            Insert(from_source("id", "amount"), source_amount > 80),
            Insert(from_source("id"), source_amount > 0),
        ],
        target_only=[
            Delete(col("target.amount") == 0),
            Update({"amount": lit(-1)}, action="flagged"),
        ],
    )
    assert_rows(
        merged_df,
        [
            *[(2, 41, "updated")] * 2,
            (3, 30, "kept"),
            (4, -1, "flagged"),
            (None, -1, "flagged"),
            (7, None, "inserted"),
            (None, 90, "inserted"),
        ],
    )


def test_rejects_multiple_source_rows_matching_one_target_row(spark):
    target_df = create_df(spark, COLUMNS, [(1, 10)])
    source_df = create_df(spark, COLUMNS, [(1, 11), (1, 12)])
    with pytest.raises(
        PySparkException, match='several source rows match the target key {"id":1}'
    ):
        merge(
            target_df, source_df, ["id"], matched=[Update(from_source("amount"))]
        ).count()


def test_inserts_all_unmatched_source_rows_with_duplicate_keys(spark):
    target_df = create_df(spark, COLUMNS, [(1, 10)])
    source_df = create_df(spark, COLUMNS, [(2, 21), (2, 22)])
    assignments = from_source("id", "amount")
    merged_df = merge(
        target_df,
        source_df,
        ["id"],
        matched=[Update(assignments)],
        source_only=[Insert(assignments)],
    )
    assert_rows(merged_df, [(1, 10, "kept"), (2, 21, "inserted"), (2, 22, "inserted")])


def test_reports_all_missing_key_and_value_columns(spark):
    empty_df = create_df(spark, COLUMNS, [])
    with pytest.raises(MissingColumnsError) as exc_info:
        merge(empty_df, empty_df, ["code"], matched=[Update({"total": lit(1)})])
    assert exc_info.value.missing == ["code", "total"]
