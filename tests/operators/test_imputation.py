import pytest

from tests.support import assert_rows, create_df
from varve.operators.imputation import predict_amount, predict_category


def test_predicts_all_1000_separable_categories(spark):
    df = spark.range(3000).selectExpr(
        "id", "'Shared word' || id % 1000 AS text", "'sector' || id % 1000 AS label"
    )
    predictions_df = predict_category(
        df, df.where("id < 2500"), "text", "label", "predicted"
    )
    assert_rows(predictions_df.selectExpr("predicted = label"), [(True,)] * 3000)


def test_rarest_word_in_large_vocabulary_can_determine_prediction(spark):
    common_text = " ".join(f"w{i}" for i in range(40_000))
    train_df = create_df(
        spark,
        "text string, label string",
        [(common_text, "big")] * 3 + [("zither", "small"), ("zither", None)],
    )
    test_df = create_df(spark, "text string", [("Zither",), ("unseen",), (None,)])
    predictions_df = predict_category(test_df, train_df, "text", "label", "predicted")
    assert_rows(predictions_df, [("Zither", "small"), ("unseen", "big"), (None, "big")])


def test_fits_separate_effect_for_rarest_of_many_categories(spark):
    common_df = spark.range(5000).selectExpr(
        "1 + id % 7 AS size", "string(id % 500) AS sector", "10 * (1 + id % 7) AS cap"
    )
    train_df = common_df.union(
        create_df(
            spark,
            "size bigint, sector string, cap bigint",
            [(2, "rare", 20 * 10**4)] * 3,
        )
    )
    test_df = create_df(
        spark, "size bigint, sector string", [(2, "7"), (2, "rare"), (2, "unseen")]
    )
    estimates = dict(
        predict_amount(test_df, train_df, ["size"], "sector", "cap", "estimate")
        .drop("size")
        .collect()
    )
    assert estimates == pytest.approx(
        {"7": 20, "rare": 20 * 10**3, "unseen": 20}, rel=0.05
    )
