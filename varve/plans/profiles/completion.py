"""Impute missing attributes that would cause a company to fail the listing screen.

Each output row has a ``data_role``: ``train`` rows are used to fit the model, ``test`` rows are
labelled but held out for evaluation, and ``unlabelled`` rows are the ones to impute.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, when

from varve.operators.dedupe import latest_per_key
from varve.operators.imputation import predict_amount, predict_category
from varve.plans.profiles.jobs import LOAD_ORDER
from varve.storage.scratch import materialize

# Hold out one in every N labelled records as the test set.
HOLD_OUT_EVERY = 5


def estimate_sectors(profiles: DataFrame) -> DataFrame:
    """Predict each symbol's sector from its latest business summary, skipping symbols without one."""
    with_summary_df = profiles.where(col("business_summary").isNotNull())
    companies = _prepare_model_input(
        with_summary_df, col("sector").isNotNull(), "sector", "business_summary"
    )
    predictions = predict_category(
        companies,
        _filter_training_rows(companies),
        "business_summary",
        "sector",
        "predicted_sector",
    )
    return predictions.select("symbol", "data_role", "sector", "predicted_sector")


def estimate_market_caps(profiles: DataFrame) -> DataFrame:
    """Predict each symbol's market cap from its latest revenue, employee count and sector."""
    numeric_features = ["total_revenue", "employees"]
    companies = _prepare_model_input(
        profiles, col("market_cap") > 0, "market_cap", "sector", *numeric_features
    )
    predictions = predict_amount(
        companies,
        _filter_training_rows(companies),
        numeric_features,
        "sector",
        "market_cap",
        "estimated_market_cap",
    )
    return predictions.select(
        "symbol", "data_role", "market_cap", "estimated_market_cap"
    )


def _prepare_model_input(
    profiles: DataFrame, is_labelled: Column, *columns: str
) -> DataFrame:
    """Return each symbol's latest record and ``data_role``, materialized because fitting takes several passes."""
    latest_df = latest_per_key(
        profiles.select("symbol", *LOAD_ORDER, *columns), ["symbol"], LOAD_ORDER
    )
    train_test_split = when(col("record_id") % HOLD_OUT_EVERY == 0, "test").otherwise(
        "train"
    )
    data_role = when(is_labelled, train_test_split).otherwise("unlabelled")
    return materialize(
        latest_df.select("symbol", data_role.alias("data_role"), *columns)
    )


def _filter_training_rows(companies: DataFrame) -> DataFrame:
    return companies.where(col("data_role") == "train")
