from datetime import date

import pytest
from pyspark.sql.functions import col, lit

from tests.support import JOB_FAILURES, assert_rows, create_dataset_df, create_df
from varve.errors import MissingColumnsError
from varve.plans.layers.bootstrap import (
    bootstrap,
    dim_company,
    dim_currency,
    seed_dimensions,
)
from varve.plans.layers.loading import load_landing_files
from varve.storage.lakehouse import BRONZE, SILVER

MONDAY = date(2026, 3, 2)
TUESDAY = date(2026, 3, 3)


def test_repeated_bootstrap_preserves_rows_and_length_constraints(spark, lake):
    companies_df = create_dataset_df(
        spark, "dim_company", {"company_key": 1, "effective_date": MONDAY}
    )
    too_long_df = create_dataset_df(
        spark, "dim_currency", {"currency_key": "2", "currency_name": "n" * 31}
    )
    currencies_df = create_dataset_df(
        spark, "dim_currency", {"currency_key": "1", "currency_name": "n" * 30}
    ).union(too_long_df)
    for _ in range(2):
        seed_dimensions(
            bootstrap(spark, lake.base, lake.prefix), companies_df, currencies_df
        )

    assert_rows(dim_company(lake).read(), companies_df)
    assert dim_company(lake).days() == {MONDAY}
    assert_rows(dim_currency(lake).read().select("currency_key"), [("1",)])
    rejected_df = lake.table(SILVER, "dim_currency_rejects").read()
    assert_rows(
        rejected_df.select("currency_key", "reason"), [("2", "currency_name_too_long")]
    )
    with pytest.raises(JOB_FAILURES, match="EXCEED_LIMIT_LENGTH"):
        dim_currency(lake).append(too_long_df)


def test_loader_validates_files_and_columns_before_writing(spark, lake):
    landing = lake.landing("lists")
    df = create_df(spark, "day date, name string", [(MONDAY, "a"), (TUESDAY, "b")])
    file_names = landing.write(df, "list", col("day"))
    with pytest.raises(FileNotFoundError, match="list_20260304"):
        load_landing_files(
            lake,
            landing.path,
            BRONZE,
            "lists",
            ["day"],
            [*file_names, "list_20260304.parquet"],
        )
    with pytest.raises(MissingColumnsError, match="feed"):
        load_landing_files(lake, landing.path, BRONZE, "lists", ["feed", "day"])
    assert not lake.table(BRONZE, "lists").exists()

    load_landing_files(lake, landing.path, BRONZE, "lists", ["day"])
    landing.write(df.withColumn("name", lit("corrected")), "list", col("day"))
    table = load_landing_files(
        lake, landing.path, BRONZE, "lists", ["day"], file_names[1:]
    )
    assert_rows(table.read(), [(MONDAY, "a"), (TUESDAY, "corrected")])
    assert table.layout().location == f"{lake.base}/bronze_db/lists"
