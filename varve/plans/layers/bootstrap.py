"""Dimension table definitions and bootstrapping for new environments."""

from pyspark.sql import DataFrame, SparkSession

from varve.operators.checks import build_length_checks, validate_rows
from varve.sources.datasets import DATASET_SCHEMAS
from varve.storage.lakehouse import GOLD, SILVER, Lakehouse
from varve.storage.table import Table

DIM_COMPANY_SCHEMA = DATASET_SCHEMAS["dim_company"]
DIM_CURRENCY_SCHEMA = """
    currency_key varchar(10), currency_name varchar(30), currency_iso_code varchar(10),
    created_at timestamp, updated_at timestamp,
    is_current boolean, effective_date timestamp, expiry_date timestamp
"""


def dim_company(lake: Lakehouse) -> Table:
    """Return the gold company dimension, partitioned by effective date."""
    return lake.table(GOLD, "dim_company", ["effective_date"])


def dim_currency(lake: Lakehouse) -> Table:
    """Return the silver currency dimension."""
    return lake.table(SILVER, "dim_currency")


def bootstrap(spark: SparkSession, base_path: str, prefix: str = "") -> Lakehouse:
    """Create the layer databases under ``base_path``, then the dimensions, skipping any that already exist."""
    lake = Lakehouse(spark, base_path, prefix)
    dim_company(lake).create(DIM_COMPANY_SCHEMA)
    dim_currency(lake).create(DIM_CURRENCY_SCHEMA)
    return lake


def seed_dimensions(
    lake: Lakehouse, companies: DataFrame, currencies: DataFrame
) -> None:
    """Seed the dimensions that are still empty.

    Currency rows that exceed the declared varchar lengths go to ``dim_currency_rejects``.
    """
    if dim_company(lake).read().isEmpty():
        dim_company(lake).append(companies)
    if dim_currency(lake).read().isEmpty():
        valid_df, rejected_df = validate_rows(
            currencies, build_length_checks(dim_currency(lake).max_lengths())
        )
        lake.table(SILVER, "dim_currency_rejects").replace(rejected_df)
        dim_currency(lake).append(valid_df)
