"""Jobs that build the company dimension and its lookup dimensions, key map and facts from bronze profiles."""

from collections.abc import Collection
from dataclasses import replace
from datetime import date
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_distinct,
    explode,
    inline,
    lit,
    struct,
)
from pyspark.sql.types import StructType

from varve.functions.numbers import finite
from varve.functions.times import ingest_date
from varve.operators.dedupe import latest_per_key
from varve.operators.dimension import Dimension
from varve.operators.history import join_versions_as_of
from varve.operators.joins import anti_join
from varve.operators.numbering import add_row_numbers, with_dense_keys
from varve.plans.companies.lookups import (
    to_company_schema,
    with_country_and_currency_keys,
)
from varve.plans.layers.bootstrap import DIM_COMPANY_SCHEMA, dim_company
from varve.plans.layers.loading import BY_INGEST_DATE
from varve.plans.profiles.jobs import LOAD_ORDER
from varve.sources.datasets import DATASET_SCHEMAS
from varve.storage import scratch
from varve.storage.lakehouse import GOLD, Lakehouse
from varve.storage.table import Table

COMPANY = Dimension(
    keys=("company_symbol", "exchange_key"),
    changed_at="created_at",
    valid_from="effective_date",
    valid_to="expiry_date",
    surrogate_key="company_key",
)

# Maps each lookup dimension to its (member, parent) columns in the profiles.
LOOKUP_DIMENSIONS = {
    "exchange": ("exchange_code", None),
    "industry": ("industry", "sector"),
    "location": ("city", "country"),
}
_MEMBER_COLUMNS = ("dimension_name", "parent_name", "member_name")


def lookup_table(lake: Lakehouse, name: str) -> Table:
    """Return the gold table for one of the ``LOOKUP_DIMENSIONS``."""
    return lake.table(GOLD, f"dim_{name}")


def read_lookup_members(lake: Lakehouse) -> DataFrame:
    """Read the members of all three lookup dimensions and union them under a common schema."""
    member_dfs = (
        lookup_table(lake, name)
        .read()
        .select(inline(array(_member_struct(name))), f"{name}_key", "symbol_count")
        for name in LOOKUP_DIMENSIONS
    )
    return reduce(DataFrame.union, member_dfs).toDF(
        *_MEMBER_COLUMNS, "member_key", "symbol_count"
    )


@scratch.scope()
def extend_lookup_dimensions(lake: Lakehouse, profiles: DataFrame) -> None:
    """Append new exchanges, industries and locations to the gold dimensions, scanning the profiles once.

    New members get the next available keys in ascending order, along with their distinct symbol count at insert time.
    Existing members are never updated, so the company dimension's foreign keys stay valid.
    """
    for name in LOOKUP_DIMENSIONS:
        lookup_table(lake, name).create(
            f"{DATASET_SCHEMAS[f'dim_{name}']}, symbol_count bigint"
        )
    existing_df = read_lookup_members(lake)
    max_keys = dict(
        existing_df.groupBy("dimension_name").agg(F.max("member_key")).collect()
    )
    new_members_df = (
        profiles.select(
            "symbol",
            explode(array(*map(_member_struct, LOOKUP_DIMENSIONS))).alias("member"),
        )
        .where(col("member.member_name").isNotNull())
        .groupBy("member")
        .agg(count_distinct("symbol").alias("symbol_count"))
        .join(
            existing_df.select(struct(*_MEMBER_COLUMNS).alias("member")),
            "member",
            "left_anti",
        )
        .select("member.*", "symbol_count")
    )
    numbered_df = add_row_numbers(
        new_members_df,
        ["parent_name", "member_name"],
        "number",
        within=["dimension_name"],
    )
    for name, (member_col, parent_col) in LOOKUP_DIMENSIONS.items():
        surrogate_key = (col("number") + max_keys.get(name, 0)).alias(f"{name}_key")
        name_cols = [
            col("member_name").alias(member_col),
            *([col("parent_name").alias(parent_col)] if parent_col else []),
        ]
        inserts_df = numbered_df.where(col("dimension_name") == name).select(
            surrogate_key, *name_cols, "symbol_count"
        )
        lookup_table(lake, name).append(inserts_df, add_columns=True)


def _member_struct(dimension_name: str) -> Column:
    member_col, parent_col = LOOKUP_DIMENSIONS[dimension_name]
    values = [
        lit(dimension_name),
        col(parent_col) if parent_col else lit(None).cast("string"),
        col(member_col),
    ]
    return struct(*(value.alias(name) for value, name in zip(values, _MEMBER_COLUMNS)))


def build_initial_company_versions(
    profiles: DataFrame, countries: DataFrame, currencies: DataFrame
) -> DataFrame:
    """Build one current dimension row per symbol and exchange from its latest profile.

    Companies, exchanges, industries and locations each get surrogate keys ascending from 1. An
    unmatched country or currency gets a null key.
    """
    business_keys = ["symbol", "exchange_code"]
    latest_df = latest_per_key(
        profiles.where(col("exchange_code").isNotNull()), business_keys, LOAD_ORDER
    )
    companies = add_row_numbers(latest_df, business_keys, "company_key")
    keyed_df = with_dense_keys(
        companies,
        {
            "exchange_key": ["exchange_code"],
            "industry_key": ["industry"],
            "location_key": ["country", "city"],
        },
    )
    scd_defaults = {
        **dict.fromkeys(
            ["previous_name", "name_change_date", "expiry_date"], lit(None)
        ),
        "is_current": lit(True),
        "effective_date": ingest_date("created_at"),
    }
    dim_df = to_company_schema(
        with_country_and_currency_keys(keyed_df, countries, currencies)
    )
    return dim_df.withColumns(scd_defaults).to(StructType.fromDDL(DIM_COMPANY_SCHEMA))


@scratch.scope()
def build_company_dimension(
    lake: Lakehouse, profiles: DataFrame, countries: DataFrame, currencies: DataFrame
) -> Table:
    """Run the initial load of the gold company dimension. Raises ``ValueError`` if it already has rows."""
    table = dim_company(lake).create(DIM_COMPANY_SCHEMA)
    if not table.read().isEmpty():
        raise ValueError(
            f"{table.name} already has a history, which a first load would lose"
        )
    return table.append(build_initial_company_versions(profiles, countries, currencies))


@scratch.scope()
def extend_key_map(lake: Lakehouse, companies: DataFrame, profiles: DataFrame) -> Table:
    """Append missing symbols to the table that maps each symbol to its ``durable_key``.

    Symbols already in the dimension use their smallest company key. The rest are flagged ``is_new``
    and get the next available keys in first-seen order. Existing mappings are never updated.
    """
    table = lake.table(GOLD, "company_key_map").create(
        "symbol string, durable_key bigint, is_new boolean"
    )
    existing_df = table.read()
    dim_keys_df = companies.select(
        col("company_symbol").alias("symbol"), col("company_key").alias("durable_key")
    )
    assigned_keys_df = dim_keys_df.unionByName(existing_df.drop("is_new"))
    max_key = assigned_keys_df.agg(F.max("durable_key")).first()[0] or 0

    dim_mappings_df = (
        dim_keys_df.where(col("symbol").isNotNull())
        .groupBy("symbol")
        .agg(F.min("durable_key").alias("durable_key"), lit(False).alias("is_new"))
    )
    first_seen_df = profiles.groupBy("symbol").agg(
        F.min("ingested_time").alias("first_seen")
    )
    new_symbols_df = add_row_numbers(
        anti_join(first_seen_df, assigned_keys_df, ["symbol"]),
        ["first_seen", "symbol"],
        "number",
    )
    new_mappings_df = new_symbols_df.select(
        "symbol",
        (col("number") + max_key).alias("durable_key"),
        lit(True).alias("is_new"),
    )
    return table.append(
        anti_join(dim_mappings_df, existing_df, ["symbol"]).unionByName(new_mappings_df)
    )


def with_company_versions(df: DataFrame, companies: DataFrame) -> DataFrame:
    """Add the key and effective date of the company version valid on each row's ``ingest_date``.

    The as-of join matches on ``symbol``, regardless of exchange.
    """
    versions_df = companies.withColumnRenamed("company_symbol", "symbol")
    return join_versions_as_of(
        df, versions_df, replace(COMPANY, keys=["symbol"]), "ingest_date"
    )


def publish_daily_facts(
    lake: Lakehouse,
    profiles: DataFrame,
    companies: DataFrame,
    days: Collection[date] = (),
) -> Table:
    """Write the latest metrics per symbol and day to the gold daily fact table.

    Overwrites the partitions for the dates in ``profiles`` and any additional ``days``. Each row
    references the company version valid on its date. If there is none, ``company_key`` is null, and
    republishing the day backfills it once the dimension has caught up.
    """
    metrics_df = profiles.select(
        "symbol",
        ingest_date(),
        *LOAD_ORDER,
        "market_cap",
        "total_revenue",
        "employees",
        finite(col("trailing_pe")).alias("trailing_pe"),
    )
    daily_df = latest_per_key(metrics_df, ["symbol", "ingest_date"], LOAD_ORDER).drop(
        *LOAD_ORDER
    )
    facts_df = with_company_versions(daily_df, companies).select(
        "company_key", *daily_df.columns
    )
    return lake.table(GOLD, "fact_company_daily", BY_INGEST_DATE).overwrite_partitions(
        facts_df, covering=days
    )
