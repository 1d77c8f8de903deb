"""Query entry points for the company jobs and reports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, when

from varve.functions.times import ingest_date
from varve.operators.checks import validate_rows
from varve.operators.dimension import EXPIRED
from varve.operators.history import audit_history
from varve.operators.merge import ACTION, INSERTED
from varve.operators.scd import detect_new_or_changed
from varve.plans import RUN_DATE
from varve.plans.companies import jobs, maintenance, reports
from varve.plans.companies.jobs import COMPANY
from varve.plans.companies.lookups import Lookups
from varve.plans.dimensions import (
    expire_in_table,
    load_dimension,
    load_scd2_between_tables,
)
from varve.plans.layers.bootstrap import dim_company
from varve.sources.datasets import read_dataset, register_dataset
from varve.storage.lakehouse import BRONZE, GOLD, SILVER, Lakehouse
from varve.storage.partitions import iter_distinct_dates
from varve.storage.table import Table

_IDENTITY_COLUMNS = ("company_key", "company_symbol", "exchange_key")
_VALIDITY_COLUMNS = ("is_current", "effective_date", "expiry_date")


def company_scd2_expire_insert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dimension after an SCD Type 2 load that expires outdated rows and inserts new versions."""
    table = dim_company(Lakehouse.temporary(spark)).append(
        _read_companies(spark, data_dir)
    )
    load_dimension(table, _read_updates(spark, data_dir), COMPANY, 2, as_of=RUN_DATE)
    return table.read().select(
        *_IDENTITY_COLUMNS,
        "company_fullname",
        "previous_name",
        "phone",
        "created_at",
        *_VALIDITY_COLUMNS,
    )


def scd2_between_named_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a bronze-to-silver SCD Type 2 load keyed by symbol and summarize the result per symbol."""
    lake = Lakehouse.temporary(spark)
    source = register_dataset(
        lake.table(BRONZE, "company_updates"), data_dir, "company_updates"
    )
    target = register_dataset(
        lake.table(SILVER, "dim_company"), data_dir, "dim_company"
    )
    result = load_scd2_between_tables(
        spark, source.name, target.name, ["company_symbol"], RUN_DATE, "company_key"
    )
    return (
        result.where(col("company_symbol").isNotNull())
        .groupBy("company_symbol")
        .agg(
            count("*").alias("version_count"),
            count_if("is_current").alias("current_count"),
            count_if(col(ACTION) == EXPIRED).alias("expired_count"),
            F.max(when(col(ACTION) == INSERTED, col("company_key"))).alias(
                "inserted_key"
            ),
        )
    )


def new_or_changed_companies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct staged rows that are new to the dimension or newer than a current row."""
    staged = _read_updates(spark, data_dir).select(
        *_IDENTITY_COLUMNS, "company_fullname", "created_at"
    )
    return detect_new_or_changed(
        staged, _read_companies(spark, data_dir), COMPANY
    ).distinct()


def expire_company_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dimension after expiring the current rows of all staged keys."""
    result = expire_in_table(
        _create_dimension_table(spark, data_dir),
        _read_updates(spark, data_dir),
        COMPANY,
        RUN_DATE,
    )
    return result.select(
        *_IDENTITY_COLUMNS,
        *_VALIDITY_COLUMNS,
        (col(ACTION) == EXPIRED).alias("was_expired"),
    )


def company_scd1_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current companies after an SCD Type 1 upsert that overwrites them with newer values."""
    lake = Lakehouse.temporary(spark)
    accepted, rejected = validate_rows(
        _read_updates(spark, data_dir), {"missing_key": ~COMPANY.has_key()}
    )
    lake.table(GOLD, "company_update_rejects").replace(rejected)
    result = load_dimension(
        _create_current_companies_table(lake, data_dir), accepted, COMPANY, 1
    )
    return result.select(
        *_IDENTITY_COLUMNS, "company_fullname", "phone", "website", "created_at", ACTION
    )


def company_scd3_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current companies after an SCD Type 3 load that retains each renamed company's previous name."""
    result = load_dimension(
        _create_current_companies_table(Lakehouse.temporary(spark), data_dir),
        _read_updates(spark, data_dir),
        COMPANY,
        3,
        attribute="company_fullname",
        previous="previous_name",
        changed_on="name_change_date",
        action="renamed",
    )
    return result.select(
        *_IDENTITY_COLUMNS,
        "company_fullname",
        "previous_name",
        "name_change_date",
        ACTION,
    )


def company_lookup_dimensions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the exchange, industry and location dimensions and return their members."""
    lake = Lakehouse.temporary(spark)
    jobs.extend_lookup_dimensions(lake, _profiles(spark, data_dir))
    return jobs.read_lookup_members(lake).select(
        "dimension_name",
        col("member_key").cast("int"),
        "parent_name",
        "member_name",
        "symbol_count",
    )


def dim_company_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the company dimension after its initial load from the bronze profiles."""
    table = jobs.build_company_dimension(
        Lakehouse.temporary(spark),
        _profiles(spark, data_dir),
        *_read_countries_and_currencies(spark, data_dir),
    )
    foreign_keys = ["exchange_key", "industry_key", "country_key", "currency_key"]
    return table.read().select(
        "company_key",
        "company_symbol",
        "company_fullname",
        *foreign_keys,
        "ipo_date",
        "is_current",
        "effective_date",
    )


def company_profiles_to_gold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dimension after applying the daily profiles in two runs: one stops halfway and the next resumes."""
    lake = Lakehouse.temporary(spark)
    lookups = _read_lookups(spark, data_dir)
    profiles = register_dataset(
        lake.table(BRONZE, "bronze_profiles"), data_dir, "bronze_profiles"
    ).read()
    table = register_dataset(dim_company(lake), data_dir, "dim_company")
    dates = sorted(iter_distinct_dates(profiles, ingest_date()))
    for end_date in [*dates[: len(dates) // 2][-1:], None]:
        maintenance.apply_daily_profiles(lake, profiles, lookups, through=end_date)
    name_columns = ["company_fullname", "previous_name", "name_change_date"]
    return table.read().select(
        *COMPANY.keys,
        *name_columns,
        "phone",
        "website",
        "created_at",
        *_VALIDITY_COLUMNS,
    )


def stage_company_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the staging table: each listing's latest profile with its keys, excluding unchanged listings."""
    sources = (
        _profiles(spark, data_dir),
        _read_companies(spark, data_dir),
        _read_lookups(spark, data_dir),
    )
    return maintenance.stage_updates(Lakehouse.temporary(spark), *sources).read()


def company_directory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the denormalized gold table of current companies, with lookup names and the latest market cap."""
    sources = (
        _read_companies(spark, data_dir),
        _read_lookups(spark, data_dir),
        _profiles(spark, data_dir),
    )
    return maintenance.publish_directory(Lakehouse.temporary(spark), *sources).read()


def extend_company_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the key map after assigning the next available surrogate keys to new symbols."""
    lake = Lakehouse.temporary(spark)
    return jobs.extend_key_map(
        lake, _read_companies(spark, data_dir), _profiles(spark, data_dir)
    ).read()


def profiles_point_in_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each daily profile to the company version valid on its ingestion date."""
    return reports.join_profiles_to_versions(
        _profiles(spark, data_dir), _read_companies(spark, data_dir)
    )


def company_daily_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the gold fact table of daily metrics per symbol, keyed by the company version valid on each date."""
    lake = Lakehouse.temporary(spark)
    return jobs.publish_daily_facts(
        lake, _profiles(spark, data_dir), _read_companies(spark, data_dir)
    ).read()


def company_history_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the listings (symbol and exchange) with an invalid version history and the violations found."""
    return audit_history(_read_companies(spark, data_dir), COMPANY)


def dim_company_reference_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the referential integrity of the dimension's country and currency keys."""
    return reports.check_foreign_keys(
        _read_companies(spark, data_dir),
        *_read_countries_and_currencies(spark, data_dir),
    )


def company_rename_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each former company name to its latest name."""
    return reports.resolve_rename_chains(_read_companies(spark, data_dir))


def company_listing_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group symbols by issuer based on shared websites and phone numbers."""
    return reports.group_listings_by_issuer(_profiles(spark, data_dir))


def _read_companies(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_dataset(spark, data_dir, "dim_company")


def _read_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_dataset(spark, data_dir, "company_updates")


def _profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_dataset(spark, data_dir, "bronze_profiles")


def _read_countries_and_currencies(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return read_dataset(spark, data_dir, "bronze_countries"), read_dataset(
        spark, data_dir, "dim_currency"
    )


def _read_lookups(spark: SparkSession, data_dir: str) -> Lookups:
    dimensions = (
        read_dataset(spark, data_dir, f"dim_{name}") for name in jobs.LOOKUP_DIMENSIONS
    )
    return Lookups(*dimensions, *_read_countries_and_currencies(spark, data_dir))


def _create_dimension_table(spark: SparkSession, data_dir: str) -> Table:
    return register_dataset(
        dim_company(Lakehouse.temporary(spark)), data_dir, "dim_company"
    )


def _create_current_companies_table(lake: Lakehouse, data_dir: str) -> Table:
    return lake.table(GOLD, "current_companies").append(
        _read_companies(lake.spark, data_dir).where("is_current")
    )
