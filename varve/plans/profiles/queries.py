"""Query entry points for the bronze profile jobs and reports."""

from pyspark.sql import DataFrame, SparkSession

from varve.functions.times import ingest_date
from varve.operators.history import detect_attribute_changes
from varve.operators.sketches import estimate_daily_cardinalities
from varve.plans.profiles import completion, jobs, quality
from varve.sources.datasets import read_dataset
from varve.storage.lakehouse import Lakehouse

LOGGED_ATTRIBUTES = ("long_name", "sector", "industry", "phone", "website")
PROFILED_COLUMNS = (
    "symbol",
    "long_name",
    "industry",
    "city",
    "country",
    "phone",
    "website",
    "market_cap",
)


def profiles_bronze_to_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the silver table with one row per symbol, filling nulls from earlier loads."""
    return jobs.promote_to_silver(
        Lakehouse.temporary(spark), _profiles(spark, data_dir)
    ).read()


def daily_market_cap_by_sector(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the gold table of market cap by date, currency and sector."""
    currencies = read_dataset(spark, data_dir, "dim_currency")
    return jobs.publish_market_caps(
        Lakehouse.temporary(spark), _profiles(spark, data_dir), currencies
    ).read()


def profile_attribute_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a column-level change log of each feed's profiles."""
    return detect_attribute_changes(
        _profiles(spark, data_dir),
        ["feed", "symbol"],
        jobs.LOAD_ORDER,
        LOGGED_ATTRIBUTES,
    ).selectExpr(
        "record_id",
        "attribute_name",
        "feed",
        "symbol",
        "old_value",
        "new_value",
        "ingested_time AS changed_at",
    )


def bronze_profile_expectations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the profiles into clean and quarantined rows and return failure counts per feed and rule."""
    currencies = read_dataset(spark, data_dir, "dim_currency")
    return quality.quarantine_failures(
        Lakehouse.temporary(spark), _profiles(spark, data_dir), currencies
    )


def load_calendar_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the load status (missing, ok or repeated) and data staleness per feed and date."""
    return quality.build_load_calendar(_profiles(spark, data_dir))


def approx_column_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return exact null counts and approximate distinct counts per ingestion date and column."""
    profiles = _profiles(spark, data_dir).withColumn("ingest_date", ingest_date())
    return estimate_daily_cardinalities(profiles, "ingest_date", PROFILED_COLUMNS)


def fill_missing_sectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the sector from the business summary for every company that has one."""
    return completion.estimate_sectors(_profiles(spark, data_dir))


def fill_missing_market_caps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each company's market cap from its revenue, employee count and sector."""
    return completion.estimate_market_caps(_profiles(spark, data_dir))


def _profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_dataset(spark, data_dir, "bronze_profiles")
