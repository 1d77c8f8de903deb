"""Predefined queries for the profile extracts and response log reports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_join, lit
from varve.operators.records import explode_members
from varve.operators.sketches import find_hot_keys
from varve.plans.responses import answers, extracts, jobs, reports
from varve.sources.datasets import dataset_path, read_dataset
from varve.sources.service import FetchPolicy
from varve.storage.lakehouse import Lakehouse

# Payload keys that a profile load must contain to be usable.
REQUIRED_KEYS = ("currency", "longName", "marketCap", "sector")


def nasdaq_profiles_to_bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load bronze profiles for screened Nasdaq listings with a valid response within three attempts."""
    table = extracts.ingest_profiles(
        Lakehouse.temporary(spark), extracts.NASDAQ, *_source_paths(data_dir)
    )
    return table.read().select(
        "line_id", "symbol", "long_name", "market_cap", "trailing_pe", "ingested_time"
    )


def sp500_profiles_to_bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load bronze profiles for S&P 500 constituents with a valid response on the first attempt."""
    table = extracts.ingest_profiles(
        Lakehouse.temporary(spark), extracts.SP500, *_source_paths(data_dir)
    )
    return table.read().select(
        "line_id", "symbol", "long_name", "sector", "market_cap", "ingested_time"
    )


def nyse_profiles_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract profiles for NYSE listings, excluding preferred shares."""
    profiles = extracts.land_profiles(
        Lakehouse.temporary(spark), extracts.NYSE, *_source_paths(data_dir)
    )
    return profiles.select(
        "line_id",
        "list_date",
        "symbol",
        "long_name",
        "country",
        "currency",
        "employees",
    )


def amex_profiles_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract profiles for all AMEX listings."""
    profiles = extracts.land_profiles(
        Lakehouse.temporary(spark), extracts.AMEX, *_source_paths(data_dir)
    )
    return profiles.select(
        "line_id", "list_date", "symbol", "long_name", "sector", "key_count"
    )


def all_feeds_to_bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all four feeds' profiles to bronze and return them in the schema downstream jobs expect."""
    lake = Lakehouse.temporary(spark)
    for feed in extracts.FEEDS.values():
        extracts.ingest_profiles(lake, feed, *_source_paths(data_dir))
    return extracts.read_bronze_profiles(lake)


def backfill_resume_after_stop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interrupt a backfill halfway, before a written date is marked complete, then resume and report per date."""
    lake = Lakehouse.temporary(spark)
    responses = _responses(spark, data_dir)
    interrupted_run = jobs.Backfill(lake, responses)
    days = interrupted_run.pending_days()
    midpoint = len(days) // 2
    interrupted_run.load(days[:midpoint])
    interrupted_run.write(days[midpoint : midpoint + 1])

    resumed_run = jobs.Backfill(lake, responses)
    resumed_run.load()
    return resumed_run.report()


def profile_wide_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and read the wide table with one row per valid response and one typed column per payload key."""
    return jobs.build_wide_table(
        Lakehouse.temporary(spark), _responses(spark, data_dir)
    ).read()


def classify_profile_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each response as ``OK``, ``NO_DATA``, ``FILTERED`` or ``ERROR``."""
    return answers.classify_responses(_responses(spark, data_dir))


def required_columns_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each load, report the required keys missing from all of its responses."""
    check_results = reports.check_load_columns(
        _responses(spark, data_dir), REQUIRED_KEYS
    )
    return check_results.withColumn(
        "missing_columns", array_join("missing_columns", ",")
    )


def profile_key_union(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each feed's payload keys and how often they are populated."""
    return reports.summarize_payload_keys(_responses(spark, data_dir))


def profile_values_cleaned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return scalar payload values without infinities, cast to numbers if the key is numeric across its load."""
    return reports.extract_clean_values(_responses(spark, data_dir))


def profile_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report keys that were added, removed or retyped between a feed's consecutive loads."""
    return reports.detect_schema_drift(_responses(spark, data_dir))


def fetch_coverage_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each daily symbol list with the response log."""
    return reports.summarize_fetch_coverage(
        read_dataset(spark, data_dir, "symbol_lists"), _responses(spark, data_dir)
    )


def fetch_retry_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each day's symbols that succeeded on the first, second or third attempt, or not at all."""
    return reports.summarize_retry_outcomes(
        _responses(spark, data_dir), FetchPolicy.max_tries
    )


def approx_hot_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the symbols and customers that account for roughly 1% or more of their source's rows."""

    def get_hot_keys(source: str, key: str) -> DataFrame:
        return find_hot_keys(read_dataset(spark, data_dir, source), key).select(
            lit(source).alias("source_name"), "*"
        )

    return get_hot_keys("profile_responses", "symbol").union(
        get_hot_keys("customer_changes", "customer_id")
    )


def _responses(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_dataset(spark, data_dir, "profile_responses")


def _source_paths(data_dir: str) -> tuple[str, str]:
    return dataset_path(data_dir, "symbol_lists"), dataset_path(
        data_dir, "profile_responses"
    )
