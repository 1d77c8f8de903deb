"""Query entry points for the symbol list jobs and reports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from varve.functions.keys import unique_id
from varve.operators.numbering import assign_batches
from varve.operators.sketches import estimate_quantiles
from varve.plans.listings import jobs, reports, symbols
from varve.sources.datasets import read_dataset
from varve.storage.lakehouse import Lakehouse

FETCH_BATCH_SIZE = 50
FIRST_ROW_ID = 1000
PERCENT_POINTS = (5, 25, 50, 75, 95)


def screener_csv_landing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the symbol lists as one CSV landing file per feed and day, then read them back."""
    return jobs.land_lists(Lakehouse.temporary(spark), _lines(spark, data_dir), "csv")


def screen_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the screening result for each exchange listing."""
    return symbols.screen_exchange_lines(_lines(spark, data_dir))


def split_and_normalize_symbols(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize each symbol to the profile service's format and label it ``kept`` or ``removed``."""
    return symbols.split_symbols(_lines(spark, data_dir))


def symbol_fetch_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each symbol list into fetch batches, preserving list order."""
    listings = (
        _lines(spark, data_dir)
        .where(col("symbol").isNotNull())
        .select("line_id", "feed", "list_date")
    )
    return assign_batches(
        listings, ["feed", "list_date"], ["line_id"], FETCH_BATCH_SIZE
    )


def unique_row_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each row a surrogate ID that is unique but not necessarily consecutive."""
    row_id = unique_id(FIRST_ROW_ID).alias("row_id")
    return _lines(spark, data_dir).select(
        "line_id", "feed", "list_date", "symbol", row_id
    )


def listing_daily_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect new listings, delistings and renames between each feed's consecutive snapshots."""
    return reports.detect_daily_changes(_lines(spark, data_dir))


def list_membership_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the continuous membership periods for each feed and symbol."""
    return reports.compute_listing_periods(_lines(spark, data_dir))


def approx_screen_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate market cap and volume quantiles per feed, for comparison with the screening thresholds."""
    return estimate_quantiles(
        _lines(spark, data_dir), ["feed"], ["market_cap", "volume"], PERCENT_POINTS
    )


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_dataset(spark, data_dir, "symbol_lists")
