"""Reports on day-over-day changes in the symbol lists."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from varve.functions.text import trim_white_space
from varve.operators.dedupe import get_earliest_per_key
from varve.operators.snapshots import compute_membership_periods, diff_snapshots
from varve.plans.listings.symbols import normalized_symbol

_LISTING_KEY = ("feed", "list_date", "symbol")


def detect_daily_changes(listings: DataFrame) -> DataFrame:
    """Return the symbols ``added``, ``removed`` or ``renamed`` since their feed's previous snapshot.

    If a symbol is duplicated within a snapshot, the security name comes from its first row.
    """
    cleaned_df = _with_symbol(listings, trim_white_space(col("symbol"))).select(
        *_LISTING_KEY, "line_id", "security_name"
    )
    members = get_earliest_per_key(cleaned_df, _LISTING_KEY, ["line_id"])
    changes = diff_snapshots(
        members, listings, *_LISTING_KEY, value="security_name", changed="renamed"
    )
    return changes.withColumnsRenamed(
        {"change": "change_type", "old_value": "old_name", "new_value": "new_name"}
    )


def compute_listing_periods(listings: DataFrame) -> DataFrame:
    """Return each symbol's continuous membership periods. A day with no snapshot doesn't end a period."""
    members = (
        _with_symbol(listings, normalized_symbol()).select(*_LISTING_KEY).distinct()
    )
    return compute_membership_periods(
        members, listings, *_LISTING_KEY
    ).withColumnRenamed("snapshot_count", "list_count")


def _with_symbol(listings: DataFrame, symbol: Column) -> DataFrame:
    return listings.withColumn("symbol", symbol).where(col("symbol") != "")
