"""Build the silver and gold tables from the bronze profiles."""

from collections.abc import Collection
from datetime import date
from itertools import chain

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    max_by,
    min_by,
    struct,
    when,
)

from varve.functions.numbers import finite
from varve.functions.times import ingest_date
from varve.operators.dedupe import latest_per_key
from varve.operators.joins import lookup
from varve.plans.layers.loading import BY_INGEST_DATE
from varve.storage.lakehouse import GOLD, SILVER, Lakehouse
from varve.storage.partitions import iter_distinct_dates
from varve.storage.table import Table

# The order in which profile records were loaded.
LOAD_ORDER = ("ingested_time", "record_id")

SILVER_ATTRIBUTES = (
    "long_name",
    "sector",
    "industry",
    "country",
    "currency",
    "market_cap",
    "trailing_pe",
)


def consolidate_profiles(profiles: DataFrame) -> DataFrame:
    """Return one row per symbol across all feeds, with the latest non-null value of each attribute."""

    def get_latest_non_null(column: str) -> Column:
        return max_by(column, when(col(column).isNotNull(), struct(*LOAD_ORDER))).alias(
            column
        )

    attributes = (
        profiles.withColumn("trailing_pe", finite(col("trailing_pe")))
        .groupBy("symbol")
        .agg(
            *map(get_latest_non_null, SILVER_ATTRIBUTES),
            F.min("ingested_time").alias("first_seen"),
            F.max("ingested_time").alias("last_seen"),
        )
    )
    # The distinct count shuffles every record, so compute it separately from the attributes.
    counts = (
        profiles.groupBy("symbol", "feed")
        .agg(count_distinct("record_id").alias("records"))
        .groupBy("symbol")
        .agg(F.sum("records").alias("record_count"), count("*").alias("feed_count"))
    )
    return attributes.join(counts, "symbol")


def promote_to_silver(lake: Lakehouse, profiles: DataFrame) -> Table:
    """Create or replace the silver table of consolidated profiles."""
    return lake.table(SILVER, "silver_profiles").rebuild(consolidate_profiles(profiles))


def market_cap_by_sector(profiles: DataFrame, currencies: DataFrame) -> DataFrame:
    """Aggregate company count and total market cap by ingestion date, currency and sector.

    Each symbol is counted once per day, using its latest positive market cap. Currencies aren't converted.
    """
    market_caps = profiles.where(col("market_cap") > 0).select(
        "symbol", ingest_date(), *LOAD_ORDER, "currency", "sector", "market_cap"
    )
    totals = (
        latest_per_key(market_caps, ["symbol", "ingest_date"], LOAD_ORDER)
        .groupBy("ingest_date", "currency", "sector")
        .agg(
            count("*").alias("company_count"),
            F.sum(col("market_cap").cast("decimal(38,0)")).alias("total_market_cap"),
            min_by("symbol", struct(-col("market_cap"), "symbol")).alias(
                "largest_symbol"
            ),
        )
    )
    currency_names = (
        currencies.where("is_current")
        .groupBy(col("currency_iso_code").alias("currency"))
        .agg(
            max_by("currency_name", struct("effective_date", "currency_name")).alias(
                "currency_name"
            )
        )
    )
    return lookup(totals, currency_names, ["currency"]).select(
        "ingest_date",
        "currency",
        "sector",
        "currency_name",
        "company_count",
        "total_market_cap",
        "largest_symbol",
    )


def publish_market_caps(
    lake: Lakehouse,
    profiles: DataFrame,
    currencies: DataFrame,
    days: Collection[date] = (),
) -> Table:
    """Overwrite the gold market cap partitions for all dates in ``profiles`` or ``days``, even those with no data."""
    table = lake.table(GOLD, "daily_market_cap_by_sector", BY_INGEST_DATE)
    partition_dates = chain(days, iter_distinct_dates(profiles, ingest_date()))
    return table.overwrite_partitions(
        market_cap_by_sector(profiles, currencies), covering=partition_dates
    )
