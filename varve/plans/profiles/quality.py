"""Row-level data quality expectations and daily load completeness checks for the profiles."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    col,
    count,
    count_distinct,
    count_if,
    datediff,
    explode,
    isnull,
    sequence,
    size,
    when,
)

from varve.functions.numbers import finite
from varve.functions.times import ingest_date
from varve.operators.checks import all_matches
from varve.operators.joins import lookup, salted_lookup
from varve.storage.lakehouse import SILVER, Lakehouse
from varve.storage.scratch import materialize
from varve.storage.table import Table

_PROFILE_KEY = ("feed", "symbol", "ingested_time")


def clean_table(lake: Lakehouse) -> Table:
    return lake.table(SILVER, "profiles_clean")


def quarantine_table(lake: Lakehouse) -> Table:
    return lake.table(SILVER, "profiles_quarantine")


def _rule_failure_conditions() -> dict[str, Column]:
    """Map each rule name to its failure condition."""
    market_cap = col("market_cap")
    pe_ratio = col("trailing_pe")
    return {
        "market_cap_positive": market_cap.isNull() | (market_cap <= 0),
        "classified": isnull("sector") | isnull("industry"),
        "pe_finite": pe_ratio.isNotNull() & finite(pe_ratio).isNull(),
        "currency_known": isnull("_currency_versions"),
        "one_per_load": col("_rows_in_load") > 1,
    }


def check_expectations(profiles: DataFrame, currencies: DataFrame) -> DataFrame:
    """Add a ``failed_rules`` array to each profile row.

    Duplicate keys are computed from just the three key columns and materialized. As long as there
    are few of them, as expected, Spark broadcasts them and avoids shuffling the wide profile rows.
    """
    duplicate_keys = (
        profiles.groupBy(*_PROFILE_KEY)
        .agg(count("*").alias("_rows_in_load"))
        .where("_rows_in_load > 1")
    )
    known_currencies = (
        currencies.where("is_current")
        .groupBy(col("currency_iso_code").alias("currency"))
        .agg(count("*").alias("_currency_versions"))
    )
    enriched_df = lookup(
        salted_lookup(profiles, materialize(duplicate_keys), _PROFILE_KEY),
        known_currencies,
        ["currency"],
    )
    return enriched_df.select(
        *profiles.columns, all_matches(_rule_failure_conditions()).alias("failed_rules")
    )


def quarantine_failures(
    lake: Lakehouse, profiles: DataFrame, currencies: DataFrame
) -> DataFrame:
    """Write each row to the clean or quarantine table and return failure counts per feed and rule."""
    checked_df = check_expectations(profiles, currencies)
    is_clean = size("failed_rules") == 0
    quarantined_df = quarantine_table(lake).replace(checked_df.where(~is_clean)).read()
    clean_df = (
        clean_table(lake)
        .replace(checked_df.where(is_clean).drop("failed_rules"))
        .read()
    )

    rule_names = list(_rule_failure_conditions())
    failure_counts = (
        count_if(array_contains("failed_rules", rule)).alias(rule)
        for rule in rule_names
    )
    return (
        quarantined_df.unionByName(clean_df, allowMissingColumns=True)
        .groupBy("feed")
        .agg(count("*").alias("checked_rows"), *failure_counts)
        .unpivot(["feed", "checked_rows"], rule_names, "rule_name", "failed_rows")
        .select(
            "feed",
            "rule_name",
            "checked_rows",
            "failed_rows",
            (col("failed_rows") == 0).alias("passed"),
        )
    )


def build_load_calendar(profiles: DataFrame) -> DataFrame:
    """Return each feed's load status for every date from the first to the last load across all feeds."""
    daily_loads = materialize(
        profiles.groupBy("feed", ingest_date()).agg(
            count_distinct("ingested_time").alias("load_count"),
            count("*").alias("row_count"),
        )
    )
    date_spine = daily_loads.agg(
        sequence(F.min("ingest_date"), F.max("ingest_date"))
    ).scalar()
    calendar = (
        daily_loads.select("feed")
        .distinct()
        .withColumn("days", date_spine)
        .select("feed", explode("days").alias("ingest_date"))
    )
    load_count = col("load_count")
    load_date = col("ingest_date")
    last_load_date = F.max(when(load_count > 0, load_date)).over(
        Window.partitionBy("feed").orderBy(load_date)
    )
    return (
        lookup(calendar, daily_loads, ["feed", "ingest_date"])
        .fillna(0)
        .withColumn(
            "status",
            when(load_count == 0, "missing")
            .when(load_count == 1, "ok")
            .otherwise("repeated"),
        )
        .withColumn("days_since_load", datediff(load_date, last_load_date))
    )
