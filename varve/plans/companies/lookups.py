"""Lookups between profile attributes and the company dimension's foreign keys.

Strings must match exactly and nulls never match. Unmatched lookups return null, and no lookup drops or duplicates rows.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, max_by, struct

from varve.operators.joins import lookup

# Maps dimension columns to the profile columns they are copied from.
_COPIED_COLUMNS = {
    "company_symbol": "symbol",
    "company_shortname": "short_name",
    "company_fullname": "long_name",
    "company_display": "display_name",
    "business_description": "business_summary",
    "fax_number": "fax",
    "ipo_date": "first_trade_date",
    "created_at": "ingested_time",
    "updated_at": "ingested_time",
}


class Lookups(NamedTuple):
    """The lookup tables referenced by the company dimension's foreign keys."""

    exchanges: DataFrame
    industries: DataFrame
    locations: DataFrame
    countries: DataFrame
    currencies: DataFrame

    def with_exchange_key(self, profiles: DataFrame) -> DataFrame:
        """Add ``exchange_key``, which together with the symbol forms a company's business key."""
        return _with_min_lookup_key(
            profiles, self.exchanges, ["exchange_code"], "exchange_key"
        )

    def with_detail_keys(self, profiles: DataFrame) -> DataFrame:
        """Add the industry, location, country and currency keys."""
        keyed_df = _with_min_lookup_key(
            profiles, self.industries, ["industry"], "industry_key"
        )
        keyed_df = _with_min_lookup_key(
            keyed_df, self.locations, ["city", "country"], "location_key"
        )
        return with_country_and_currency_keys(keyed_df, self.countries, self.currencies)

    def with_names(self, companies: DataFrame) -> DataFrame:
        """Add the descriptive attributes for each foreign key, using the latest country and currency records."""
        countries = (
            self.countries.where(col("country").isNotNull())
            .groupBy(col("iso_num").alias("country_key"))
            .agg(
                F.max(struct("ingested_time", "country"))["country"].alias(
                    "country_name"
                )
            )
        )
        latest_currency = F.max(
            struct("effective_date", "currency_iso_code", "currency_name")
        )
        currencies = self.currencies.groupBy("currency_key").agg(
            *(
                latest_currency[name].alias(name)
                for name in ("currency_iso_code", "currency_name")
            )
        )
        for lookup_df in (
            self.exchanges.select("exchange_key", "exchange_code", "exchange_name"),
            self.industries.select("industry_key", "industry", "sector"),
            self.locations.select("location_key", "city"),
            countries,
            currencies,
        ):
            companies = lookup(companies, lookup_df, lookup_df.columns[:1])
        return companies


def to_company_schema(profiles: DataFrame) -> DataFrame:
    """Rename profile columns to match the company dimension schema."""
    mapped_cols = {
        target_col: col(source_col)
        for target_col, source_col in _COPIED_COLUMNS.items()
    }
    return profiles.withColumns(mapped_cols).drop(*_COPIED_COLUMNS.values())


def with_country_and_currency_keys(
    profiles: DataFrame, countries: DataFrame, currencies: DataFrame
) -> DataFrame:
    """Add the country's latest ISO numeric code (the smallest on ties) and the currency's highest current key."""
    sort_key = struct("ingested_time", -col("iso_num").cast("bigint"))
    country_keys_df = (
        countries.where(col("iso_num").isNotNull())
        .groupBy(col("country_common").alias("country"))
        .agg(max_by("iso_num", sort_key).alias("country_key"))
    )
    currency_keys_df = (
        currencies.where("is_current")
        .groupBy(col("currency_iso_code").alias("currency"))
        .agg(F.max("currency_key").alias("currency_key"))
    )
    return lookup(
        lookup(profiles, country_keys_df, ["country"]), currency_keys_df, ["currency"]
    )


def _with_min_lookup_key(
    profiles: DataFrame, lookup_df: DataFrame, join_keys: Sequence[str], key_col: str
) -> DataFrame:
    """Add the smallest matching lookup key that fits in the dimension's int column."""
    return lookup(
        profiles,
        lookup_df.groupBy(*join_keys).agg(
            F.min(col(key_col).try_cast("int")).alias(key_col)
        ),
        join_keys,
    )
