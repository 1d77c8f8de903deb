"""Reports on the company dimension, including entity resolution for company names and symbols."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    inline,
    isnull,
    lit,
    max_by,
    struct,
)

from varve.functions.times import ingest_date
from varve.operators.checks import first_match
from varve.operators.graphs import connected_components, resolve_pointer_chains
from varve.operators.joins import lookup, salted_lookup
from varve.plans.companies.jobs import with_company_versions
from varve.storage.scratch import materialize

# Symbols that share a value in any of these columns belong to the same issuer.
CONTACT_COLUMNS = ("website", "phone")


def check_foreign_keys(
    companies: DataFrame, countries: DataFrame, currencies: DataFrame
) -> DataFrame:
    """Count rows by the status of their country and currency keys: ok, missing, closed or unknown."""
    country_keys = countries.select(
        col("iso_num").alias("country_key"), lit(True).alias("is_current")
    )
    return _check_foreign_key(companies, "country_key", country_keys).union(
        _check_foreign_key(companies, "currency_key", currencies)
    )


def _check_foreign_key(
    companies: DataFrame, key: str, dimension: DataFrame
) -> DataFrame:
    """Count rows by foreign key status, aggregating before the join to avoid skew from a dominant country."""
    key_counts = companies.groupBy(key).agg(
        count("*").alias("rows"), count_if("is_current").alias("current")
    )
    dimension_keys = dimension.groupBy(key).agg(bool_or("is_current").alias("is_open"))
    statuses = {"missing": isnull(key), "ok": col("is_open"), "closed": ~col("is_open")}
    return (
        lookup(key_counts, dimension_keys, [key])
        .groupBy(
            lit(key).alias("column_name"),
            first_match(statuses, otherwise="unknown").alias("status"),
        )
        .agg(
            F.sum("rows").alias("row_count"),
            F.sum("current").alias("current_rows"),
            count(key).alias("value_count"),
        )
    )


def join_profiles_to_versions(profiles: DataFrame, companies: DataFrame) -> DataFrame:
    """Join each profile to the company version valid on its ingestion date, matching on symbol across exchanges."""
    records = profiles.select(
        "record_id", "symbol", "market_cap", ingest_date()
    ).distinct()
    return with_company_versions(records, companies)


def resolve_rename_chains(companies: DataFrame) -> DataFrame:
    """Map each former name to the next and final names in its rename chain.

    If a name was changed more than once, its latest rename is used. If the chain contains a cycle,
    ``in_loop`` is true and ``final_name`` is null.
    """
    latest_name = max_by(
        "company_fullname", struct("name_change_date", "company_fullname")
    )
    rename_edges = (
        companies.where(col("previous_name") != col("company_fullname"))
        .groupBy(col("previous_name").alias("node"))
        .agg(latest_name.alias("next"))
    )
    return resolve_pointer_chains(rename_edges).select(
        col("node").alias("former_name"),
        col("next").alias("next_name"),
        col("end").alias("final_name"),
        "hops",
        isnull("end").alias("in_loop"),
    )


def group_listings_by_issuer(profiles: DataFrame) -> DataFrame:
    """Group symbols into connected components by shared contacts, labelling each group with its minimum symbol.

    Symbols sharing a contact are linked to that contact's minimum symbol rather than pairwise, so the
    edge count is bounded by the number of distinct (symbol, contact) pairs, even for widely shared contacts.
    """

    def build_contact_struct(column_name: str) -> Column:
        return struct(lit(column_name).alias("kind"), col(column_name).alias("value"))

    contacts = materialize(
        profiles.select(
            col("symbol").alias("a"),
            inline(array(*map(build_contact_struct, CONTACT_COLUMNS))),
        )
        .where(col("value") != "")
        .distinct()
    )
    min_symbols = contacts.groupBy("kind", "value").agg(F.min("a").alias("b"))
    components = connected_components(
        salted_lookup(contacts, min_symbols, ["kind", "value"])
    )

    symbols = profiles.select(col("symbol").alias("node")).distinct()
    labelled = materialize(
        lookup(symbols, components, ["node"]).select(
            col("node").alias("symbol"),
            coalesce("component", "node").alias("component"),
        )
    )
    groups = labelled.groupBy("component").agg(
        F.min("symbol").alias("group_symbol"), count("*").alias("group_size")
    )
    return salted_lookup(labelled, groups, ["component"]).drop("component")
