"""Incrementally update the company dimension from daily profiles and publish the company directory."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    isnull,
    lag,
    last,
    lead,
    lit,
    max_by,
    struct,
    when,
)
from pyspark.sql.types import StructType

from varve.functions.times import ingest_date
from varve.operators.checks import validate_rows
from varve.operators.dedupe import latest_per_key
from varve.operators.dimension import (
    close_versions,
    aggregate_key_state,
    build_version_columns,
)
from varve.operators.joins import lookup, salted_lookup
from varve.operators.numbering import add_row_numbers
from varve.plans.companies.jobs import COMPANY
from varve.plans.companies.lookups import Lookups, to_company_schema
from varve.plans.dimensions import rewrite_current
from varve.plans.layers.bootstrap import dim_company
from varve.plans.layers.loading import BY_INGEST_DATE
from varve.plans.profiles.jobs import LOAD_ORDER
from varve.sources.datasets import DATASET_SCHEMAS
from varve.storage import scratch
from varve.storage.lakehouse import GOLD, SILVER, Lakehouse
from varve.storage.partitions import iter_distinct_dates
from varve.storage.table import Table

TRACKED_COLUMNS = ("company_fullname", "phone", "website")

_WATERMARK_PROPERTY = "varve.profiles_applied_through"


def skipped_profiles_table(lake: Lakehouse) -> Table:
    """Return the table of profiles rejected by ``apply_daily_profiles``, with rejection reasons."""
    return lake.table(SILVER, "company_profiles_skipped", BY_INGEST_DATE)


def unstaged_profiles_table(lake: Lakehouse) -> Table:
    """Return the table of latest profiles rejected by ``stage_updates``, with rejection reasons."""
    return lake.table(SILVER, "company_profiles_unstaged")


@scratch.scope()
def stage_updates(
    lake: Lakehouse, profiles: DataFrame, companies: DataFrame, lookups: Lookups
) -> Table:
    """Overwrite the staging table with each listing's latest profile, excluding those identical to a current row.

    Staged rows are assigned surrogate keys not yet used in the dimension and are ready for an SCD Type 2 load.
    """
    schema = StructType.fromDDL(DATASET_SCHEMAS["company_updates"])
    latest = scratch.materialize(
        latest_per_key(profiles, ["symbol", "exchange_code"], LOAD_ORDER)
    )
    accepted, rejected = validate_rows(
        lookups.with_exchange_key(latest), {"unknown_exchange": isnull("exchange_key")}
    )
    unstaged_profiles_table(lake).rebuild(rejected.drop("exchange_key"))

    content = struct(
        *(
            name
            for name in schema.names
            if name not in ("company_key", "created_at", "updated_at")
        )
    )
    current = companies.where("is_current").select(content.alias("_content")).distinct()
    candidates = to_company_schema(lookups.with_detail_keys(accepted)).withColumn(
        "_content", content
    )
    staged = _assign_surrogate_keys(
        candidates.join(current, "_content", "left_anti").drop("_content"), companies
    )
    return lake.table(SILVER, "company_updates").rebuild(staged.to(schema))


def get_watermark(lake: Lakehouse) -> date | None:
    """Return the last ingestion date processed by ``apply_daily_profiles``, if any."""
    watermark = dim_company(lake).layout().properties.get(_WATERMARK_PROPERTY)
    return None if watermark is None else date.fromisoformat(watermark)


@scratch.scope()
def apply_daily_profiles(
    lake: Lakehouse,
    profiles: DataFrame,
    lookups: Lookups,
    tracked: Sequence[str] = TRACKED_COLUMNS,
    through: date | None = None,
) -> Table:
    """Load all unprocessed dates up to and including ``through`` into the gold dimension, as if run once a day.

    Each company's latest profile per day becomes a new version if the company is new, or if it has an older current
    row and no current row matches on the ``tracked`` columns. Renames are recorded in ``previous_name``.

    All dates are applied in a single write. The watermark is committed atomically with the new rows, so a restart
    never reprocesses a date. For that reason, only apply a date once all of its profiles have been loaded.
    """
    table = dim_company(lake)
    date_col = col("ingest_date")
    pending = profiles.withColumn("ingest_date", ingest_date())
    if (watermark := get_watermark(lake)) is not None:
        pending = pending.where(date_col > watermark)
    if through is not None:
        pending = pending.where(date_col <= through)
    if not (pending_dates := list(iter_distinct_dates(pending, date_col))):
        return table

    reject_rules = {
        "unknown_exchange": isnull("exchange_key"),
        "missing_name": isnull("long_name"),
    }
    accepted, rejected = validate_rows(lookups.with_exchange_key(pending), reject_rules)
    skipped_profiles_table(lake).overwrite_partitions(
        rejected.drop("exchange_key"), covering=pending_dates
    )
    daily_profiles = latest_per_key(
        accepted, ["symbol", "exchange_key", "ingest_date"], LOAD_ORDER
    )
    dimension = table.read()
    versions = _detect_new_versions(
        to_company_schema(lookups.with_detail_keys(daily_profiles)), dimension, tracked
    )
    versions = _assign_surrogate_keys(versions, dimension)

    def expire_and_insert(current: DataFrame) -> DataFrame:
        expiry_dates = versions.where("_is_first").select(
            *COMPANY.keys, date_col.alias("_end")
        )
        existing_rows = close_versions(
            salted_lookup(current, expiry_dates, COMPANY.keys),
            COMPANY,
            ~isnull("_end"),
            col("_end"),
        )
        validity = {"expiry_date": col("_next_day"), "is_current": isnull("_next_day")}
        values = {name: col(name) for name in versions.columns}
        new_rows = versions.select(
            build_version_columns(values, current, COMPANY, date_col, validity)
        )
        return existing_rows.drop("_end").unionByName(new_rows)

    rewrite_current(
        table,
        COMPANY,
        expire_and_insert,
        {_WATERMARK_PROPERTY: max(pending_dates).isoformat()},
    )
    return table


def _detect_new_versions(
    daily_profiles: DataFrame, dimension: DataFrame, tracked: Sequence[str]
) -> DataFrame:
    """Return the rows that start a new version. The input has one row per company and day, which bounds window size.

    Up to a company's first new version, each row is compared with the stored current rows. After that, its only
    current row matches the previous daily row, so a row is a new version if and only if it differs from that one.
    """
    keys = list(COMPANY.keys)
    content = struct(*tracked).alias("_content")
    name_struct = struct(
        "effective_date", "company_fullname", "name_change_date", "previous_name"
    )
    key_states = aggregate_key_state(
        dimension,
        COMPANY,
        F.max(when(col("is_current"), name_struct)).alias("_expiring"),
    )
    current_values = (
        dimension.where("is_current")
        .select(*keys, content, lit(True).alias("_is_stored"))
        .distinct()
    )
    joined = (
        daily_profiles.select("*", content)
        .join(current_values, [*keys, "_content"], "left")
        .join(key_states, keys, "left")
    )

    window = Window.partitionBy(*keys).orderBy("ingest_date")
    is_new_or_changed = isnull("_known") | (
        (col("_oldest_current") < col("created_at")) & isnull("_is_stored")
    )
    first_change_date = F.min(when(is_new_or_changed, col("ingest_date"))).over(window)
    differs_from_previous = col("_content") != lag("_content").over(window)
    flagged = joined.withColumns(
        {
            "_is_first": col("ingest_date") == first_change_date,
            "_differs": differs_from_previous,
        }
    )
    versions = flagged.where(col("_is_first") | (~col("_is_first") & col("_differs")))
    return versions.withColumns(
        {
            "_next_day": lead("ingest_date").over(window),
            **_latest_rename_columns(window),
        }
    )


def _latest_rename_columns(window: Window) -> dict[str, Column]:
    """Forward-fill ``previous_name`` and ``name_change_date`` from the latest rename, whether new or already stored."""
    expiring = col("_expiring")
    previous_name = coalesce(
        lag("company_fullname").over(window), expiring["company_fullname"]
    )
    is_renamed = (expiring.isNotNull() | ~col("_is_first")) & ~previous_name.eqNullSafe(
        col("company_fullname")
    )
    new_rename = struct(
        previous_name.alias("previous_name"),
        col("ingest_date").alias("name_change_date"),
    )
    stored_rename = struct("_expiring.previous_name", "_expiring.name_change_date")
    latest_rename = coalesce(
        last(when(is_renamed, new_rename), ignorenulls=True).over(window), stored_rename
    )
    return {name: latest_rename[name] for name in ("previous_name", "name_change_date")}


def _assign_surrogate_keys(rows: DataFrame, companies: DataFrame) -> DataFrame:
    max_key = companies.agg(F.max("company_key")).first()[0] or 0
    numbered = add_row_numbers(rows, ["created_at", *COMPANY.keys], "company_key")
    return numbered.withColumn("company_key", col("company_key") + max_key)


def publish_directory(
    lake: Lakehouse, companies: DataFrame, lookups: Lookups, profiles: DataFrame
) -> Table:
    """Rebuild the denormalized gold table of current company rows, with lookup names and the latest market cap."""
    with_market_cap = profiles.where(col("market_cap") > 0).withColumnRenamed(
        "symbol", "company_symbol"
    )
    join_keys = ["company_symbol", "exchange_code"]
    market_caps = with_market_cap.groupBy(*join_keys).agg(
        max_by("market_cap", struct(*LOAD_ORDER)).alias("market_cap")
    )
    directory = lookup(
        lookups.with_names(companies.where("is_current")), market_caps, join_keys
    ).select(
        *(
            "company_key",
            "company_symbol",
            "company_fullname",
            "exchange_code",
            "exchange_name",
            "industry",
            "sector",
        ),
        *("city", "country_name", "currency_iso_code", "currency_name", "market_cap"),
    )
    return lake.table(GOLD, "company_directory").rebuild(directory)
