"""Daily profile extracts: each feed's symbol list joined with its profile service responses."""

import logging
from collections.abc import Callable, Collection, Iterable
from dataclasses import dataclass
from datetime import date
from functools import reduce
from itertools import starmap

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, map_contains_key, size, struct, when
from pyspark.sql.types import StructType

from varve.errors import MissingTableError
from varve.functions.times import utc_midnight
from varve.metrics import RowCounter
from varve.operators.cleaning import null_infinite_members
from varve.operators.dedupe import get_earliest_per_key, get_top_n_per_key
from varve.operators.joins import salted_lookup
from varve.operators.records import RECORD
from varve.plans.layers.loading import BY_INGEST_DATE, add_ingestion_metadata
from varve.plans.listings.symbols import (
    INDEX_FEED,
    KEPT,
    is_preferred_share,
    requested_symbol,
    screening_result,
)
from varve.plans.responses.answers import (
    PROFILE_FIELDS,
    ATTEMPT_ORDER,
    lacks_market_cap,
    profile_field,
    get_valid_records,
)
from varve.plans.responses.typed_tables import fit_table
from varve.sources.datasets import DATASET_SCHEMAS, Source, read_source
from varve.storage.lakehouse import BRONZE, Lakehouse
from varve.storage.landing import parse_file_name
from varve.storage.partitions import iter_distinct_dates
from varve.storage.table import Table

logger = logging.getLogger(__name__)

_REQUEST_KEY = ("list_date", "symbol")


@dataclass(frozen=True)
class FeedConfig:
    """Profile extraction settings for one feed.

    ``removes`` builds the predicate for rows to exclude from requests, and ``lists_removed`` writes them
    to a separate table. Each row uses the first valid response within its first ``tries`` attempts.
    """

    name: str
    removes: Callable[[], Column] | None = None
    lists_removed: bool = False
    tries: int = 1
    needs_market_cap: bool = False
    nulls_infinities: bool = False


NASDAQ = FeedConfig(
    "nasdaq",
    lambda: screening_result() != KEPT,
    tries=3,
    needs_market_cap=True,
    nulls_infinities=True,
)
NYSE = FeedConfig("nyse", is_preferred_share, lists_removed=True)
AMEX = FeedConfig("amex")
SP500 = FeedConfig(INDEX_FEED)
FEEDS = {feed.name: feed for feed in (NASDAQ, NYSE, AMEX, SP500)}


def bronze_table(lake: Lakehouse, feed: FeedConfig) -> Table:
    return lake.table(BRONZE, f"bronze_{feed.name}_profiles", BY_INGEST_DATE)


def removed_symbols_table(lake: Lakehouse, feed: FeedConfig) -> Table:
    return lake.table(BRONZE, f"{feed.name}_removed_symbols", ["list_date"])


def extract_profiles(
    feed: FeedConfig, listings: DataFrame, responses: DataFrame
) -> DataFrame:
    """Return one row per feed listing that has a profile, with the requested symbol and ingestion metadata.

    In addition to the common attributes, every payload key is preserved in ``record``.
    """
    records = salted_lookup(
        _filter_feed_lines(feed, listings, removed=False),
        _get_first_valid_responses(feed, responses),
        _REQUEST_KEY,
        "inner",
    )
    if feed.needs_market_cap:
        records = records.where(~lacks_market_cap())
    if feed.nulls_infinities:
        records = records.withColumn(RECORD, null_infinite_members(col(RECORD)))
    # The symbol counts as a key of every profile, even if the payload omits it.
    key_count = size(RECORD) + when(map_contains_key(RECORD, "symbol"), 0).otherwise(1)
    profiles = records.select(
        "*", *map(profile_field, PROFILE_FIELDS), key_count.alias("key_count")
    )
    return add_ingestion_metadata(profiles, utc_midnight("list_date"))


def land_profiles(
    lake: Lakehouse,
    feed: FeedConfig,
    symbol_lists: Source,
    responses: Source,
    days: Collection[date] | None = None,
) -> DataFrame:
    """Write a feed's profiles for ``days`` (default: all list dates) to the landing zone and return the rows."""
    return _write_landing_files(lake, feed, symbol_lists, responses, days)[0]


def ingest_profiles(
    lake: Lakehouse,
    feed: FeedConfig,
    symbol_lists: Source,
    responses: Source,
    days: Collection[date] | None = None,
) -> Table:
    """Write a feed's profiles to daily landing files and overwrite the matching bronze partitions from them.

    Partitions with no remaining profiles are cleared. Every key beyond the common attributes gets a typed column.
    """
    (landed_df, landed_days), table = _write_landing_files(
        lake, feed, symbol_lists, responses, days
    ), bronze_table(lake, feed)
    typed_df = fit_table(
        table, landed_df, skip=[key for key, _ in PROFILE_FIELDS.values()]
    )
    return table.overwrite_partitions(typed_df, grouped=True, covering=landed_days)


def _write_landing_files(
    lake: Lakehouse,
    feed: FeedConfig,
    symbol_lists: Source,
    responses: Source,
    days: Collection[date] | None,
) -> tuple[DataFrame, list[date]]:
    listings = read_source(lake.spark, symbol_lists, "symbol_lists").where(
        col("feed") == feed.name
    )
    response_log = read_source(lake.spark, responses, "profile_responses")
    if days is not None:
        listings, response_log = listings.where(
            col("list_date").isin(list(days))
        ), response_log.where(col("run_date").isin(list(days)))

    def get_load_dates() -> Iterable[date]:
        return iter_distinct_dates(listings, "list_date") if days is None else days

    if feed.lists_removed:
        removed = _filter_feed_lines(feed, listings, removed=True)
        removed_symbols_table(lake, feed).overwrite_partitions(
            removed, covering=get_load_dates()
        )
    row_counter = RowCounter()
    profiles = row_counter.watch(extract_profiles(feed, listings, response_log))
    landing = lake.landing(f"{feed.name}_profiles")
    file_names = landing.write(
        profiles, f"{feed.name}_profiles", col("ingest_date"), covering=get_load_dates()
    )
    logger.info("%s: collected %d profiles", feed.name, row_counter.count)
    return landing.read(file_names, profiles.schema), [
        parse_file_name(name)[1] for name in file_names
    ]


def read_bronze_profiles(
    lake: Lakehouse, days: Collection[date] | None = None
) -> DataFrame:
    """Union all feeds' bronze profiles for ``days`` (default: all) in the schema silver and gold jobs expect.

    The record ID is the response ID, so listings that repeat a symbol produce duplicate
    records. The service doesn't provide the first trade date.
    """
    tables = {
        feed: table
        for feed in FEEDS.values()
        if (table := bronze_table(lake, feed)).exists()
    }
    if not tables:
        raise MissingTableError(f"{lake.database(BRONZE)}.bronze_<feed>_profiles")
    schema = StructType.fromDDL(DATASET_SCHEMAS["bronze_profiles"])

    def read_with_schema(feed: FeedConfig, table: Table) -> DataFrame:
        df = (
            table.read()
            if days is None
            else table.read().where(col("ingest_date").isin(list(days)))
        )
        extra_columns = {
            "feed": lit(feed.name),
            "record_id": col("response_id"),
            "first_trade_date": lit(None),
        }
        return df.withColumns(extra_columns).select(
            [col(field.name).try_cast(field.dataType) for field in schema]
        )

    return reduce(DataFrame.union, starmap(read_with_schema, tables.items()))


def _filter_feed_lines(
    feed: FeedConfig, listings: DataFrame, removed: bool
) -> DataFrame:
    is_removed = lit(False) if feed.removes is None else feed.removes()
    return (
        listings.where((col("feed") == feed.name) & col("symbol").isNotNull())
        .where(is_removed if removed else ~is_removed)
        .select("line_id", "list_date", requested_symbol().alias("symbol"))
    )


def _get_first_valid_responses(feed: FeedConfig, responses: DataFrame) -> DataFrame:
    """Return the first valid response per date and symbol within the feed's attempt limit.

    Each payload is parsed and shuffled once; the cutoff attempt is computed from narrow columns only.
    """
    attempts = responses.where(col("feed") == feed.name).select(
        col("run_date").alias("list_date"),
        "symbol",
        *ATTEMPT_ORDER,
        "error_text",
        "payload",
    )
    if feed.tries == 1:
        return get_valid_records(
            get_earliest_per_key(attempts, _REQUEST_KEY, ATTEMPT_ORDER)
        )
    eligible_attempts = get_top_n_per_key(
        attempts.select(*_REQUEST_KEY, *ATTEMPT_ORDER),
        _REQUEST_KEY,
        ATTEMPT_ORDER,
        feed.tries,
    )
    cutoffs = eligible_attempts.groupBy(*_REQUEST_KEY).agg(
        F.max(struct(*ATTEMPT_ORDER)).alias("_last_try")
    )
    first_valid = get_earliest_per_key(
        get_valid_records(attempts), _REQUEST_KEY, ATTEMPT_ORDER
    ).join(cutoffs, list(_REQUEST_KEY))
    return first_valid.where(struct(*ATTEMPT_ORDER) <= col("_last_try")).drop(
        "_last_try"
    )
