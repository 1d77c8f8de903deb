"""Streaming jobs. Each returns a writer; the caller sets a trigger and starts it."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    explode,
    isnull,
    lit,
    timestamp_seconds,
    unix_seconds,
    when,
)
from pyspark.sql.streaming import DataStreamWriter

from varve.functions.times import utc_date, utc_hour
from varve.operators.checks import first_match
from varve.operators.dedupe import latest_per_key
from varve.operators.history import chain_events
from varve.operators.joins import salted_join
from varve.operators.records import RECORD
from varve.plans.countries.jobs import silver_table, to_silver_schema
from varve.plans.customers.jobs import ATTRIBUTES, CHANGE_ORDER, CUSTOMER
from varve.plans.listings.symbols import requested_symbol
from varve.plans.responses.answers import (
    is_empty_object,
    profile_field,
    with_parsed_records,
)
from varve.storage.lakehouse import BRONZE, GOLD, SILVER, Lakehouse
from varve.storage.scratch import materialize
from varve.storage.table import Table
from varve.streaming.batches import (
    BUCKET_COLUMN,
    BUCKET_BYTES,
    append_new_rows,
    create_bucketed_table,
    for_each_batch,
    build_batch_filters,
    get_new_rows,
    upsert_buckets,
)

# The status code that prefixes the error text of a throttled request.
THROTTLED_PREFIX = "429"

_REQUEST_COLUMNS = ("feed", "run_date", "symbol")
_RESPONSE_COLUMNS = ("response_id", *_REQUEST_COLUMNS, "fetched_at")


def usable_responses_table(lake: Lakehouse) -> Table:
    return lake.table(BRONZE, "bronze_usable_responses", ["run_date"])


def unusable_responses_table(lake: Lakehouse) -> Table:
    return lake.table(BRONZE, "bronze_unusable_responses", ["run_date"])


def customer_states_table(lake: Lakehouse) -> Table:
    """Return the table of each customer's latest change. Tombstones stop older changes from undoing deletes."""
    return lake.table(SILVER, "customer_states", [BUCKET_COLUMN])


def customer_history_table(lake: Lakehouse) -> Table:
    """Return the customer history table. Tombstones are retained to close late-arriving versions."""
    return lake.table(SILVER, "customer_history", [BUCKET_COLUMN])


def fetch_outcomes_table(lake: Lakehouse) -> Table:
    return lake.table(GOLD, "hourly_fetch_outcomes", ["fetch_date"])


def answered_lines_table(lake: Lakehouse) -> Table:
    return lake.table(SILVER, "answered_lines", ["run_date"])


def responses_to_bronze(lake: Lakehouse, responses: DataFrame) -> DataStreamWriter:
    """Deduplicate responses into bronze, routing those without a profile to the unusable responses table."""
    rejection_rules = {
        "failed": col("error_text").isNotNull(),
        "not_a_json_object": isnull(RECORD),
        "empty_object": is_empty_object(),
    }
    is_usable = isnull("reason")
    classified_df = (
        with_parsed_records(responses)
        .withColumn("reason", first_match(rejection_rules))
        .select(
            *_RESPONSE_COLUMNS,
            profile_field("long_name"),
            profile_field("market_cap"),
            "error_text",
            when(~is_usable, col("payload")).alias("payload"),
            "reason",
        )
    )

    def route_responses(df: DataFrame) -> list[tuple[Table, DataFrame]]:
        return [
            (
                usable_responses_table(lake),
                df.where(is_usable).drop("error_text", "payload", "reason"),
            ),
            (
                unusable_responses_table(lake),
                df.where(~is_usable).drop("long_name", "market_cap"),
            ),
        ]

    def process_batch(batch_df: DataFrame) -> None:
        materialized_df = materialize(batch_df)
        filters = build_batch_filters(materialized_df, "run_date", "response_id")
        for table, df in route_responses(materialized_df):
            append_new_rows(table, df, ["response_id"], filters.rows)

    for table, df in route_responses(classified_df):
        table.create(df.schema)
    return for_each_batch(
        classified_df, lake.stream_progress("responses_to_bronze"), process_batch
    )


def countries_to_silver(lake: Lakehouse, countries: DataFrame) -> DataStreamWriter:
    """Deduplicate bronze country rows and append them to silver."""
    silver_df = to_silver_schema(countries)
    table = silver_table(lake).create(silver_df.schema)

    def process_batch(batch_df: DataFrame) -> None:
        append_new_rows(
            table,
            batch_df,
            batch_df.columns,
            build_batch_filters(
                batch_df, "ingest_date", "unix_micros(ingested_time)"
            ).rows,
        )

    return for_each_batch(
        silver_df, lake.stream_progress("countries_to_silver"), process_batch
    )


def customer_states(
    lake: Lakehouse, changes: DataFrame, bucket_bytes: int = BUCKET_BYTES
) -> DataStreamWriter:
    """Upsert the latest change for each customer."""
    table = customer_states_table(lake)
    states_df = changes.select(
        "customer_id", "change_id", *ATTRIBUTES, "datetime_updated", "is_deleted"
    )

    def process_batch(batch_df: DataFrame) -> None:
        select_latest = partial(latest_per_key, keys=CUSTOMER.keys, order=CHANGE_ORDER)
        upsert_buckets(table, batch_df, CUSTOMER.keys, select_latest, bucket_bytes)

    create_bucketed_table(table, states_df.schema.toDDL())
    return for_each_batch(
        states_df, lake.stream_progress("customer_states"), process_batch
    )


def customer_history(
    lake: Lakehouse, changes: DataFrame, bucket_bytes: int = BUCKET_BYTES
) -> DataStreamWriter:
    """Maintain SCD Type 2 customer history. A late change splits the version valid at its event time."""
    table = customer_history_table(lake)
    events_df = changes.select(
        "customer_id",
        col("datetime_updated").alias("valid_from"),
        "change_id",
        *ATTRIBUTES,
        "is_deleted",
    )

    def process_batch(batch_df: DataFrame) -> None:
        build_history = partial(chain_events, spec=CUSTOMER, precedence=["change_id"])
        upsert_buckets(table, batch_df, CUSTOMER.keys, build_history, bucket_bytes)

    create_bucketed_table(
        table, f"{events_df.schema.toDDL()}, valid_to timestamp, is_current boolean"
    )
    return for_each_batch(
        events_df, lake.stream_progress("customer_history"), process_batch
    )


def fetch_outcomes(lake: Lakehouse, responses: DataFrame) -> DataStreamWriter:
    """Maintain response and error counts per feed and UTC hour.

    A narrow ledger table stores deduplicated responses. Each batch recomputes the counts in its
    date partitions from its earliest hour onward.
    """
    error_text = col("error_text")
    outcomes_df = responses.select(
        "response_id",
        "feed",
        "fetched_at",
        error_text.isNotNull().alias("is_error"),
        error_text.startswith(THROTTLED_PREFIX).alias("is_throttled"),
        utc_date("fetched_at").alias("fetch_date"),
    )

    def aggregate_hourly(df: DataFrame) -> DataFrame:
        return df.groupBy(
            "fetch_date", "feed", utc_hour("fetched_at").alias("window_start")
        ).agg(
            count("*").alias("response_count"),
            count_if("is_error").alias("error_count"),
            count_if("is_throttled").alias("throttled_count"),
            F.max("fetched_at").alias("last_fetched_at"),
        )

    ledger_table = lake.table(SILVER, "fetch_ledger", ["fetch_date"]).create(
        outcomes_df.schema
    )
    counts_table = fetch_outcomes_table(lake).create(
        aggregate_hourly(outcomes_df).schema
    )

    def process_batch(batch_df: DataFrame) -> None:
        filters = build_batch_filters(batch_df, "fetch_date", "response_id")
        append_new_rows(ledger_table, batch_df, ["response_id"], filters.rows)
        first_hour = timestamp_seconds(
            lit(batch_df.agg(F.min(unix_seconds(utc_hour("fetched_at")))).first()[0])
        )
        recomputed_df = aggregate_hourly(
            ledger_table.read().where(
                filters.partitions & (col("fetched_at") >= first_hour)
            )
        )
        unchanged_df = counts_table.read().where(
            filters.partitions & (col("window_start") < first_hour)
        )
        counts_table.overwrite_partitions(recomputed_df.unionByName(unchanged_df))

    return for_each_batch(
        outcomes_df, lake.stream_progress("fetch_outcomes"), process_batch
    )


def answered_lines(
    lake: Lakehouse, lines: DataFrame, responses: DataFrame
) -> DataStreamWriter:
    """Join listing lines to their successful responses and append the matches, regardless of arrival order.

    Both inputs are stored in a state table. Each batch joins new lines to all responses for their dates,
    and existing lines to new responses, so each match is produced once. Unlike a stream-stream join,
    the salted join splits a symbol that is skewed on both sides across many tasks.
    """
    listings_df = lines.select(
        "line_id",
        "feed",
        col("list_date").alias("run_date"),
        requested_symbol().alias("symbol"),
        "security_name",
    )
    successful_responses_df = responses.where(isnull("error_text")).select(
        *_RESPONSE_COLUMNS
    )
    combined_df = listings_df.unionByName(
        successful_responses_df, allowMissingColumns=True
    ).where(col("symbol").isNotNull())
    events_df = combined_df.withColumn("is_line", col("line_id").isNotNull())

    output_columns = ["line_id", *_RESPONSE_COLUMNS, "security_name"]
    dedupe_keys = ["line_id", "response_id"]
    state_table = lake.table(
        SILVER, "answered_lines_arrivals", ["run_date", "is_line"]
    ).create(events_df.schema)
    output_table = answered_lines_table(lake).create(
        events_df.select(*output_columns).schema
    )

    def process_batch(batch_df: DataFrame) -> None:
        filters = build_batch_filters(batch_df, "run_date", *dedupe_keys)
        new_df = materialize(
            get_new_rows(state_table, batch_df, dedupe_keys, filters.rows), ["is_line"]
        )
        existing_df = state_table.read().where(filters.partitions)
        all_events_df = new_df.withColumn("_new", lit(True)).unionByName(
            existing_df.withColumn("_new", lit(False))
        )
        # All responses join to new lines; new responses also join to existing lines.
        is_new_join_key = explode(
            when(col("_new"), lit([True, False])).otherwise(lit([True]))
        ).alias("_new")
        joined_df = salted_join(
            all_events_df.where("is_line").select(*listings_df.columns, "_new"),
            all_events_df.where("NOT is_line").select(
                *_RESPONSE_COLUMNS, is_new_join_key
            ),
            [*_REQUEST_COLUMNS, "_new"],
        )
        # Update the state only after writing the matches, so that a retried batch still treats its rows as new.
        append_new_rows(
            output_table, joined_df.select(*output_columns), dedupe_keys, filters.rows
        )
        state_table.append(new_df)

    return for_each_batch(
        events_df, lake.stream_progress("answered_lines"), process_batch
    )


# Maps each job name to its function and streaming input datasets.
STREAMS = {
    "responses_to_bronze": (responses_to_bronze, ["profile_responses"]),
    "countries_to_silver": (countries_to_silver, ["bronze_countries"]),
    "customer_states": (customer_states, ["customer_changes"]),
    "customer_history": (customer_history, ["customer_changes"]),
    "fetch_outcomes": (fetch_outcomes, ["profile_responses"]),
    "answered_lines": (answered_lines, ["symbol_lists", "profile_responses"]),
}
