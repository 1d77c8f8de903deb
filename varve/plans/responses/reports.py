"""Reports on profile service requests and response payload schemas."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_join,
    array_remove,
    array_sort,
    bool_or,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    count_if,
    explode,
    explode_outer,
    is_variant_null,
    isnull,
    lit,
    map_keys,
    posexplode_outer,
    row_number,
    size,
    when,
)

from varve.errors import MissingColumnsError, to_name_list
from varve.functions.variants import json_type
from varve.operators.cleaning import convert_values, numeric_keys
from varve.operators.dedupe import get_top_n_per_key
from varve.operators.joins import lookup
from varve.operators.records import RECORD, explode_members
from varve.operators.snapshots import diff_snapshots
from varve.plans.listings.symbols import requested_symbol
from varve.plans.responses.answers import (
    LOAD_KEY,
    ATTEMPT_ORDER,
    get_distinct_records,
    get_valid_records,
    with_parsed_records,
)
from varve.storage.scratch import materialize


def check_load_columns(
    responses: DataFrame, required: str | Sequence[str]
) -> DataFrame:
    """Return each load's ``column_count``, missing required keys and ``passed`` flag."""
    required_keys = to_name_list(required)
    key_col = col("key_name")
    keys_df = with_parsed_records(responses).select(
        *LOAD_KEY, explode_outer(map_keys(RECORD)).alias("key_name")
    )
    missing_keys = array_except(
        lit(required_keys), collect_set(when(key_col.isin(required_keys), key_col))
    )
    return (
        keys_df.distinct()
        .groupBy(*LOAD_KEY)
        .agg(
            count(key_col).alias("column_count"),
            missing_keys.alias("missing_columns"),
            (size(missing_keys) == 0).alias("passed"),
        )
    )


def require_load_columns(responses: DataFrame, required: str | Sequence[str]) -> None:
    """Raise ``MissingColumnsError`` listing every required key that is missing from at least one load."""
    check_results = check_load_columns(responses, required)
    missing_keys = {
        name
        for (name,) in check_results.select(explode("missing_columns"))
        .distinct()
        .collect()
    }
    if missing_keys:
        raise MissingColumnsError(
            [name for name in to_name_list(required) if name in missing_keys], "a load"
        )


def summarize_payload_keys(responses: DataFrame) -> DataFrame:
    """Return present, non-null and missing counts, and first and last seen dates, per feed and payload key."""
    # Every record has exactly one row at position 0 (null if empty), so the same pass can count records.
    exploded_entries = posexplode_outer(RECORD).alias("position", "key_name", "value")
    entries = get_distinct_records(responses).select(*LOAD_KEY, exploded_entries)
    key_stats = materialize(
        entries.groupBy("feed", "key_name").agg(
            count("*").alias("present_count"),
            count_if(~is_variant_null("value")).alias("filled_count"),
            F.min("run_date").alias("first_run_date"),
            F.max("run_date").alias("last_run_date"),
            count_if(coalesce("position", lit(0)) == 0).alias("first_rows"),
        )
    )
    feed_totals = key_stats.groupBy("feed").agg(F.sum("first_rows").alias("records"))
    return lookup(
        key_stats.where(col("key_name").isNotNull()), feed_totals, ["feed"]
    ).select(
        "feed",
        "key_name",
        "present_count",
        "filled_count",
        (col("records") - col("present_count")).alias("missing_count"),
        "first_run_date",
        "last_run_date",
    )


def extract_clean_values(responses: DataFrame) -> DataFrame:
    """Extract scalar payload values as numbers or text, dropping missing and infinite values."""
    # Duplicates don't affect whether a key is numeric, so type inference skips deduplication.
    numeric_keys_df = numeric_keys(
        explode_members(get_valid_records(responses)), LOAD_KEY
    )
    values = convert_values(
        explode_members(get_distinct_records(responses)), numeric_keys_df
    )
    has_value = col("number_value").isNotNull() | col("text_value").isNotNull()
    scalars = values.where(has_value & ~col("json_type").isin("array", "object"))
    return scalars.select("response_id", "key_name", "number_value", "text_value")


def detect_schema_drift(responses: DataFrame) -> DataFrame:
    """Return the keys that were ``added``, ``removed`` or ``retyped`` since their feed's previous load."""
    entries = get_valid_records(responses).select(
        *LOAD_KEY, explode_outer(RECORD).alias("key_name", "value")
    )
    json_types = array_sort(array_remove(collect_list("json_type"), "null"))
    # A load of empty objects produces a row with a null key, so it still counts as a load.
    load_schemas = materialize(
        entries.select(
            *LOAD_KEY, "key_name", json_type(col("value")).alias("json_type")
        )
        .distinct()
        .groupBy(*LOAD_KEY, "key_name")
        .agg(array_join(json_types, ",").alias("types"))
    )
    keys_df = load_schemas.where(col("key_name").isNotNull())
    changes = diff_snapshots(
        keys_df, load_schemas, *LOAD_KEY, "key_name", value="types", changed="retyped"
    )
    column_renames = {
        "change": "drift",
        "old_value": "old_types",
        "new_value": "new_types",
    }
    return changes.withColumnsRenamed(column_renames).drop("previous_date")


def summarize_fetch_coverage(listings: DataFrame, responses: DataFrame) -> DataFrame:
    """Count the listed symbols that succeeded, failed or were never requested, per feed and date.

    ``unlisted`` counts the symbols that were requested but aren't on the list.
    """
    listed_df = listings.select(
        "feed",
        col("list_date").alias("run_date"),
        requested_symbol().alias("symbol"),
        (requested_symbol() != "").alias("is_listed"),
    )
    requested_df = responses.select(
        *LOAD_KEY, "symbol", isnull("error_text").alias("is_answered")
    )
    symbols = (
        listed_df.unionByName(requested_df, allowMissingColumns=True)
        .groupBy(*LOAD_KEY, "symbol")
        .agg(
            (count_if("is_listed") > 0).alias("is_listed"),
            bool_or("is_answered").alias("is_answered"),
        )
    )
    is_listed = col("is_listed")
    is_answered = col("is_answered")
    return symbols.groupBy(*LOAD_KEY).agg(
        count_if(is_listed).alias("listed"),
        count_if(is_listed & is_answered).alias("answered"),
        count_if(is_listed & ~is_answered).alias("failed"),
        count_if(is_listed & is_answered.isNull()).alias("never_asked"),
        count_if(~is_listed & is_answered.isNotNull()).alias("unlisted"),
    )


def summarize_retry_outcomes(responses: DataFrame, max_attempts: int) -> DataFrame:
    """Count symbols per feed and date by the attempt that returned their first valid response.

    ``answered_at_try`` is null for symbols with no valid response within ``max_attempts``. The counts
    show the effect of raising or lowering the attempt limit by one.
    """
    request_key = [*LOAD_KEY, "symbol"]
    attempts = with_parsed_records(responses).select(
        *request_key, *ATTEMPT_ORDER, col(RECORD).isNotNull().alias("is_valid")
    )
    attempt_no = row_number().over(
        Window.partitionBy(*request_key).orderBy(*ATTEMPT_ORDER)
    )
    return (
        get_top_n_per_key(attempts, request_key, ATTEMPT_ORDER, max_attempts)
        .withColumn("try_no", attempt_no)
        .groupBy(*request_key)
        .agg(F.min(when(col("is_valid"), col("try_no"))).alias("answered_at_try"))
        .groupBy(*LOAD_KEY, "answered_at_try")
        .agg(count("*").alias("symbol_count"))
    )
