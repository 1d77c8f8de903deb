"""Parse and classify profile service responses."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, is_variant_null, isnull, size, when

from varve.functions.variants import as_finite_number, as_integer, as_number, as_text
from varve.operators.checks import first_match
from varve.operators.dedupe import drop_exact_duplicates
from varve.operators.records import RECORD, parse_records

# Identifies one daily load of responses for a feed.
LOAD_KEY = ("feed", "run_date")
# Orders the attempts of a single request.
ATTEMPT_ORDER = ("fetched_at", "response_id")

# Profile attributes extracted into columns: column name -> (payload key, converter).
PROFILE_FIELDS = {
    "short_name": ("shortName", as_text),
    "long_name": ("longName", as_text),
    "display_name": ("displayName", as_text),
    "exchange_code": ("exchange", as_text),
    "sector": ("sector", as_text),
    "industry": ("industry", as_text),
    "business_summary": ("longBusinessSummary", as_text),
    "city": ("city", as_text),
    "country": ("country", as_text),
    "currency": ("currency", as_text),
    "phone": ("phone", as_text),
    "fax": ("fax", as_text),
    "website": ("website", as_text),
    "employees": ("fullTimeEmployees", as_integer),
    "total_revenue": ("totalRevenue", as_integer),
    "market_cap": ("marketCap", as_finite_number),
    "trailing_pe": ("trailingPE", as_finite_number),
}


def with_parsed_records(responses: DataFrame) -> DataFrame:
    """Parse each payload into ``record``, which is null if the request failed or the payload isn't a JSON object."""
    return parse_records(responses, when(isnull("error_text"), col("payload")))


def get_valid_records(responses: DataFrame) -> DataFrame:
    """Return the responses with a non-null ``record``, including duplicates."""
    parsed_df = with_parsed_records(responses.where(isnull("error_text")))
    return parsed_df.where(col(RECORD).isNotNull()).drop("error_text", "payload")


def get_distinct_records(responses: DataFrame) -> DataFrame:
    """Return the deduplicated responses with a non-null ``record``."""
    return get_valid_records(drop_exact_duplicates(responses, ["response_id"]))


def profile_field(name: str) -> Column:
    """Extract one of the ``PROFILE_FIELDS`` from ``record``."""
    payload_key, converter = PROFILE_FIELDS[name]
    return converter(col(RECORD)[payload_key]).alias(name)


def is_empty_object() -> Column:
    """Check whether the record is an empty JSON object."""
    return size(RECORD) == 0


def lacks_market_cap() -> Column:
    """Check whether the record's market cap is missing, null or numeric zero. Any string counts as present."""
    market_cap = col(RECORD)["marketCap"]
    return (
        market_cap.isNull()
        | is_variant_null(market_cap)
        | as_number(market_cap).eqNullSafe(0)
    )


def classify_responses(responses: DataFrame) -> DataFrame:
    """Return each distinct response's ``status`` and whether the request should be retried.

    Deduplication runs after the payloads are dropped, to avoid shuffling them.
    """
    status_conditions = {
        "ERROR": isnull(RECORD),
        "NO_DATA": is_empty_object(),
        "FILTERED": lacks_market_cap(),
    }
    return (
        with_parsed_records(responses)
        .select(
            "response_id",
            *LOAD_KEY,
            "symbol",
            first_match(status_conditions, otherwise="OK").alias("status")
        )
        .distinct()
        .withColumn("should_retry", col("status") == "ERROR")
    )
