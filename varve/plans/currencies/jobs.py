"""Currency load jobs."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnull, lit, transform_values, when

from varve.functions.keys import padded_key
from varve.functions.times import ingest_date
from varve.functions.variants import as_text, is_integer, json_type
from varve.operators.checks import ValidationResult, build_length_checks, validate_rows
from varve.operators.dimension import Dimension
from varve.operators.numbering import add_row_numbers
from varve.operators.records import explode_members, parse_keyed_objects
from varve.operators.scd import get_versions_to_insert
from varve.plans.dimensions import add_materialized_versions
from varve.plans.layers.bootstrap import dim_currency
from varve.plans.layers.loading import BY_INGEST_DATE, add_ingestion_metadata
from varve.sources.deliveries import read_json_deliveries
from varve.storage import scratch
from varve.storage.lakehouse import BRONZE, SILVER, Lakehouse
from varve.storage.partitions import iter_distinct_dates
from varve.storage.table import Table

CURRENCY = Dimension(
    ["currency_iso_code"],
    "created_at",
    valid_from="effective_date",
    valid_to="expiry_date",
)

# Maximum lengths of the dimension's name and code columns.
MAX_LENGTHS = {"currency_name": 30, "currency_code": 10}


def bronze_table(lake: Lakehouse) -> Table:
    return lake.table(BRONZE, "bronze_currency_profiles", BY_INGEST_DATE)


def rejected_files_table(lake: Lakehouse) -> Table:
    return lake.table(BRONZE, "bronze_currency_rejects", BY_INGEST_DATE)


def rejected_entries_table(lake: Lakehouse) -> Table:
    return lake.table(SILVER, "currency_entry_rejects")


def parse_currency_files(files: DataFrame) -> ValidationResult:
    """Parse one bronze row per file and currency code, rejecting files that aren't JSON objects of objects.

    Rows have name, sign, digits and ingestion metadata columns. ``attributes`` retains every attribute as a string.
    """
    documents, rejected = parse_keyed_objects(files, "json_text")
    raw_values = col("value")
    string_values = col("attributes")
    entries = explode_members(add_ingestion_metadata(documents, col("received_at")))
    accepted = entries.withColumn(
        "attributes", transform_values(raw_values, lambda _, value: as_text(value))
    ).select(
        "file_id",
        col("key_name").alias("currency_code"),
        string_values["name"].alias("currency_name"),
        string_values["sign"].alias("currency_sign"),
        _parse_digit_count(raw_values["digits"], string_values["digits"]).alias(
            "digits"
        ),
        "attributes",
        "ingested_time",
        "ingest_date",
    )
    return ValidationResult(
        accepted, rejected.withColumn("ingest_date", ingest_date("received_at"))
    )


def ingest_currencies(lake: Lakehouse, source_path: str) -> Table:
    """Land the files at ``source_path`` and overwrite their bronze date partitions, quarantining malformed files."""
    raw_files = read_json_deliveries(lake.spark, source_path)
    entries, rejected = parse_currency_files(raw_files)
    rejected_files_table(lake).overwrite_partitions(
        rejected, covering=iter_distinct_dates(raw_files, ingest_date("received_at"))
    )
    landing = lake.landing("currency_profiles")
    file_names = landing.write(entries, "currency_profiles", col("ingest_date"))
    return bronze_table(lake).overwrite_partitions(
        landing.read(file_names, entries.schema), grouped=True
    )


@scratch.scope()
def load_currency_dimension(lake: Lakehouse, run_time: datetime) -> Table:
    """Insert a version for each new or changed currency code from its latest valid bronze entry.

    Invalid entries are quarantined with a rejection reason. Rerunning on the same data adds no versions.
    """
    entries = bronze_table(lake).read()
    table = dim_currency(lake)
    dimension = table.read()
    accepted, rejected = validate_rows(
        entries,
        {"missing_name": isnull("currency_name"), **build_length_checks(MAX_LENGTHS)},
    )
    rejected_entries_table(lake).replace(rejected)

    candidates = accepted.select(
        col("currency_code").alias("currency_iso_code"),
        "currency_name",
        col("ingested_time").alias("created_at"),
        col("ingested_time").alias("updated_at"),
        "file_id",
    )
    changes = add_row_numbers(
        get_versions_to_insert(candidates, dimension, CURRENCY, tie_break="file_id"),
        CURRENCY.keys,
        "number",
    )
    new_versions = changes.withColumn(
        "currency_key", padded_key(_max_numeric_key(dimension) + col("number"))
    )
    add_materialized_versions(table, new_versions, CURRENCY, run_time)
    return table


def _parse_digit_count(raw_value: Column, string_value: Column) -> Column:
    """Parse one to nine digits, quoted or unquoted, as an int. Return null otherwise, e.g. for the number 2.0."""
    is_integer_or_string = is_integer(raw_value) | (json_type(raw_value) == "string")
    return when(
        is_integer_or_string & string_value.rlike(r"\A[0-9]{1,9}\z"),
        string_value.try_cast("int"),
    )


def _max_numeric_key(dimension: DataFrame) -> Column:
    """Return the numeric maximum of the all-digit keys, or 0 if there are none."""
    key = col("currency_key")
    max_key = dimension.where(key.rlike(r"\A[0-9]+\z")).agg(
        F.max(key.try_cast("decimal(37,0)"))
    )
    return coalesce(max_key.scalar(), lit(0))
