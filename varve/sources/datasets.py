"""Input datasets, each stored as a Parquet file or directory in the data directory.

Schemas are declared here to avoid a schema inference job on read. Timestamps are instants. Any
dataset may contain duplicate rows, and any column other than a row's identifiers and event time may be null.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from varve.errors import require_columns
from varve.storage.table import Table

# A Parquet path or a DataFrame.
Source = str | DataFrame

_COMPANY_NAMES_DDL = """
    company_key bigint, company_symbol string,
    company_shortname string, company_fullname string, company_display string,
    industry_key int, business_description string, exchange_key int, location_key int
"""
_COMPANY_DETAILS_DDL = """
    phone string, fax_number string, website string, ipo_date date,
    country_key int, currency_key string, created_at timestamp, updated_at timestamp
"""
_CUSTOMER_DDL = (
    "customer_id bigint, email string, first_name string, datetime_updated timestamp"
)

# Three exchange feeds and one index feed.
FEED_NAMES = ("nasdaq", "nyse", "amex", "sp500")

DATASET_SCHEMAS = {
    # Each feed's daily security listings; line_id increases in list order.
    "symbol_lists": """
        line_id bigint, feed string, list_date date, symbol string, security_name string,
        market_cap double, volume bigint, sector string, industry string
    """,
    # Profile service response log: one row per request, with an error or a JSON payload.
    "profile_responses": """
        response_id bigint, feed string, run_date date, symbol string, fetched_at timestamp,
        error_text string, payload string
    """,
    # Previously ingested company profiles, normally one per feed, symbol and date.
    "bronze_profiles": """
        record_id bigint, feed string, symbol string, short_name string, long_name string, display_name string,
        exchange_code string, sector string, industry string, business_summary string,
        city string, country string, currency string, phone string, fax string, website string,
        first_trade_date date, employees int, total_revenue bigint, market_cap bigint, trailing_pe double,
        ingested_time timestamp
    """,
    # Raw country files: the Latin-1 bytes of each CSV line, numbered from 1.
    "country_csv_lines": "file_id bigint, line_no int, received_at timestamp, raw_line binary",
    # Previously ingested country records.
    "bronze_countries": """
        iso2 string, iso3 string, iso_num int, country string, country_common string, ingested_time timestamp
    """,
    # Raw currency files: one JSON object per file, mapping currency codes to attributes.
    "currency_files": "file_id bigint, received_at timestamp, json_text string",
    # The SCD Type 2 currency dimension before a load.
    "dim_currency": """
        currency_key string, currency_name string, currency_iso_code string,
        created_at timestamp, updated_at timestamp,
        is_current boolean, effective_date timestamp, expiry_date timestamp
    """,
    # Staged company versions to be merged into the dimension.
    "company_updates": f"{_COMPANY_NAMES_DDL}, {_COMPANY_DETAILS_DDL}",
    # The SCD Type 2 company dimension before a load.
    "dim_company": f"""
        {_COMPANY_NAMES_DDL}, previous_name string, name_change_date date, {_COMPANY_DETAILS_DDL},
        is_current boolean, effective_date date, expiry_date date
    """,
    # Dimensions referenced by dim_company's foreign keys. A member may be duplicated under a later surrogate key.
    "dim_exchange": "exchange_key bigint, exchange_code string, exchange_name string",
    "dim_industry": "industry_key bigint, industry string, sector string",
    "dim_location": "location_key bigint, city string, country string",
    # A full snapshot of the source's customers; deleted customers are absent.
    "customer_snapshot": _CUSTOMER_DDL,
    # The source's CDC feed. Events may arrive late or be duplicated.
    "customer_changes": f"change_id bigint, {_CUSTOMER_DDL}, is_deleted boolean, arrived_at timestamp",
    # The SCD Type 2 customer dimension before a load.
    "dim_customer": f"{_CUSTOMER_DDL}, valid_from timestamp, valid_to timestamp, is_current boolean, is_active boolean",
}


def dataset_path(data_dir: str, name: str) -> str:
    """Return a dataset's path in the data directory."""
    return f"{data_dir}/{name}.parquet"


def read_dataset(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a dataset from the data directory using its declared schema."""
    return spark.read.schema(DATASET_SCHEMAS[name]).parquet(
        dataset_path(data_dir, name)
    )


def read_source(spark: SparkSession, source: Source, name: str) -> DataFrame:
    """Read a source in the named dataset's schema. Raise ``MissingColumnsError`` if columns are missing."""
    is_path = isinstance(source, str)
    schema = StructType.fromDDL(DATASET_SCHEMAS[name])
    df = spark.read.parquet(source) if is_path else source
    require_columns(df.columns, schema.names, source if is_path else name)
    return df.to(schema)


def register_dataset(table: Table, data_dir: str, name: str) -> Table:
    """Register a dataset as a table's initial data. The files are never copied or modified."""
    return table.register(
        dataset_path(data_dir, name), read_dataset(table.spark, data_dir, name).schema
    )
