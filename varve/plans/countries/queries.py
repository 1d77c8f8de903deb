"""Query entry points for the country jobs and reports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from varve.functions.keys import padded_key, record_hash
from varve.functions.times import ingest_date
from varve.operators.dedupe import deduplicate_reloads
from varve.operators.numbering import add_row_numbers
from varve.plans import RUN_DATE
from varve.plans.countries import jobs, reports
from varve.sources.datasets import dataset_path, read_dataset, register_dataset
from varve.storage.lakehouse import Lakehouse


def country_landing_to_bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the bronze table after parsing, landing and loading the CSV files."""
    source_path = dataset_path(data_dir, "country_csv_lines")
    return jobs.ingest_countries(Lakehouse.temporary(spark), source_path).read()


def country_bronze_to_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the silver table: deduplicated bronze rows with renamed columns and a four-character key."""
    return (
        jobs.promote_to_silver(_create_lake_with_bronze(spark, data_dir))
        .read()
        .drop("ingest_date")
    )


def country_silver_to_gold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the gold table after publishing silver to it twice."""
    lake = _create_lake_with_bronze(spark, data_dir)
    jobs.promote_to_silver(lake)
    jobs.publish_to_gold(lake)
    return jobs.publish_to_gold(lake).read()


def country_source_to_gold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return row counts per date and layer for a full pipeline run that stops after bronze and then resumes."""
    lake = Lakehouse.temporary(spark)
    jobs.bronze_table(lake).append(
        _read_countries(spark, data_dir).withColumn("ingest_date", ingest_date())
    )
    source_path = dataset_path(data_dir, "country_csv_lines")
    jobs.run_country_pipeline(
        lake, source_path, load_id=str(RUN_DATE), through="bronze"
    )
    jobs.run_country_pipeline(lake, source_path, load_id=str(RUN_DATE))
    return reports.count_rows_per_layer(lake)


def dim_country_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the country dimension, with a version for each change to its tracked columns."""
    return jobs.build_country_history(_create_lake_with_bronze(spark, data_dir)).read()


def country_delivery_faults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count accepted and rejected lines per CSV file to identify files that need to be resent."""
    return reports.summarize_delivery_rejects(
        read_dataset(spark, data_dir, "country_csv_lines")
    )


def stage_row_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows and nulls per ingestion date at each cleaning stage."""
    return reports.audit_clean_up(_read_countries(spark, data_dir))


def country_name_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the countries whose uppercased name contains an unaccented ``A``."""
    return reports.search_countries_by_name(_read_countries(spark, data_dir), "A")


def padded_key_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which numeric codes fit the four-character key and which collide after truncation."""
    return reports.find_key_collisions(_read_countries(spark, data_dir))


def dedupe_across_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate country rows across loads, recording when and how often each was ingested."""
    return deduplicate_reloads(_read_countries(spark, data_dir))


def country_record_hash(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each row with its record hash and a null-safe hash that distinguishes null positions."""
    hash_columns = ["iso2", "iso3", "iso_num", "country"]
    return _read_countries(spark, data_dir).select(
        *hash_columns,
        "ingested_time",
        record_hash(hash_columns).alias("record_hash"),
        record_hash(hash_columns, null_token="<null>").alias("null_safe_hash"),
    )


def country_sequence_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each row a gapless sequence number, ordered by ``iso2``, and a matching padded key."""
    countries = _read_countries(spark, data_dir)
    order_by = ["iso2", "ingested_time", "iso3", "iso_num", "country", "country_common"]
    numbered = add_row_numbers(countries, order_by, "seq_no")
    return numbered.select(
        "seq_no", padded_key(col("seq_no")).alias("seq_id"), *countries.columns
    )


def _read_countries(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_dataset(spark, data_dir, "bronze_countries")


def _create_lake_with_bronze(spark: SparkSession, data_dir: str) -> Lakehouse:
    lake = Lakehouse.temporary(spark)
    register_dataset(jobs.bronze_table(lake), data_dir, "bronze_countries")
    return lake
