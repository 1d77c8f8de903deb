"""Query entry points for the bootstrap, load and catalog jobs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, count, count_distinct, lit

from varve.functions.times import ingest_date
from varve.plans.layers.bootstrap import bootstrap, seed_dimensions
from varve.plans.layers.inventory import profile_column_completeness, summarize_tables
from varve.plans.layers.loading import load_landing_files
from varve.sources.datasets import read_dataset, register_dataset
from varve.storage.lakehouse import BRONZE, GOLD, SANDBOX, SILVER, Lakehouse
from varve.storage.landing import parse_file_name

PREVIEW_ROWS = 5


def bootstrap_layers_and_dimensions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bootstrap the layers, seed both dimensions, bootstrap again and report column completeness."""
    lake = Lakehouse.temporary(spark)
    bootstrap(spark, lake.base, lake.prefix)
    seed_dimensions(
        lake,
        read_dataset(spark, data_dir, "dim_company"),
        read_dataset(spark, data_dir, "dim_currency"),
    )
    bootstrap(spark, lake.base, lake.prefix)
    return profile_column_completeness(lake, GOLD, "dim_company").union(
        profile_column_completeness(lake, SILVER, "dim_currency")
    )


def landing_files_to_bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land profiles by feed and day, load them, reload each feed's latest file and summarize each partition."""
    lake = Lakehouse.temporary(spark)
    landing = lake.landing("profiles")
    profiles = read_dataset(spark, data_dir, "bronze_profiles").withColumn(
        "ingest_date", ingest_date()
    )
    file_stem = concat("feed", lit("_profiles"))
    file_date = col("ingest_date")
    file_names = landing.write(profiles, file_stem, file_date)
    latest_by_stem = {parse_file_name(name)[0]: name for name in sorted(file_names)}

    for files_to_load in (file_names, list(latest_by_stem.values())):
        table = load_landing_files(
            lake,
            landing.path,
            BRONZE,
            "profiles",
            ["feed", "ingest_date"],
            files_to_load,
        )

    # The catalog stores empty partition values as null. Source feeds are never null, so restore the empty string.
    bronze_df = table.create(profiles.schema).read().fillna("", "feed")
    return bronze_df.groupBy("feed", "ingest_date").agg(
        landing.file_name(file_stem, file_date).alias("landing_name"),
        count("*").alias("row_count"),
        count_distinct("symbol").alias("symbol_count"),
        F.sum(col("market_cap").cast("decimal(38,0)")).alias("market_cap_sum"),
    )


def catalog_drop_and_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register five datasets, drop one twice and summarize them along with two nonexistent tables."""
    registered_tables = [
        (BRONZE, "bronze_countries"),
        (BRONZE, "currency_files"),
        (SILVER, "dim_currency"),
        (GOLD, "dim_company"),
        (SANDBOX, "dim_customer"),
    ]
    lake = Lakehouse.temporary(spark)
    lake.create_database(SANDBOX)
    for layer, table_name in registered_tables:
        register_dataset(lake.table(layer, table_name), data_dir, table_name)
    for _ in range(2):
        lake.table(BRONZE, "currency_files").drop()
    return summarize_tables(
        lake, [*registered_tables, (GOLD, "dim_country"), ("missing_db", "dim_company")]
    )


def table_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview a few rows of a catalog table with all columns. The scan stops once the limit is reached."""
    table = Lakehouse.temporary(spark).table(BRONZE, "bronze_countries")
    return (
        register_dataset(table, data_dir, "bronze_countries").read().limit(PREVIEW_ROWS)
    )
