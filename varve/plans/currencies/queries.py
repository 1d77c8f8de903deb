"""Query entry points for the currency jobs."""

from pyspark.sql import DataFrame, SparkSession

from varve.plans import RUN_TIME
from varve.plans.currencies import jobs
from varve.plans.layers.bootstrap import dim_currency
from varve.sources.datasets import dataset_path, read_dataset, register_dataset
from varve.storage.lakehouse import Lakehouse


def currency_landing_to_bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the bronze table after parsing, landing and loading the currency files."""
    source_path = dataset_path(data_dir, "currency_files")
    return (
        jobs.ingest_currencies(Lakehouse.temporary(spark), source_path)
        .read()
        .drop("attributes")
    )


def currency_bronze_to_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the currency dimension after loading the source entries into it."""
    lake = Lakehouse.temporary(spark)
    entries = jobs.parse_currency_files(
        read_dataset(spark, data_dir, "currency_files")
    ).accepted
    jobs.bronze_table(lake).overwrite_partitions(entries)
    register_dataset(dim_currency(lake), data_dir, "dim_currency")
    return jobs.load_currency_dimension(lake, RUN_TIME).read()
