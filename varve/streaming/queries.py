"""Entry points for the streaming jobs. Each replays its datasets as streams, with one restart."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from varve.plans.countries.jobs import silver_table
from varve.sources.datasets import read_dataset
from varve.storage.lakehouse import Lakehouse
from varve.storage.table import Table
from varve.streaming import jobs
from varve.streaming.batches import BUCKET_COLUMN
from varve.streaming.replay import replay


def stream_responses_to_bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the deduplicated usable responses from bronze."""
    lake = _replay_job(spark, data_dir, "responses_to_bronze")
    return jobs.usable_responses_table(lake).read()


def stream_country_to_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the silver country rows, deduplicated within and across batches."""
    lake = _replay_job(spark, data_dir, "countries_to_silver")
    return silver_table(lake).read().drop("ingest_date")


def stream_customer_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest state of each non-deleted customer."""
    lake = _replay_job(spark, data_dir, "customer_states")
    return _read_non_deleted_rows(jobs.customer_states_table(lake))


def stream_customer_scd2(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the SCD Type 2 customer history, with late changes placed in event-time order."""
    lake = _replay_job(spark, data_dir, "customer_history")
    return _read_non_deleted_rows(jobs.customer_history_table(lake))


def stream_fetch_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return counts of responses, errors and throttled requests per feed and hour."""
    lake = _replay_job(spark, data_dir, "fetch_outcomes")
    return jobs.fetch_outcomes_table(lake).read().drop("fetch_date")


def stream_listing_response_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return listing lines joined to their successful responses."""
    lake = _replay_job(spark, data_dir, "answered_lines")
    return jobs.answered_lines_table(lake).read()


def _replay_job(spark: SparkSession, data_dir: str, job_name: str) -> Lakehouse:
    lake, (job, datasets) = Lakehouse.temporary(spark), jobs.STREAMS[job_name]
    replay(
        partial(job, lake), *(read_dataset(spark, data_dir, name) for name in datasets)
    )
    return lake


def _read_non_deleted_rows(table: Table) -> DataFrame:
    return table.read().where(~col("is_deleted")).drop("is_deleted", BUCKET_COLUMN)
