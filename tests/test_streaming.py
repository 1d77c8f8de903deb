"""Tests for streaming jobs across micro-batches. All customer data is synthetic."""

from collections.abc import Callable
from functools import partial
from itertools import product

import pytest
from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from tests.support import assert_rows, at, create_df, get_physical_plan
from varve import Lakehouse, Table
from varve.plans.countries.jobs import silver_table
from varve.sources.datasets import DATASET_SCHEMAS, read_dataset
from varve.sources.deliveries import read_screener_csv
from varve.storage import scratch
from varve.storage.lakehouse import SILVER
from varve.streaming import jobs
from varve.streaming.batches import BUCKET_COLUMN, create_bucketed_table, upsert_buckets

OUTPUTS = {
    "responses_to_bronze": [jobs.usable_responses_table, jobs.unusable_responses_table],
    "countries_to_silver": [silver_table],
    "customer_states": [jobs.customer_states_table],
    "customer_history": [jobs.customer_history_table],
    "fetch_outcomes": [jobs.fetch_outcomes_table],
    "answered_lines": [jobs.answered_lines_table],
}


class StreamingJobHarness:
    """Run a streaming job on file source directories, restarting the query for each run."""

    def __init__(self, lake: Lakehouse, job_name: str, **options: object):
        self._lake = lake
        self._job: Callable[..., DataStreamWriter] = partial(
            jobs.STREAMS[job_name][0], **options
        )
        self._folders = {
            name: scratch.new_folder(lake.spark) for name in jobs.STREAMS[job_name][1]
        }

    def run(self, **input_dfs: DataFrame) -> None:
        """Append each DataFrame to the named dataset's source directory and process the new data."""
        for name, df in input_dfs.items():
            df.write.parquet(self._folders[name], mode="append")
        self._writer().start().awaitTermination()

    def run_without_progress(self) -> None:
        """Replay all input with a fresh checkpoint, simulating a crash before the batches were committed."""
        self._writer().option(
            "checkpointLocation", scratch.new_folder(self._lake.spark)
        ).start().awaitTermination()

    def _writer(self) -> DataStreamWriter:
        spark = self._lake.spark
        streams = [
            spark.readStream.schema(DATASET_SCHEMAS[name]).parquet(path)
            for name, path in self._folders.items()
        ]
        return self._job(self._lake, *streams).trigger(availableNow=True)


def create_changes_df(spark, *changes: tuple[int, int, str | None]) -> DataFrame:
    """Create CDC records from (customer ID, day, name) tuples; a missing name marks a delete."""
    rows = [
        (100 * customer + day, customer, None, name, at(day), not name, at(20))
        for customer, day, name in changes
    ]
    return create_df(spark, DATASET_SCHEMAS["customer_changes"], rows)


@pytest.mark.parametrize("job_name", jobs.STREAMS)
def test_batch_replay_is_idempotent(spark, lake, sample_data, job_name):
    harness = StreamingJobHarness(lake, job_name)
    harness.run(
        **{
            name: read_dataset(spark, sample_data, name)
            for name in jobs.STREAMS[job_name][1]
        }
    )
    snapshots = [
        (get_table(lake), get_table(lake).read().collect())
        for get_table in OUTPUTS[job_name]
    ]
    harness.run_without_progress()
    for table, expected_rows in snapshots:
        assert expected_rows
        assert_rows(table.read(), expected_rows)


def test_stream_join_matches_all_listings_from_two_same_day_downloads(
    spark, lake, tmp_path
):
    (tmp_path / "screener.csv").write_text("Symbol\nA\nB\n")
    harness = StreamingJobHarness(lake, "answered_lines")
    day = at(2).date()
    requests = list(product(["nyse", "amex"], "AB"))
    responses = [
        (index, feed, day, symbol, at(2), None, "{}")
        for index, (feed, symbol) in enumerate(requests)
    ]
    nyse_df, amex_df = (
        read_screener_csv(spark, f"{tmp_path}/screener.csv", feed, day)
        for feed in ("nyse", "amex")
    )
    harness.run(symbol_lists=nyse_df)
    harness.run(
        symbol_lists=amex_df,
        profile_responses=create_df(
            spark, DATASET_SCHEMAS["profile_responses"], responses
        ),
    )
    assert_rows(
        jobs.answered_lines_table(lake).read().select("feed", "symbol"), requests
    )


def test_only_newer_change_restores_deleted_customer(spark, lake):
    harness = StreamingJobHarness(lake, "customer_states")
    harness.run(customer_changes=create_changes_df(spark, (1, 5, None), (2, 5, None)))
    harness.run(
        customer_changes=create_changes_df(spark, (1, 4, "Older"), (2, 6, "Newer"))
    )
    active_df = jobs.customer_states_table(lake).read().where("NOT is_deleted")
    assert_rows(active_df.select("customer_id", "first_name"), [(2, "Newer")])


def test_late_arriving_change_splits_existing_version_and_rewrites_only_its_bucket(
    spark, lake
):
    harness = StreamingJobHarness(lake, "customer_history", bucket_bytes=10_000)
    table = jobs.customer_history_table(lake)
    other_changes = [(customer, 1, "Other") for customer in range(2, 8000)]
    harness.run(
        customer_changes=create_changes_df(
            spark, (1, 1, "First"), (1, 9, None), *other_changes
        )
    )
    initial_files = set(table.read().inputFiles())
    harness.run(customer_changes=create_changes_df(spark, (1, 4, "Late")))
    assert_rows(
        table.read()
        .where("customer_id = 1 AND NOT is_deleted")
        .select("first_name", "valid_from", "valid_to"),
        [("First", at(1), at(4)), ("Late", at(4), at(9))],
    )
    assert len(initial_files - set(table.read().inputFiles())) == 1 < len(initial_files)


@pytest.mark.parametrize("stored_keys", [2000, 20_000])
def test_upsert_shuffles_only_rows_matching_batch_keys_regardless_of_table_size(
    spark, lake, monkeypatch, stored_keys
):
    table = lake.table(SILVER, "states", [BUCKET_COLUMN])
    merge_input_counts = []
    plans = []
    create_bucketed_table(table, "id bigint")
    upsert_buckets(table, spark.range(stored_keys), ["id"], lambda df: df)
    original_overwrite = Table.overwrite_partitions

    def count_and_deduplicate(df: DataFrame) -> DataFrame:
        merge_input_counts.append(df.count())
        return df.distinct()

    def capture_plan_and_write(target: Table, df: DataFrame, grouped: bool) -> Table:
        plans.append(get_physical_plan(df))
        return original_overwrite(target, df, grouped)

    monkeypatch.setattr(Table, "overwrite_partitions", capture_plan_and_write)
    upsert_buckets(table, spark.range(-10, 40), ["id"], count_and_deduplicate)
    assert (merge_input_counts, table.read().count()) == ([90], stored_keys + 10)
    above_union = plans[0].partition("Union")[0]
    anti_join = plans[0].partition("LeftAnti")[2]
    assert (
        anti_join
        and "hashpartitioning" not in above_union + anti_join
        and "SortMergeJoin" not in plans[0]
    )
