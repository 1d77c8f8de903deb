"""Jobs that populate and transform the response log."""

import logging
from collections.abc import Sequence
from datetime import date
from itertools import batched

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_distinct,
    isnull,
    lit,
    max_by,
    struct,
    when,
)

from varve.functions.keys import unique_id
from varve.operators.dedupe import latest_per_key
from varve.operators.joins import lookup, anti_join
from varve.operators.widening import widen_records
from varve.plans.listings.symbols import requested_symbol
from varve.plans.responses.answers import get_distinct_records
from varve.sources.service import (
    REQUEST_KEY,
    FetchPolicy,
    ProfileClient,
    fetch_profiles,
)
from varve.storage import scratch
from varve.storage.lakehouse import BRONZE, Lakehouse
from varve.storage.progress import Run, get_completed_steps
from varve.storage.table import Table

logger = logging.getLogger(__name__)


def fetch_log_table(lake: Lakehouse) -> Table:
    return lake.table(BRONZE, "profile_fetch_log", ["run_date"])


def build_requests(listings: DataFrame) -> DataFrame:
    """Build one request per feed, date and non-empty symbol, with the ``line_id`` of its first occurrence."""
    requests = listings.select(
        "feed",
        col("list_date").alias("run_date"),
        requested_symbol().alias("symbol"),
        "line_id",
    )
    return (
        requests.where(col("symbol") != "")
        .groupBy(*REQUEST_KEY)
        .agg(F.min("line_id").alias("line_id"))
    )


@scratch.scope()
def fetch_into_log(
    lake: Lakehouse,
    requests: DataFrame,
    client: ProfileClient,
    policy: FetchPolicy = FetchPolicy(),
) -> Table:
    """Send the requests that have no successful response in the fetch log, and append every attempt to it.

    A rerun after an outage retries failed requests; ``run_no`` identifies each run. Responses are
    materialized before any shuffle, so losing an executor repeats only the requests of its unfinished tasks.
    """
    log_table = fetch_log_table(lake)
    last_id = 0
    last_run_no = 0
    if log_table.exists():
        requests = anti_join(requests, log_table.read().where("answered"), REQUEST_KEY)
        last_id, last_run_no = (
            value or 0
            for value in log_table.read()
            .agg(F.max("response_id"), F.max("run_no"))
            .first()
        )
    id_columns = {"response_id": unique_id(last_id + 1), "run_no": lit(last_run_no + 1)}
    fetched_df = fetch_profiles(requests, client, policy).withColumns(id_columns)
    attempts, success_count = scratch.materialize_and_count(fetched_df, col("answered"))
    logger.info("%s: collected %d profiles", log_table.name, success_count)
    return log_table.append(attempts)


def get_latest_attempts(fetch_log: DataFrame) -> DataFrame:
    """Return the attempts from each request's latest run. Extracts should use these as their input."""
    latest_runs = fetch_log.groupBy(*REQUEST_KEY).agg(F.max("run_no").alias("run_no"))
    return fetch_log.join(latest_runs, latest_runs.columns, "left_semi")


def summarize_request_outcomes(fetch_log: DataFrame) -> DataFrame:
    """Summarize each request's latest run: its ``tries``, ``answered`` flag and last response received."""
    response = struct("service_id", "error_text", "payload")
    run_outcomes = fetch_log.groupBy(*REQUEST_KEY, "run_no").agg(
        F.max("attempt").alias("tries"),
        bool_or("answered").alias("answered"),
        max_by(response, when(col("has_response"), col("attempt"))).alias("response"),
    )
    return latest_per_key(run_outcomes, REQUEST_KEY, ["run_no"]).select(
        *REQUEST_KEY, "tries", "answered", "response.*"
    )


@scratch.scope()
def build_wide_table(lake: Lakehouse, responses: DataFrame) -> Table:
    """Rebuild the wide table with one row per valid response and one typed column per payload key."""
    records = get_distinct_records(responses).withColumnRenamed(
        "symbol", "requested_symbol"
    )
    return lake.table(BRONZE, "bronze_profiles_wide", ["run_date"]).rebuild(
        widen_records(records)
    )


class Backfill:
    """A resumable backfill run that loads successful responses into bronze, oldest date first.

    Each date partition is written and then marked complete. Writes overwrite the partition, so
    resuming a run interrupted between the two steps creates no duplicates.
    """

    JOB = "response_backfill"

    def __init__(self, lake: Lakehouse, responses: DataFrame, days_per_step: int = 7):
        self._lake = lake
        self._responses = responses
        self._days_per_step = days_per_step
        self._run = Run(lake, self.JOB)
        self.table = lake.table(BRONZE, "bronze_responses", ["run_date"]).create(
            responses.schema
        )

    def pending_days(self) -> list[date]:
        """Return the source dates that no run has completed, oldest first."""
        days = (
            row.run_date
            for row in self._responses.select("run_date").distinct().collect()
        )
        return sorted(day for day in days if day.isoformat() not in self._run.finished)

    def write(self, days: Sequence[date]) -> None:
        """Overwrite the partitions for ``days`` without marking them complete."""
        is_successful = isnull("error_text") & col("payload").isNotNull()
        successful_df = self._responses.where(
            col("run_date").isin(list(days)) & is_successful
        )
        self.table.overwrite_partitions(successful_df.distinct())

    def load(self, days: Sequence[date] | None = None) -> None:
        """Write ``days`` (default: all pending) and mark them complete. Each batch scans the source once."""
        for batch in batched(
            self.pending_days() if days is None else days, self._days_per_step
        ):
            self.write(batch)
            self._run.finish(*(day.isoformat() for day in batch))

    def report(self) -> DataFrame:
        """Return each completed date with the run that completed it and its stored row and symbol counts."""
        completed_days = get_completed_steps(self._lake, self.JOB).select(
            col("step").cast("date").alias("run_date"),
            col("run_no").alias("finished_in_run"),
        )
        daily_counts = (
            self.table.read()
            .groupBy("run_date")
            .agg(
                count("*").alias("stored_rows"),
                count_distinct("symbol").alias("symbol_count"),
            )
        )
        return lookup(completed_days, daily_counts, ["run_date"]).fillna(0)
