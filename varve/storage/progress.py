"""Persistent tracking of completed steps, so that an interrupted job can resume."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, current_timestamp, explode, lit

from varve.storage.lakehouse import BRONZE, Lakehouse
from varve.storage.table import Table

# A row with a null step marks the start of a run.
_PROGRESS_SCHEMA = "job string, run_no int, step string, recorded_at timestamp"


def _get_progress_table(lake: Lakehouse) -> Table:
    return lake.table(BRONZE, "job_progress").create(_PROGRESS_SCHEMA)


def get_completed_steps(lake: Lakehouse, job: str) -> DataFrame:
    """Return one row per completed ``step`` of a job, with the ``run_no`` that completed it."""
    progress_df = _get_progress_table(lake).read()
    return progress_df.where((col("job") == job) & col("step").isNotNull()).select(
        "step", "run_no"
    )


class Run:
    """A single job attempt. Its run number and completed steps are derived solely from the progress table.

    A step is recorded after its data is written, so steps must be idempotent.
    """

    def __init__(self, lake: Lakehouse, job: str):
        self._table = _get_progress_table(lake)
        self._job = job
        rows = self._table.read().where(col("job") == job).collect()
        self.number = max((row.run_no for row in rows), default=0) + 1
        self.finished = {row.step for row in rows} - {None}
        self._record([None])

    def finish(self, *steps: str) -> None:
        """Record steps as completed by this run."""
        self._record(steps)
        self.finished.update(steps)

    def _record(self, steps: Sequence[str | None]) -> None:
        progress_df = self._table.spark.range(1, numPartitions=1).select(
            lit(self._job).alias("job"),
            lit(self.number).alias("run_no"),
            explode(lit(list(steps)).cast("array<string>")).alias("step"),
            current_timestamp().alias("recorded_at"),
        )
        self._table.append(progress_df)
