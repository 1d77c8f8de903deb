"""Replay stored rows through a streaming job, for backfills or to test restart recovery."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, monotonically_increasing_id, pmod
from pyspark.sql.streaming import DataStreamWriter

from varve.storage import files, scratch


class ReplaySource:
    """A streaming file source that delivers a table's rows, unchanged, in several batches.

    Adjacent rows go to different batches, so duplicates and late rows cross batch boundaries.
    """

    def __init__(self, rows: DataFrame, num_batches: int):
        self._spark = rows.sparkSession
        self._schema = rows.schema
        self._waiting = scratch.new_folder(self._spark)
        self._watched = scratch.new_folder(self._spark)
        batched_df = rows.withColumn(
            "delivery", pmod(monotonically_increasing_id(), lit(num_batches))
        )
        batched_df.write.parquet(self._waiting, mode="append", partitionBy="delivery")

    def stream(self) -> DataFrame:
        """Return a streaming DataFrame over all delivered and future batches."""
        reader = self._spark.readStream.schema(self._schema)
        return reader.parquet(self._watched, recursiveFileLookup=True)

    def deliver(self, batch_index: int) -> None:
        """Move one batch into the source directory, if it exists. A small table may have no rows for it."""
        batch_path = f"{self._waiting}/delivery={batch_index}"
        if files.exists(self._spark, batch_path):
            files.move(self._spark, batch_path, f"{self._watched}/{batch_index}")


def replay(
    job: Callable[..., DataStreamWriter], *source_dfs: DataFrame, num_batches: int = 3
) -> None:
    """Run a job over all source rows in batches, restarting it before the last batch.

    ``job`` takes one stream per source. After the restart it must recover from persisted progress alone.
    """
    sources = [ReplaySource(df, num_batches) for df in source_dfs]
    *initial_indices, last_index = range(num_batches)
    for batch_indices in (initial_indices, [last_index]):
        query = job(*(source.stream() for source in sources)).start()
        try:
            for batch_index in batch_indices:
                for source in sources:
                    source.deliver(batch_index)
                query.processAllAvailable()
        finally:
            query.stop()
