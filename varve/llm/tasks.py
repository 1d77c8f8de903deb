"""Utilities for running NumPy and Arrow code inside Spark tasks on size-bounded batches."""

import io
import zipfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import groupby, pairwise
from operator import itemgetter
from pathlib import Path
from weakref import WeakSet

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from varve.storage import files, scratch

Batches = Iterator[pa.RecordBatch]
# The columns of one output batch, in output schema order.
Columns = Sequence[object]

# Intermediate arrays take tens of bytes per byte of text, so this keeps a task under a few hundred megabytes.
SLICE_BYTES = 2**21
# Text passes through several off-heap buffers, whose default sizes in Spark assume narrow rows.
_TEXT_SPARK_CONF = {
    "spark.sql.execution.arrow.maxBytesPerBatch": str(2 * SLICE_BYTES),
    # One column makes up nearly all of a corpus, so parallel column reads cost a buffer per thread for no gain.
    "parquet.hadoop.vectored.io.enabled": "false",
}

_prepared_contexts: WeakSet[SparkContext] = WeakSet()


def prepare_workers(spark: SparkSession) -> None:
    """Ship this package to the executors once per application, so they don't need it installed.

    Also applies any ``_TEXT_SPARK_CONF`` settings not already set on the session, to leave memory for the workers.
    """
    for key, value in _TEXT_SPARK_CONF.items():
        spark.conf.set(key, spark.conf.get(key, value))
    if spark.sparkContext in _prepared_contexts:
        return
    package_dir = Path(__file__).parents[1]
    zip_buffer = io.BytesIO()
    with zipfile.ZipFile(zip_buffer, "w") as archive:
        for source in package_dir.rglob("*.py"):
            archive.writestr(
                source.relative_to(package_dir.parent).as_posix(), source.read_bytes()
            )
    folder = scratch.make_app_scoped_folder(spark)
    path = f"{folder}/{folder.rpartition('/')[2]}.zip"
    files.write_bytes(spark, path, zip_buffer.getvalue())
    spark.sparkContext.addPyFile(path)
    _prepared_contexts.add(spark.sparkContext)


def release_memory() -> None:
    """Return unused Arrow memory to the OS. Workers outlive their tasks and shouldn't hold memory while idle."""
    for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
        pool.release_unused()


def map_batches(
    df: DataFrame, func: Callable[[Batches], Iterable[Columns]], schema: str
) -> DataFrame:
    """Run ``mapInArrow`` with a function that yields plain columns, converting them to the schema's types."""
    prepare_workers(df.sparkSession)
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def map_partition(batches: Batches) -> Batches:
        for columns in func(batches):
            yield pa.record_batch(list(columns), schema=arrow_schema)
        release_memory()

    return df.mapInArrow(map_partition, spark_schema)


def get_task_count(df: DataFrame, work_units: int, per_partition: int = 1) -> int:
    """Return the task count: one per work unit, at least one, and at most ``per_partition`` per shuffle partition."""
    return max(
        min(
            work_units,
            per_partition
            * int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")),
        ),
        1,
    )


def iter_size_ranges(
    row_sizes: np.ndarray, target_size: int = SLICE_BYTES
) -> Iterator[slice]:
    """Yield consecutive row ranges totaling about ``target_size``, exceeding it by less than their last row."""
    return _iter_key_ranges([(np.cumsum(row_sizes) - row_sizes) // target_size])


def iter_text_ranges(
    texts: pa.Array, target_size: int = SLICE_BYTES
) -> Iterator[slice]:
    """Yield consecutive ranges of whole texts, each totaling about ``target_size`` bytes."""
    return iter_size_ranges(
        pc.binary_length(texts).fill_null(0).to_numpy(), target_size
    )


def split_text_batches(batches: Batches, target_size: int = SLICE_BYTES) -> Batches:
    """Split batches so that the ``text`` column of each holds at most about ``target_size`` bytes."""
    for batch in batches:
        for row_range in iter_text_ranges(batch["text"], target_size):
            yield batch[row_range]


def iter_sorted_groups(
    batches: Batches, *keys: str
) -> Iterator[tuple[tuple[int, ...], Batches]]:
    """Stream sorted rows by group, yielding each group's integer keys and its rows in one or more batches."""

    def iter_keyed_batches() -> Iterator[tuple[tuple[int, ...], pa.RecordBatch]]:
        for batch in batches:
            key_columns = [batch[key].to_numpy() for key in keys]
            for row_range in _iter_key_ranges(key_columns):
                yield tuple(
                    int(column[row_range.start]) for column in key_columns
                ), batch[row_range]

    for key, group in groupby(iter_keyed_batches(), itemgetter(0)):
        yield key, map(itemgetter(1), group)


def _iter_key_ranges(columns: Sequence[np.ndarray]) -> Iterator[slice]:
    if n_rows := len(columns[0]):
        boundaries = (
            np.flatnonzero(
                np.any([column[1:] != column[:-1] for column in columns], axis=0)
            )
            + 1
        )
        for start, end in pairwise([0, *boundaries.tolist(), n_rows]):
            yield slice(start, end)
