"""Intermediate results, stored in the cluster's shared directory so that they survive executor loss."""

import os
import re
import tempfile
import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import ExitStack, contextmanager
from contextvars import Context, ContextVar

from pyspark.sql import Column, DataFrame, SparkSession

from varve.metrics import RowCounter
from varve.storage import files

SHARED_FOLDER_CONFIG_KEY = "spark.checkpoint.dir"

_cleanup_stack: ContextVar[ExitStack | None] = ContextVar("removals", default=None)


def get_shared_folder(spark: SparkSession) -> str:
    """Return the directory shared by all executors. It must be configured unless Spark runs in local mode."""
    sc = spark.sparkContext
    configured_dir = (
        spark.conf.get(SHARED_FOLDER_CONFIG_KEY, None) or sc.getCheckpointDir()
    )
    if configured_dir:
        return configured_dir.rstrip("/")
    if not re.fullmatch(r"local(\[.*\])?", sc.master):
        raise RuntimeError(
            f"set {SHARED_FOLDER_CONFIG_KEY} to a folder that all executors share"
        )
    return "file:" + os.path.abspath(tempfile.gettempdir())


def new_folder(spark: SparkSession) -> str:
    """Create a shared scratch directory that is deleted when the enclosing ``scope`` or the application exits."""
    path = f"{get_shared_folder(spark)}/varve-{uuid.uuid4().hex}"
    register_cleanup(files.make_temp_folder(spark, path))
    return path


def make_app_scoped_folder(spark: SparkSession) -> str:
    """Create a shared scratch directory that is kept until the application exits, even inside a ``scope``."""
    return Context().run(new_folder, spark)


@contextmanager
def scope() -> Iterator[None]:
    """Delete the scratch directories created in the block on exit, so that they don't accumulate in long runs."""
    with ExitStack() as stack:
        stack.callback(_cleanup_stack.reset, _cleanup_stack.set(stack))
        yield


def register_cleanup(callback: Callable[[], object]) -> None:
    """Register a callback to run when the enclosing ``scope``, if any, exits. Callbacks run in LIFO order."""
    if (stack := _cleanup_stack.get()) is not None:
        stack.callback(callback)


def materialize(df: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
    """Evaluate the DataFrame once by writing it to scratch storage and reading it back.

    This truncates the lineage and freezes nondeterministic values. Spark also gets accurate size
    statistics, so it broadcasts the result exactly when it is under the broadcast threshold.
    Columns in ``partition_by`` move to the end of the schema, and filters on them use partition pruning.
    """
    spark = df.sparkSession
    path = new_folder(spark)
    df.write.parquet(path, mode="append", partitionBy=list(partition_by) or None)
    return spark.read.schema(df.schema).parquet(path)


def materialize_and_count(
    df: DataFrame, condition: Column | None = None
) -> tuple[DataFrame, int]:
    """Materialize the DataFrame and count the rows matching the optional condition in the same job."""
    counter = RowCounter()
    materialized_df = materialize(counter.watch(df, condition))
    return materialized_df, counter.count
