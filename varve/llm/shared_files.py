"""Read and write whole files from Spark tasks, on any file system that Arrow supports (HDFS, S3, GCS, mounts)."""

import posixpath
import uuid
from collections.abc import Iterator
from contextlib import contextmanager, suppress
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession

from varve.llm.tasks import get_task_count
from varve.storage import files


class CorruptFileError(ValueError):
    """Raised when a file is truncated, fails a checksum or isn't in the expected format."""


def create_output_folder(spark: SparkSession, folder: str) -> str:
    """Create an output folder and return its fully qualified path. Raises ``FileExistsError`` if it is not empty."""
    if files.has_children(spark, folder):
        raise FileExistsError(f"{folder} is not empty")
    files.make_folder(spark, folder)
    return files.qualify_path(spark, folder)


def repartition_files(listing: DataFrame) -> DataFrame:
    """Repartition a file listing across tasks. Each small row represents a whole file, so Spark underestimates the work."""
    return listing.repartition(get_task_count(listing, listing.count()))


def open_input(address: str) -> pa.NativeFile:
    """Open a file for random-access reads."""
    filesystem, path = _resolve_filesystem(address)
    return filesystem.open_input_file(path)


@contextmanager
def complete_output(address: str) -> Iterator[pa.NativeFile]:
    """Write to a hidden temporary file and rename it on success, so that a failed task never leaves partial output."""
    filesystem, path = _resolve_filesystem(address)
    temp_path = posixpath.join(posixpath.dirname(path), f".{uuid.uuid4().hex}.partial")
    try:
        with filesystem.open_output_stream(
            temp_path, compression=None, buffer_size=2**20
        ) as output:
            yield output
    except BaseException:
        with suppress(OSError):
            filesystem.delete_file(temp_path)
        raise
    filesystem.move(temp_path, path)


def _resolve_filesystem(address: str) -> tuple[FileSystem, str]:
    return FileSystem.from_uri(
        address if address.startswith("/") else quote(address, safe=":/@")
    )
