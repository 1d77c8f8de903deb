"""File and directory operations that Spark's readers and writers lack, for any Hadoop file system."""

import posixpath
import uuid
from collections.abc import Callable, Iterator
from contextlib import closing

from pyspark.sql import SparkSession


def _get_fs_and_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, so that the catalog and writers resolve it to the same location."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at the path."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def list_children(spark: SparkSession, directory: str) -> list[str]:
    """Return the sorted names of a directory's non-hidden entries, or an empty list if it does not exist."""
    return sorted(_iter_visible_names(spark, directory))


def has_children(spark: SparkSession, directory: str) -> bool:
    """Return whether the directory contains any non-hidden entries."""
    return any(_iter_visible_names(spark, directory))


def _iter_visible_names(spark: SparkSession, directory: str) -> Iterator[str]:
    fs, hadoop_path = _get_fs_and_path(spark, directory)
    names = (
        (status.getPath().getName() for status in fs.listStatus(hadoop_path))
        if fs.exists(hadoop_path)
        else ()
    )
    return (name for name in names if not name.startswith((".", "_")))


def total_bytes(spark: SparkSession, directory: str) -> int:
    """Return the total size in bytes of all files under a directory."""
    fs, hadoop_path = _get_fs_and_path(spark, directory)
    return fs.getContentSummary(hadoop_path).getLength()


def read_bytes(spark: SparkSession, path: str) -> bytes:
    """Read a small file into memory."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    with closing(fs.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes())


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Write a small file atomically. The path must not already exist."""
    temp_path = f"{posixpath.dirname(path)}/_{uuid.uuid4().hex}"
    fs, hadoop_path = _get_fs_and_path(spark, temp_path)
    with closing(fs.create(hadoop_path, False)) as stream:
        stream.write(content)
    move(spark, temp_path, path)


def move(spark: SparkSession, source: str, target: str) -> None:
    """Move a file or directory. The target must not already exist."""
    fs, target_path = _get_fs_and_path(spark, target)
    fs.mkdirs(target_path.getParent())
    if fs.exists(target_path) or not fs.rename(
        _get_fs_and_path(spark, source)[1], target_path
    ):
        raise OSError(f"could not move {source} to {target}")


def replace_directory(
    spark: SparkSession, source: str, target: str, backup: str
) -> None:
    """Move ``target`` to ``backup``, then ``source`` to ``target``. Restore the backup if the second move fails."""
    move(spark, target, backup)
    try:
        move(spark, source, target)
    except Exception:
        move(spark, backup, target)
        raise


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a directory and its parents if they do not exist."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    fs.mkdirs(hadoop_path)


def make_temp_folder(spark: SparkSession, path: str) -> Callable[[], object]:
    """Create a directory that is deleted on application exit, and return a callback to delete it earlier.

    An existing path is rejected, so cleanup can only ever delete the new directory.
    """
    fs, hadoop_path = _get_fs_and_path(spark, path)
    if fs.exists(hadoop_path):
        raise FileExistsError(path)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
    return lambda: fs.delete(hadoop_path, True) and fs.cancelDeleteOnExit(hadoop_path)
