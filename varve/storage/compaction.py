"""Compaction of the small files produced by repeated appends to a table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, count, pmod, struct, xxhash64

from varve.functions.text import quoted
from varve.storage.partitions import build_partition_filter
from varve.storage.scratch import materialize
from varve.storage.table import Table

TARGET_FILE_BYTES = 128 * 2**20


def file_sizes(table: Table) -> DataFrame:
    """Return the data file count (``files``) and total size (``bytes``) per partition. Reads only file footers."""
    partition_by = [col(quoted(name)) for name in table.layout().partition_by]
    files_df = (
        table.read()
        .select(*partition_by, "_metadata.file_path", "_metadata.file_size")
        .distinct()
    )
    return files_df.groupBy(*partition_by).agg(
        count("*").alias("files"), F.sum("file_size").alias("bytes")
    )


def compact(table: Table, target_bytes: int = TARGET_FILE_BYTES) -> Table:
    """Atomically rewrite partitions that have more files than their size requires, leaving the rows unchanged.

    The table must have exactly one partition column. Other partitions keep their files, so a second run is a no-op.
    """
    if len(partition_by := table.layout().partition_by) != 1:
        raise ValueError(f"{table.name} isn't partitioned by exactly one column")
    target_files = ceil(col("bytes") / target_bytes)
    key = struct(quoted(partition_by[0])).alias("_partition")
    plan_df = materialize(
        file_sizes(table)
        .where(col("files") > target_files)
        .select(key, target_files.alias("_files"))
    )
    if (
        partition_filter := build_partition_filter(
            plan_df.select("_partition.*"), partition_by
        )
    ) is None:
        return table

    source_df = table.read().where(partition_filter)
    # Hash the source file and row index so that duplicate rows are spread out too and retries are deterministic.
    position_hash = xxhash64("_metadata.file_path", "_metadata.row_index").alias(
        "_origin"
    )
    compacted_df = (
        source_df.select("*", key, position_hash)
        .join(plan_df, "_partition")
        .repartition("_partition", pmod("_origin", "_files"))
        .selectExpr(*map(quoted, source_df.columns))
    )
    table.rewrite(source_df.limit(0), carried=compacted_df, only=partition_filter)
    # Compacted files compress better, so a partition may now need even fewer files.
    return (
        compact(table, target_bytes) if plan_df.where("_files > 1").count() else table
    )
