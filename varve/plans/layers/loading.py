"""Load files from the landing zone into partitioned tables."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame

from varve.errors import require_columns
from varve.functions.times import ingest_date
from varve.storage.lakehouse import Lakehouse
from varve.storage.landing import LandingFolder
from varve.storage.table import Table

BY_INGEST_DATE = ("ingest_date",)


def add_ingestion_metadata(df: DataFrame, ingested_time: Column) -> DataFrame:
    """Add ``ingested_time`` and derive ``ingest_date`` from it, so the timestamp and file name always agree."""
    return df.withColumn("ingested_time", ingested_time).withColumn(
        "ingest_date", ingest_date()
    )


def load_landing_files(
    lake: Lakehouse,
    landing_path: str,
    layer: str,
    table_name: str,
    partition_by: Sequence[str],
    file_names: Sequence[str] | None = None,
) -> Table:
    """Load the given Parquet landing files (all by default), creating the table if it doesn't exist.

    Only the partitions present in the files are overwritten. A missing file or partition
    column fails the load before anything is written.
    """
    table = lake.table(layer, table_name, partition_by)
    if file_names is not None and not file_names:
        return table
    df = LandingFolder(lake.spark, landing_path).read(file_names)
    require_columns(df.columns, partition_by, landing_path)
    return table.overwrite_partitions(df, grouped=True)
