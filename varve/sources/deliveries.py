"""Readers that convert source files to the raw dataset schemas.

Source files are small, so each is read by a single task and the files are distributed across the cluster.
A file's modification time is used as its received time, so rereading it produces the same rows.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    decode,
    encode,
    lit,
    monotonically_increasing_id,
    posexplode,
    split,
    xxhash64,
)

from varve.errors import require_columns
from varve.functions.text import quoted
from varve.sources.datasets import FEED_NAMES, read_source

# Maps exchange screener CSV headers to symbol list column names and types.
SCREENER_COLUMNS = {
    "Symbol": ("symbol", "string"),
    "Name": ("security_name", "string"),
    "Market Cap": ("market_cap", "double"),
    "Volume": ("volume", "bigint"),
    "Sector": ("sector", "string"),
    "Industry": ("industry", "string"),
}

# A file is read as one partition, in which monotonically_increasing_id generates up to 2**33 IDs.
_IDS_PER_LIST = 10**10
_IDS_PER_DAY = 100 * _IDS_PER_LIST

# Latin-1 maps each byte to a distinct character, so decoding, splitting and re-encoding is lossless.
_BYTE_PRESERVING_ENCODING = "ISO-8859-1"


def read_csv_deliveries(spark: SparkSession, source: str) -> DataFrame:
    """Read one row per CSV line, with ``file_id``, ``line_no``, ``received_at`` and ``raw_line``.

    ``source`` is the path of either a ``.parquet`` dataset with this schema or the raw CSV files.
    """
    if _is_dataset(source):
        return read_source(spark, source, "country_csv_lines")
    lines = split(decode("content", _BYTE_PRESERVING_ENCODING), r"\r?\n")
    return (
        _read_files(spark, source, posexplode(lines).alias("position", "line"))
        .withColumns(
            {
                "line_no": col("position") + 1,
                "raw_line": encode("line", _BYTE_PRESERVING_ENCODING),
            }
        )
        .select("file_id", "line_no", "received_at", "raw_line")
    )


def read_json_deliveries(spark: SparkSession, source: str) -> DataFrame:
    """Read one row per JSON file, with ``file_id``, ``received_at`` and the unparsed ``json_text``.

    ``source`` is the path of either a ``.parquet`` dataset with this schema or the raw UTF-8 files.
    """
    if _is_dataset(source):
        return read_source(spark, source, "currency_files")
    return _read_files(spark, source, col("content").cast("string").alias("json_text"))


def read_screener_csv(
    spark: SparkSession, path: str, feed: str, list_date: date
) -> DataFrame:
    """Read a screener CSV as a symbol list. Only ``Symbol`` is required; unparseable numbers become null.

    ``line_id`` increases in file order. Each feed and date has its own ID range, so IDs are
    unique across lists and stable when a file is reread.
    """
    if feed not in FEED_NAMES:
        raise ValueError(f"the feeds are {', '.join(FEED_NAMES)}, not {feed!r}")
    df = spark.read.csv(path, header=True, multiLine=True, escape='"')
    require_columns(df.columns, "Symbol", path)
    if len(df.inputFiles()) > 1:
        raise ValueError(f"a download is one file, but {path} holds several")
    columns = [
        (col(quoted(header)) if header in df.columns else lit(None))
        .try_cast(data_type)
        .alias(name)
        for header, (name, data_type) in SCREENER_COLUMNS.items()
    ]
    id_offset = (
        list_date.toordinal() * _IDS_PER_DAY + FEED_NAMES.index(feed) * _IDS_PER_LIST
    )
    return df.select(
        (monotonically_increasing_id() + id_offset).alias("line_id"),
        lit(feed).alias("feed"),
        lit(list_date).alias("list_date"),
        *columns,
    )


def _is_dataset(source: str) -> bool:
    return source.rstrip("/").endswith(".parquet")


def _read_files(spark: SparkSession, path: str, content: Column) -> DataFrame:
    files_df = spark.read.format("binaryFile").load(path)
    received_at = col("modificationTime").alias("received_at")
    return files_df.select(xxhash64("path").alias("file_id"), received_at, content)
