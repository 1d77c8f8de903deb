"""Helpers for building small DataFrames and comparing results."""

import math
from collections import Counter
from collections.abc import Iterable, Iterator, Mapping
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from datetime import datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import raise_error, spark_partition_id, when
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from varve.queries import Query
from varve.sources.datasets import DATASET_SCHEMAS

# Exception types raised by a failed Spark job.
JOB_FAILURES = (PySparkException, Py4JJavaError)
# Disable automatic broadcast joins and partition coalescing so small inputs shuffle like large ones.
FIXED_SHUFFLE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


def at(day: float) -> datetime:
    """Return a naive UTC datetime for the given day of March 2026; the fractional part sets the time of day."""
    return datetime(2026, 2, 28) + timedelta(days=day)


def create_df(spark: SparkSession, schema_ddl: str, rows: Iterable[tuple]) -> DataFrame:
    schema = StructType.fromDDL(schema_ddl)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def create_dataset_df(
    spark: SparkSession, name: str, *rows: Mapping[str, object]
) -> DataFrame:
    """Create a DataFrame with the named dataset's schema, filling omitted columns with null."""
    column_names = StructType.fromDDL(DATASET_SCHEMAS[name]).names
    return create_df(
        spark,
        DATASET_SCHEMAS[name],
        [tuple(map(row.get, column_names)) for row in rows],
    )


def assert_rows(actual: DataFrame, expected: Iterable[tuple] | DataFrame) -> None:
    """Assert that the DataFrame contains exactly the expected rows, including duplicates, in any order."""
    expected_rows = expected.collect() if isinstance(expected, DataFrame) else expected
    _assert_multisets_equal(_to_multiset(actual.collect()), _to_multiset(expected_rows))


def assert_matches_sql(actual: pa.Table, statement: str, data_dir: str) -> None:
    """Assert that the table's columns and rows match the result of running the SQL on the datasets in DuckDB."""
    expected = run_sql(statement, data_dir)
    assert (
        actual.column_names == expected.column_names
    ), f"{actual.column_names} != {expected.column_names}"
    _assert_multisets_equal(
        *(
            _to_multiset(zip(*table.to_pydict().values()))
            for table in (actual, expected)
        )
    )


def run_sql(statement: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for path in Path(data_dir).glob("*.parquet"):
            if path.stem in statement:
                connection.read_parquet(str(path)).create_view(path.stem)
        return connection.sql(statement).to_arrow_table()


def run_queries_concurrently(
    spark: SparkSession, queries: Mapping[str, Query], data_dir: str
) -> dict[str, Future]:
    """Run queries concurrently to completion; each future holds an Arrow table or the query's exception."""

    def run_query(query: Query) -> pa.Table:
        # getOrCreate() activates the existing session, and therefore its configuration, in this thread.
        return query(spark.builder.getOrCreate(), data_dir).toArrow()

    with ThreadPoolExecutor(6) as pool:
        return {name: pool.submit(run_query, query) for name, query in queries.items()}


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override the session configuration, restoring it on exit."""
    original_conf = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def with_injected_failure(df: DataFrame) -> DataFrame:
    """Add a filter that fails every task that evaluates a row of the DataFrame."""
    return df.where(
        when(spark_partition_id() >= 0, raise_error("broken on purpose")).otherwise(
            True
        )
    )


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan; after an action on the DataFrame, this is the final executed plan."""
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("== Initial Plan ==")[0]
    )


def largest_task_share(df: DataFrame) -> float:
    """Measure skew as the fraction of rows in the largest partition of the final stage."""
    row_counts = Counter(
        df.withColumn("task", spark_partition_id()).toArrow()["task"].to_pylist()
    )
    return max(row_counts.values()) / row_counts.total()


def _to_multiset(rows: Iterable[tuple]) -> Counter:
    return Counter(tuple(map(_normalize_value, row)) for row in rows)


def _normalize_value(value: object) -> object:
    if isinstance(value, float) and math.isnan(value):
        return "<not a number>"
    if isinstance(value, list):
        return tuple(value)
    if isinstance(value, dict):
        return frozenset(value.items())
    return value


def _assert_multisets_equal(actual: Counter, expected: Counter) -> None:
    unexpected = list((actual - expected).elements())
    missing = list((expected - actual).elements())
    assert (
        actual == expected
    ), f"unexpected rows: {unexpected[:4]}\nmissing rows: {missing[:4]}"
