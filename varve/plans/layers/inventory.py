"""Table inventory and column completeness reports."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, count, inline, lit, struct, when

from varve.functions.text import quoted
from varve.storage.lakehouse import Lakehouse


def summarize_tables(
    lake: Lakehouse,
    tables: Sequence[tuple[str, str]],
    exclude_columns: Sequence[str] = (),
) -> DataFrame:
    """Report whether each (layer, table name) exists and its row and column counts, ignoring ``exclude_columns``."""
    databases = lake.databases()

    def summarize_table(layer: str, table_name: str) -> DataFrame:
        table = lake.table(layer, table_name)
        exists = layer in databases and table.exists()
        df = table.read().drop(*exclude_columns) if exists else lake.spark.range(0)
        return df.agg(
            *_table_label_columns(layer, table_name),
            lit(exists).alias("table_exists"),
            when(lit(exists), len(df.columns)).alias("column_count"),
            when(lit(exists), count("*")).alias("row_count"),
        )

    return reduce(
        DataFrame.union,
        (summarize_table(layer, table_name) for layer, table_name in tables),
    )


def profile_column_completeness(
    lake: Lakehouse, layer: str, table_name: str
) -> DataFrame:
    """Return each column's ordinal position and non-null count, using a single table scan."""
    df = lake.table(layer, table_name).read()
    column_stats = [
        struct(
            lit(column.lower()).alias("column_name"),
            lit(ordinal).alias("ordinal"),
            count("*").alias("row_count"),
            count(quoted(column)).alias("filled_count"),
        )
        for ordinal, column in enumerate(df.columns, start=1)
    ]
    return df.agg(array(*column_stats).alias("columns")).select(
        *_table_label_columns(layer, table_name), inline("columns")
    )


def _table_label_columns(layer: str, table_name: str) -> list[Column]:
    return [lit(layer).alias("database_name"), lit(table_name).alias("table_name")]
