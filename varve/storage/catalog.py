"""Catalog operations for describing, creating and swapping external Parquet tables."""

import json
import re
from collections.abc import Callable, Mapping
from dataclasses import dataclass, field
from urllib.parse import unquote

from pyspark.errors import AnalysisException
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import (
    lit,
    nullif,
    replace,
    split,
    substring_index,
    url_decode,
)
from pyspark.sql.types import StringType, StructField, StructType, VarcharType

from varve.errors import MissingTableError
from varve.functions.text import quoted, to_sql_literal
from varve.storage import files

# Spark moves partition columns to the end of the schema; this property stores their declared positions.
_POSITIONS_PROPERTY = "varve.partition_positions"
# Spark reads a varchar(n) column as a string and stores the declared type under this field metadata key.
_DECLARED_TYPE = "__CHAR_VARCHAR_TYPE_STRING"
# Spark's placeholder for a null value in a partition name.
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


@dataclass(frozen=True)
class TableMetadata:
    """Catalog metadata for a table. ``columns`` are in declared order."""

    columns: list[str]
    partition_by: list[str]
    location: str
    properties: dict[str, str]


@dataclass(frozen=True)
class TableDefinition:
    """The information needed to register a table in a catalog.

    ``kept_partitions`` maps each partition stored outside ``location`` to its base directory.
    """

    schema: StructType
    partition_by: list[str]
    location: str
    properties: Mapping[str, str]
    kept_partitions: Mapping[str, str] = field(default_factory=dict)


def table_exists(spark: SparkSession, name: str) -> bool:
    """Return whether the table exists in the catalog, even while ``swap_table`` is in progress."""
    return any(map(spark.catalog.tableExists, _candidate_names(name)))


def read_with_swap_fallback[T](name: str, read_fn: Callable[[str], T]) -> T:
    """Call ``read_fn`` with the table's name, or its backup name during a swap. Does not modify the catalog."""
    for candidate in _candidate_names(name):
        try:
            return read_fn(candidate)
        except AnalysisException as error:
            if error.getCondition() not in (
                "TABLE_OR_VIEW_NOT_FOUND",
                "SCHEMA_NOT_FOUND",
            ):
                raise
    raise MissingTableError(name)


def describe_table(spark: SparkSession, name: str) -> TableMetadata:
    """Return the metadata of an existing table without listing or reading any files."""
    [(description_json,)] = spark.sql(f"DESCRIBE EXTENDED {name} AS JSON").collect()
    description = json.loads(description_json)
    properties = description.get("table_properties", {})
    partition_by = description.get("partition_columns", [])
    columns = [column["name"] for column in description["columns"]]
    positions = json.loads(properties.pop(_POSITIONS_PROPERTY, "[]"))
    for position, column in sorted(zip(positions, partition_by)):
        columns.remove(column)
        columns.insert(position, column)
    return TableMetadata(columns, partition_by, description["location"], properties)


def get_declared_schema(
    spark: SparkSession, name: str, table_metadata: TableMetadata
) -> StructType:
    """Return the table's schema with its declared column order and ``varchar`` lengths."""
    stored_schema = spark.table(name).schema

    def restore_varchar(column: StructField) -> StructField:
        match = re.fullmatch(
            r"varchar\((\d+)\)", column.metadata.get(_DECLARED_TYPE, "")
        )
        return (
            StructField(
                column.name, VarcharType(int(match[1])), metadata=column.metadata
            )
            if match
            else column
        )

    return StructType(
        [restore_varchar(stored_schema[column]) for column in table_metadata.columns]
    )


def replace_varchar_with_string(schema: StructType) -> StructType:
    """Return the schema with ``varchar`` columns converted to strings, as DataFrames represent them."""
    return StructType(
        [
            (
                StructField(f.name, StringType())
                if isinstance(f.dataType, VarcharType)
                else f
            )
            for f in schema
        ]
    )


def partitions(
    spark: SparkSession, name: str, condition: Column | None = None
) -> list[str]:
    """List partition names, such as ``day=2026-03-02``, optionally filtered by a condition on their values."""
    partitions_df = spark.sql(f"SHOW PARTITIONS {name}").toDF("_name")
    if condition is not None:
        schema = spark.table(name).schema
        for index, column in enumerate(describe_table(spark, name).partition_by):
            escaped = nullif(
                substring_index(split("_name", "/")[index], "=", -1),
                lit(_NULL_PARTITION),
            )
            value = url_decode(replace(escaped, lit("+"), lit("%2B")))
            partitions_df = partitions_df.withColumn(
                column, value.cast(schema[column].dataType)
            )
        partitions_df = partitions_df.where(condition)
    return [partition for (partition,) in partitions_df.select("_name").collect()]


def schema_to_ddl(schema: StructType) -> str:
    """Format the schema as a DDL column list, making all columns nullable and preserving their comments."""
    nullable_schema = StructType(
        [StructField(column.name, column.dataType) for column in schema]
    ).toNullable()
    if not any("comment" in column.metadata for column in schema):
        return nullable_schema.toDDL()
    comments = (
        (
            f" COMMENT {to_sql_literal(f.metadata['comment'])}"
            if "comment" in f.metadata
            else ""
        )
        for f in schema
    )
    return ", ".join(
        StructType([column]).toDDL() + comment
        for column, comment in zip(nullable_schema, comments)
    )


def create_table(spark: SparkSession, name: str, table: TableDefinition) -> None:
    """Create an external table and register its existing partitions, including those outside its location."""
    positions = [table.schema.names.index(column) for column in table.partition_by]
    properties = {**table.properties, _POSITIONS_PROPERTY: json.dumps(positions)}
    properties_sql = ", ".join(
        f"{to_sql_literal(key)} = {to_sql_literal(value)}"
        for key, value in properties.items()
    )
    partition_clause = (
        f"PARTITIONED BY ({', '.join(map(quoted, table.partition_by))})"
        if table.partition_by
        else ""
    )
    spark.sql(
        f"CREATE TABLE {name} ({schema_to_ddl(table.schema)}) USING parquet {partition_clause} "
        f"LOCATION {to_sql_literal(table.location)} TBLPROPERTIES ({properties_sql})"
    )
    if table.partition_by and files.has_children(spark, table.location):
        spark.catalog.recoverPartitions(name)
    if table.kept_partitions:
        add_clauses = (
            f"PARTITION ({_format_partition_spec(partition)}) LOCATION {to_sql_literal(f'{base_dir}/{partition}')}"
            for partition, base_dir in table.kept_partitions.items()
        )
        spark.sql(f"ALTER TABLE {name} ADD {' '.join(add_clauses)}")


def set_table_location(spark: SparkSession, name: str, location: str) -> None:
    """Atomically point an unpartitioned table to a new location."""
    spark.sql(f"ALTER TABLE {name} SET LOCATION {to_sql_literal(location)}")


def swap_table(spark: SparkSession, name: str, replacement_name: str) -> None:
    """Replace a table with another, which keeps its own location, partitions and properties.

    Changing a partitioned table's location would leave its partitions pointing to the old files, so the
    tables are renamed instead. Between the two renames, ``read_with_swap_fallback`` reads the old table.
    """
    spark.sql(f"DROP TABLE IF EXISTS {_backup_table_name(name)}")
    spark.sql(f"ALTER TABLE {name} RENAME TO {_backup_table_name(name)}")
    try:
        spark.sql(f"ALTER TABLE {replacement_name} RENAME TO {name}")
    except Exception:
        recover_interrupted_swap(spark, name)
        raise
    spark.sql(f"DROP TABLE {_backup_table_name(name)}")


def recover_interrupted_swap(spark: SparkSession, name: str) -> None:
    """Restore a table after an interrupted ``swap_table``. Only the table's single writer may call this."""
    if not spark.catalog.tableExists(name) and spark.catalog.tableExists(
        _backup_table_name(name)
    ):
        spark.sql(f"ALTER TABLE {_backup_table_name(name)} RENAME TO {name}")


def drop(spark: SparkSession, name: str) -> None:
    """Drop a table and its swap backup from the catalog if they exist. Data files are not deleted."""
    for table_name in filter(
        spark.catalog.tableExists, (_backup_table_name(name), name)
    ):
        spark.sql(f"DROP TABLE {table_name}")


def _format_partition_spec(partition: str) -> str:
    pairs = (map(unquote, part.split("=")) for part in partition.split("/"))
    values = {
        key: "NULL" if value == _NULL_PARTITION else to_sql_literal(value)
        for key, value in pairs
    }
    return ", ".join(f"{quoted(key)} = {value}" for key, value in values.items())


def _candidate_names(name: str) -> list[str]:
    """Return the names to try in order. ``name`` is retried because a swap may finish between the first two lookups."""
    return [name, _backup_table_name(name), name]


def _backup_table_name(name: str) -> str:
    return f"{name}__outgoing"
