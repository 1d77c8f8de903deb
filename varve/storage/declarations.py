"""Table definitions persisted next to each table's directory, so a new process can rebuild an empty catalog.

Each change is written atomically to a new numbered file, and the highest number is the current version.
A dropped table is recorded as ``null``.
"""

import json
from collections.abc import Iterator, Mapping

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from varve.storage import files
from varve.storage.catalog import TableDefinition

SUFFIX = ".declared"


def record_definition(
    spark: SparkSession, base_path: str, definition: TableDefinition | None
) -> None:
    """Record a new definition for the table whose original directory is ``base_path``. None marks it as dropped."""
    payload = definition and {
        **vars(definition),
        "schema": definition.schema.jsonValue(),
    }
    existing_files = files.list_children(spark, base_path + SUFFIX)
    version = int(existing_files[-1].removesuffix(".json")) + 1 if existing_files else 1
    files.write_bytes(
        spark, f"{base_path}{SUFFIX}/{version:09}.json", json.dumps(payload).encode()
    )


def read_latest_definition(
    spark: SparkSession, base_path: str
) -> TableDefinition | None:
    """Return the latest recorded definition, or None if there is none or the table was dropped."""
    return next(_iter_definitions_newest_first(spark, base_path), None)


def kept_partitions(
    spark: SparkSession, base_path: str, location: str
) -> Mapping[str, str]:
    """Return the partitions that the table version at ``location`` references in other directories."""
    versions = (
        d
        for d in _iter_definitions_newest_first(spark, base_path)
        if d and d.location == location
    )
    return next((version.kept_partitions for version in versions), {})


def list_recorded_tables(spark: SparkSession, database_dir: str) -> list[str]:
    """List the names of all tables ever recorded in a database directory, including dropped ones."""
    return [
        name.removesuffix(SUFFIX)
        for name in files.list_children(spark, database_dir)
        if name.endswith(SUFFIX)
    ]


def _iter_definitions_newest_first(
    spark: SparkSession, base_path: str
) -> Iterator[TableDefinition | None]:
    for name in reversed(files.list_children(spark, base_path + SUFFIX)):
        payload = json.loads(files.read_bytes(spark, f"{base_path}{SUFFIX}/{name}"))
        yield payload and TableDefinition(
            **{**payload, "schema": StructType.fromJson(payload["schema"])}
        )
