"""Parquet tables in the session catalog, and their write modes.

=========================  ==================================================================
``append``                 appends rows by column name, with optional schema evolution
``insert_by_position``     appends rows by declared column position
``overwrite_partitions``   overwrites only the partitions that the input contains or covers
``replace``                overwrites all data, keeping the table location
``rewrite``                atomically overwrites all or some partitions; safe during reads
``rebuild``                atomically overwrites the data and schema; safe during reads
=========================  ==================================================================

A failed write leaves the existing rows intact. All tables are external: dropping one keeps its files.
Each table supports only one writer at a time.
"""

import re
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, replace
from datetime import date
from functools import reduce
from typing import NamedTuple, Self

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import col, collect_set, length, lit, raise_error, when
from pyspark.sql.types import BooleanType, StructType, VarcharType

from varve.errors import MissingTableError, require_columns
from varve.functions.text import quoted
from varve.metrics import get_observed_metric
from varve.storage import catalog, declarations, files
from varve.storage.catalog import TableDefinition, TableMetadata

# Marks a table registered over files that it doesn't own.
_REGISTERED_PROPERTY = "varve.registered"
# Later table versions are stored in siblings of the original directory, with this suffix.
_VERSION_SUFFIX = r"\.v([0-9]+)"


def rebalance_for_write(df: DataFrame, partition_by: Sequence[str]) -> DataFrame:
    """Cluster rows by partition so that each partition is written as a few evenly sized files.

    Unlike ``repartition``, a rebalance lets Spark split a skewed partition across many tasks.
    A boolean column yields only two partitions, which isn't worth a shuffle.
    """
    if all(df.schema[name].dataType == BooleanType() for name in partition_by):
        return df
    return df.hint("rebalance", *partition_by)


class StagedVersion(NamedTuple):
    """A written but uncommitted table version. ``written`` is the schema of its new files."""

    declaration: TableDefinition
    written: StructType


@dataclass(frozen=True)
class Table:
    """A table identified by its qualified name.

    ``partition_by`` and ``location`` apply to the initial write; the location defaults to a directory
    under the database location. After that, the catalog metadata takes precedence.
    """

    spark: SparkSession
    name: str
    partition_by: Sequence[str] = ()
    location: str | None = None

    def __post_init__(self) -> None:
        if not re.fullmatch(r"\w+(\.\w+){1,2}", self.name, re.ASCII):
            raise ValueError(f"not a qualified table name: {self.name!r}")

    def exists(self) -> bool:
        """Return whether the table is in the catalog. A missing database does not raise."""
        return catalog.table_exists(self.spark, self.name)

    def require(self) -> Self:
        """Return the table, or raise ``MissingTableError`` if it doesn't exist."""
        if not self.exists():
            raise MissingTableError(self.name)
        return self

    def layout(self) -> TableMetadata:
        """Return the table's declared columns, partitioning, location and properties."""
        return catalog.read_with_swap_fallback(
            self.name, lambda name: catalog.describe_table(self.spark, name)
        )

    def is_registered(self) -> bool:
        """Return whether the table still points to files that it doesn't own."""
        return _REGISTERED_PROPERTY in self.layout().properties

    def max_lengths(self) -> dict[str, int]:
        """Return the maximum length of each VARCHAR column."""
        metadata = self.layout()
        return _get_varchar_lengths(
            catalog.read_with_swap_fallback(
                self.name,
                lambda name: catalog.get_declared_schema(self.spark, name, metadata),
            )
        )

    def read(self) -> DataFrame:
        """Read the table with its columns in declared order. Never modifies the catalog."""

        def read_table(name: str) -> DataFrame:
            metadata = catalog.describe_table(self.spark, name)
            if name != self.name:
                return self._read_outgoing(name, metadata)
            self.spark.catalog.refreshTable(name)
            return self.spark.table(name).selectExpr(*map(quoted, metadata.columns))

        return catalog.read_with_swap_fallback(self.name, read_table)

    def days(self) -> set[date]:
        """Return the partition dates of a table partitioned by one date column, using only the catalog."""
        if not self.exists():
            return set()
        partitions = catalog.read_with_swap_fallback(
            self.name, lambda name: catalog.partitions(self.spark, name)
        )
        return {
            date.fromisoformat(partition.rpartition("=")[2]) for partition in partitions
        }

    def reopen(self) -> bool:
        """Restore a missing catalog entry from the last commit, if any, and return whether the table exists."""
        if self.exists():
            return True
        if definition := declarations.read_latest_definition(
            self.spark, self._own_folder()
        ):
            catalog.create_table(self.spark, self.name, definition)
        return definition is not None

    def create(
        self, schema: StructType | str, properties: Mapping[str, str] | None = None
    ) -> Self:
        """Create the table from a schema or DDL string if it doesn't exist.

        A new table starts empty: if a dropped table left files in its directory, a new sibling directory is used.
        """
        if self.reopen():
            return self
        if isinstance(schema, str):
            schema = StructType.fromDDL(schema)
        require_columns(
            schema.names, self.partition_by, f"the partitioned table {self.name}"
        )
        base_path = self._own_folder()
        location = (
            self._next_folder(base_path)
            if files.has_children(self.spark, base_path)
            else base_path
        )
        files.make_folder(self.spark, location)
        return self._declare(
            TableDefinition(
                schema, list(self.partition_by), location, dict(properties or {})
            )
        )

    def register(self, path: str, schema: StructType | None = None) -> Self:
        """Register the table over existing Parquet files without copying them.

        These files are never modified. The first ``rewrite`` or ``rebuild`` moves the table to its
        own directory, with its declared partitioning; until then other writes are rejected.
        """
        schema = schema or self.spark.read.parquet(path).schema
        return self._declare(
            TableDefinition(
                schema,
                [],
                files.qualify_path(self.spark, path),
                {_REGISTERED_PROPERTY: "true"},
            )
        )

    def drop(self) -> None:
        """Drop the table if it exists, and record the drop so that later processes don't restore it."""
        if self.exists():
            declarations.record_definition(self.spark, self._home(self.layout()), None)
            catalog.drop(self.spark, self.name)

    def add_columns(self, schema: StructType) -> Self:
        """Add the columns of ``schema`` that the table lacks. They are null for existing rows."""
        metadata = self._writable_layout()
        new_fields = StructType(
            [field for field in schema if field.name not in metadata.columns]
        )
        if new_fields.names:
            self.spark.sql(
                f"ALTER TABLE {self.name} ADD COLUMNS ({catalog.schema_to_ddl(new_fields)})"
            )
            declarations.record_definition(
                self.spark, self._home(metadata), self._declaration(self.layout())
            )
        return self

    def append(self, df: DataFrame, add_columns: bool = False) -> Self:
        """Append rows, matching columns by name. Existing files aren't modified.

        With ``add_columns``, new columns are added to the table, and columns missing from either
        side read as null. Otherwise the column sets must match.
        """
        metadata = self.create(df.schema)._writable_layout()
        if add_columns:
            metadata = self.add_columns(df.schema).layout()
            df = df.withColumns(
                {name: lit(None) for name in metadata.columns if name not in df.columns}
            )
        return self._insert(df, metadata)

    def insert_by_position(self, df: DataFrame) -> Self:
        """Append rows, matching columns by declared position rather than by name."""
        metadata = self._writable_layout()
        if len(df.columns) != len(metadata.columns):
            raise ValueError(
                f"{self.name} has {len(metadata.columns)} columns, the load has {len(df.columns)}"
            )
        return self._insert(df.toDF(*metadata.columns), metadata)

    def overwrite_partitions(
        self, df: DataFrame, grouped: bool = False, covering: Iterable[date] = ()
    ) -> Self:
        """Dynamically overwrite the partitions present in ``df``, making the load idempotent.

        For a table partitioned by one date column, ``covering`` lists the dates being loaded: those with
        no input rows are truncated. It is iterated only if the table already has partitions.

        Spark commits the partitions only after every task has succeeded. Pass ``grouped`` to skip
        the shuffle when the input is read from files that are already partitioned the same way.
        """
        metadata = self.create(df.schema)._writable_layout()
        if not metadata.partition_by:
            raise ValueError(f"{self.name} has no partitions; use replace")
        existing_dates = self.days() if covering else set()
        if not (
            reloaded_dates := existing_dates and existing_dates.intersection(covering)
        ):
            return self._insert(df, metadata, overwrite=True, grouped=grouped)

        [date_column], observation = metadata.partition_by, Observation()
        observed_df = df.observe(
            observation, collect_set(col(date_column).cast("string")).alias("days")
        )
        self._insert(observed_df, metadata, overwrite=True, grouped=grouped)
        for stale_date in reloaded_dates.difference(
            map(date.fromisoformat, get_observed_metric(observation, "days", []))
        ):
            partition = f"{date_column}={stale_date}"
            location = self._kept_partitions(metadata).get(partition, metadata.location)
            self.read().drop(date_column).limit(0).write.parquet(
                f"{location}/{partition}", mode="overwrite"
            )
            self.spark.catalog.refreshTable(self.name)
        return self

    def replace(self, df: DataFrame) -> Self:
        """Overwrite all rows and partitions, keeping the table's location and partitioning.

        Rows are written to a sibling staging directory, which is swapped with the table's directory
        on success. This breaks running queries; ``rewrite`` and ``rebuild`` don't.
        """
        metadata = self.create(df.schema)._writable_layout()
        if not (
            files.has_children(self.spark, metadata.location)
            or self._kept_partitions(metadata)
        ):
            return self._insert(df, metadata)
        require_columns(metadata.columns, df.columns, self.name)
        staged = self.stage(df)
        backup_path = self._next_folder(self._home(metadata))
        files.replace_directory(
            self.spark, staged.declaration.location, metadata.location, backup_path
        )
        self.commit(
            staged._replace(
                declaration=replace(staged.declaration, location=metadata.location)
            )
        )
        return self

    def rewrite(
        self,
        df: DataFrame,
        properties: Mapping[str, str] | None = None,
        carried: DataFrame | None = None,
        only: Column | None = None,
    ) -> DataFrame:
        """Atomically overwrite the table via ``stage`` and ``commit``. ``df`` may be derived from the table."""
        return self.commit(self.stage(df, properties, carried, only))

    def stage(
        self,
        df: DataFrame,
        properties: Mapping[str, str] | None = None,
        carried: DataFrame | None = None,
        only: Column | None = None,
    ) -> StagedVersion:
        """Write the table's next version to a new directory, with any additional ``properties``.

        ``df`` and all readers see the current version throughout, and a failure leaves it intact.
        ``carried`` holds additional rows that are already clustered by partition and need no shuffle.
        If ``only``, a predicate on the partition columns, is given, just the matching partitions are
        replaced and all rows must belong to them; the other partitions keep their files.
        """
        metadata = self._layout_for_writer()
        require_columns(df.columns, metadata.columns, f"the load of {self.name}")
        current_definition = self._declaration(metadata)
        df = _enforce_schema(df, current_definition.schema)
        retained_partitions = {}
        if (
            carried is not None
            and self._next_partitioning(metadata) != metadata.partition_by
        ):
            df, carried = df.unionByName(carried), None
        if only is not None:
            unchanged_partitions = catalog.partitions(
                self.spark, self.name, ~only.eqNullSafe(True)
            )
            retained_partitions = {
                partition: current_definition.kept_partitions.get(
                    partition, metadata.location
                )
                for partition in unchanged_partitions
            }
        new_definition = self._write_version(metadata, df, carried)
        merged_properties = {**new_definition.properties, **(properties or {})}
        return StagedVersion(
            replace(
                new_definition,
                schema=current_definition.schema,
                properties=merged_properties,
                kept_partitions=retained_partitions,
            ),
            df.schema,
        )

    def commit(self, staged: StagedVersion) -> DataFrame:
        """Make a staged version the current one. Old files are retained; see ``superseded_folders``.

        Returns the newly written rows. Columns that the table doesn't declare, such as merge
        actions, are included in the result but are not added to the table.
        """
        metadata = self._layout_for_writer()
        definition = staged.declaration
        staging_table = f"{self.name}__incoming"
        if not definition.partition_by and replace(
            definition, location=metadata.location
        ) == self._declaration(metadata):
            declarations.record_definition(self.spark, self._home(metadata), definition)
            catalog.set_table_location(self.spark, self.name, definition.location)
        else:
            catalog.drop(self.spark, staging_table)
            catalog.create_table(self.spark, staging_table, definition)
            declarations.record_definition(self.spark, self._home(metadata), definition)
            catalog.swap_table(self.spark, self.name, staging_table)
        written_df = self.spark.read.schema(staged.written).parquet(definition.location)
        return written_df.selectExpr(*map(quoted, staged.written.names))

    def rebuild(self, df: DataFrame) -> Self:
        """Create the table from ``df``, or atomically replace its schema and data."""
        if not self.reopen():
            return self.append(df)
        self.commit(
            StagedVersion(self._write_version(self._layout_for_writer(), df), df.schema)
        )
        return self

    def superseded_folders(self) -> list[str]:
        """List the directories of old or abandoned versions and partitions, for retention cleanup."""
        metadata = self.layout()
        base_path = self._home(metadata)
        retained_partitions = self._kept_partitions(metadata)
        superseded_paths = []
        for version_path in [
            base_path,
            *(f"{base_path}.v{version}" for version in self._versions(base_path)),
        ]:
            if version_path in retained_partitions.values():
                active_dirs = {
                    partition.partition("/")[0]
                    for partition, location in retained_partitions.items()
                    if location == version_path
                }
                superseded_paths += [
                    f"{version_path}/{name}"
                    for name in files.list_children(self.spark, version_path)
                    if name not in active_dirs
                ]
            elif version_path != metadata.location and files.exists(
                self.spark, version_path
            ):
                superseded_paths.append(version_path)
        return superseded_paths

    def _declare(self, definition: TableDefinition) -> Self:
        catalog.create_table(self.spark, self.name, definition)
        declarations.record_definition(self.spark, self._own_folder(), definition)
        return self

    def _declaration(self, metadata: TableMetadata) -> TableDefinition:
        schema = catalog.get_declared_schema(self.spark, self.name, metadata)
        retained_partitions = self._kept_partitions(metadata)
        return TableDefinition(
            schema,
            metadata.partition_by,
            metadata.location,
            metadata.properties,
            retained_partitions,
        )

    def _kept_partitions(self, metadata: TableMetadata) -> Mapping[str, str]:
        if not metadata.partition_by:
            return {}
        return declarations.kept_partitions(
            self.spark, self._home(metadata), metadata.location
        )

    def _read_outgoing(self, name: str, metadata: TableMetadata) -> DataFrame:
        """Read the old version by path during a table swap, since its catalog entry is about to be dropped."""
        reader = self.spark.read.schema(
            catalog.replace_varchar_with_string(
                catalog.get_declared_schema(self.spark, name, metadata)
            )
        )
        paths_by_location = {metadata.location: [metadata.location]}
        for partition, location in self._kept_partitions(metadata).items():
            paths_by_location.setdefault(location, []).append(f"{location}/{partition}")
        dfs = (
            reader.option("basePath", location).parquet(*paths)
            for location, paths in paths_by_location.items()
        )
        return reduce(DataFrame.unionByName, dfs).selectExpr(
            *map(quoted, metadata.columns)
        )

    def _layout_for_writer(self) -> TableMetadata:
        catalog.recover_interrupted_swap(self.spark, self.name)
        return self.layout()

    def _writable_layout(self) -> TableMetadata:
        metadata = self._layout_for_writer()
        if _REGISTERED_PROPERTY in metadata.properties:
            raise ValueError(
                f"{self.name} is registered over files that it doesn't own"
            )
        return metadata

    def _insert(
        self,
        df: DataFrame,
        metadata: TableMetadata,
        overwrite: bool = False,
        grouped: bool = False,
    ) -> Self:
        require_columns(df.columns, metadata.columns, f"the load of {self.name}")
        require_columns(metadata.columns, df.columns, self.name)
        if overwrite:
            # insertInto ignores partitionOverwriteMode as a writer option, and a session config would
            # affect writes in other threads, so set it on the table.
            self.spark.sql(
                f"ALTER TABLE {self.name} SET SERDEPROPERTIES ('partitionOverwriteMode' = 'dynamic')"
            )
        # Streaming micro-batches run in their own session, which caches tables separately.
        df.sparkSession.catalog.refreshTable(self.name)
        if not grouped:
            df = rebalance_for_write(df, metadata.partition_by)
        column_order = [
            name for name in metadata.columns if name not in metadata.partition_by
        ] + metadata.partition_by
        df.selectExpr(*map(quoted, column_order)).write.insertInto(self.name, overwrite)
        return self

    def _write_version(
        self, metadata: TableMetadata, df: DataFrame, carried: DataFrame | None = None
    ) -> TableDefinition:
        """Write rows to the next version directory and return a table definition covering only those rows."""
        partition_by = self._next_partitioning(metadata)
        version_path = self._next_folder(self._home(metadata))
        require_columns(df.columns, partition_by, f"the load of {self.name}")
        rebalanced_df = rebalance_for_write(df, partition_by)
        (
            rebalanced_df if carried is None else rebalanced_df.unionByName(carried)
        ).write.parquet(version_path, partitionBy=partition_by)
        properties = {
            key: value
            for key, value in metadata.properties.items()
            if key != _REGISTERED_PROPERTY
        }
        return TableDefinition(df.schema, partition_by, version_path, properties)

    def _next_partitioning(self, metadata: TableMetadata) -> list[str]:
        return (
            list(self.partition_by)
            if _REGISTERED_PROPERTY in metadata.properties
            else metadata.partition_by
        )

    def _own_folder(self) -> str:
        if self.location is not None:
            return files.qualify_path(self.spark, self.location)
        database, _, table = self.name.rpartition(".")
        return f"{self.spark.catalog.getDatabase(database).locationUri}/{table}"

    def _home(self, metadata: TableMetadata) -> str:
        if _REGISTERED_PROPERTY in metadata.properties:
            return self._own_folder()
        return re.sub(_VERSION_SUFFIX + "$", "", metadata.location)

    def _next_folder(self, base_path: str) -> str:
        return f"{base_path}.v{max(self._versions(base_path), default=0) + 1}"

    def _versions(self, base_path: str) -> list[int]:
        parent, _, name = base_path.rpartition("/")
        pattern = re.compile(re.escape(name) + _VERSION_SUFFIX)
        matches = map(pattern.fullmatch, files.list_children(self.spark, parent))
        return sorted(int(match[1]) for match in matches if match)


def _get_varchar_lengths(schema: StructType) -> dict[str, int]:
    return {
        field.name: field.dataType.length
        for field in schema
        if isinstance(field.dataType, VarcharType)
    }


def _enforce_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Enforce the schema's types and VARCHAR lengths as an insert would, preserving extra columns."""
    extra_fields = [field for field in df.schema if field.name not in schema.names]
    typed_df = df.to(
        StructType(
            [*catalog.replace_varchar_with_string(schema), *extra_fields]
        ).toNullable()
    )
    return typed_df.withColumns(
        {
            name: _enforce_max_length(name, max_length)
            for name, max_length in _get_varchar_lengths(schema).items()
        }
    )


def _enforce_max_length(name: str, max_length: int) -> Column:
    value = col(quoted(name))
    length_error = raise_error(f"{name} holds at most {max_length} characters")
    return when(length(value) > max_length, length_error).otherwise(value)
