"""Lakehouse layers under one base location: the landing zone and the bronze, silver and gold databases."""

import re
import uuid
from collections.abc import Sequence
from typing import Self

from pyspark.sql import DataFrame, SparkSession

from varve.functions.text import to_sql_literal
from varve.storage import declarations, files, scratch
from varve.storage.landing import LandingFolder
from varve.storage.table import Table

BRONZE = "bronze_db"
SILVER = "silver_db"
GOLD = "gold_db"
LAYERS = (BRONZE, SILVER, GOLD)
# For ad hoc experiments; no job depends on it.
SANDBOX = "test_db"


class Lakehouse:
    """The layer databases of one environment, each in its own directory under ``base``.

    Initialization creates any missing layers and re-registers tables from earlier processes that are
    missing from the catalog. Data files are not touched. Environments can share a catalog by using
    different prefixes: with ``prefix="dev_"`` the bronze database is ``dev_bronze_db``.
    """

    def __init__(self, spark: SparkSession, base: str, prefix: str = ""):
        self.spark = spark
        self.base = files.qualify_path(spark, base)
        self.prefix = prefix
        db_dirs = [
            name
            for name in files.list_children(spark, self.base)
            if re.fullmatch(r"[a-z0-9_]+_db", name)
        ]
        for layer in sorted({*LAYERS, *db_dirs}):
            self.create_database(layer)
        for layer in db_dirs:
            for name in declarations.list_recorded_tables(
                spark, f"{self.base}/{layer}"
            ):
                self.table(layer, name).reopen()

    @classmethod
    def temporary(cls, spark: SparkSession) -> Self:
        """Create an empty, isolated lakehouse in scratch space.

        Inside a ``scratch.scope``, its databases are dropped and its directory is deleted when the scope exits.
        """
        lake = cls(
            spark, scratch.new_folder(spark), prefix=f"tmp{uuid.uuid4().hex[:12]}_"
        )

        def drop_databases() -> None:
            for layer in lake.databases():
                spark.sql(f"DROP DATABASE {lake.database(layer)} CASCADE")

        scratch.register_cleanup(drop_databases)
        return lake

    def database(self, layer: str) -> str:
        """Return the layer's database name in the catalog."""
        name = self.prefix + layer
        if not re.fullmatch(r"[a-z0-9_]+", name):
            raise ValueError(f"not a database name: {name!r}")
        return name

    def create_database(self, layer: str) -> None:
        """Create the layer's database in its own directory if it does not exist."""
        location = to_sql_literal(f"{self.base}/{layer}")
        self.spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {self.database(layer)} LOCATION {location}"
        )

    def databases(self) -> list[str]:
        """List this environment's database names, without the prefix."""
        rows = self.spark.sql(f"SHOW DATABASES LIKE '{self.prefix}*'").collect()
        return sorted(name.removeprefix(self.prefix) for (name,) in rows)

    def table(self, layer: str, name: str, partition_by: Sequence[str] = ()) -> Table:
        """Return a handle to a table in the given layer. The table need not exist yet."""
        location = f"{self.base}/{layer}/{name}"
        return Table(
            self.spark, f"{self.database(layer)}.{name}", partition_by, location
        )

    def landing(self, dataset: str, file_format: str = "parquet") -> LandingFolder:
        """Return a handle to a dataset's directory in the landing zone."""
        return LandingFolder(self.spark, f"{self.base}/landing/{dataset}", file_format)

    def stream_progress(self, job: str) -> str:
        """Return the checkpoint directory for a streaming job."""
        return f"{self.base}/streams/{job}"

    def sql(self, statement: str, **parameters: object) -> DataFrame:
        """Run SQL, resolving database placeholders such as ``{bronze_db}`` and binding ``:name`` parameters."""
        resolved = re.sub(
            r"\{(\w+_db)\}(?=\.)", lambda match: self.database(match[1]), statement
        )
        return self.spark.sql(resolved, args=parameters or None)
