"""The landing zone: dated files that stage incoming data before it is loaded into a table.

A dataset is a directory with one landing file per stem and date, such as
``nasdaq_profiles/file=nasdaq_profiles_20260302.parquet``. Each landing file is itself a directory of
part files, so that a large daily batch can be written and read in parallel.
"""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from datetime import date
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import (
    col,
    collect_set,
    concat,
    date_format,
    isnan,
    lit,
    when,
)
from pyspark.sql.types import DoubleType, FloatType, StructType

from varve.functions.text import quoted
from varve.metrics import get_observed_metric
from varve.storage import files
from varve.storage.table import rebalance_for_write

_FILE_COLUMN = "file"

_CSV_DIALECT = {
    "header": "true",
    "encoding": "UTF-8",
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}
_WRITE_OPTIONS = {"parquet": {}, "csv": {**_CSV_DIALECT, "emptyValue": ""}}
_READ_OPTIONS = {
    "parquet": {"mergeSchema": "true"},
    "csv": {
        **_CSV_DIALECT,
        "multiLine": "true",
        "enforceSchema": "false",
        "mode": "FAILFAST",
    },
}


@dataclass(frozen=True)
class LandingFolder:
    """A dataset in the landing zone, in ``parquet`` or ``csv`` format.

    In CSV, nulls, empty strings and NaN are all written as empty fields and read back as null.
    """

    spark: SparkSession
    path: str
    file_format: str = "parquet"

    def __post_init__(self) -> None:
        if self.file_format not in _WRITE_OPTIONS:
            raise ValueError(
                f"landing files are parquet or csv, not {self.file_format!r}"
            )

    def file_name(self, stem: Column | str, date_col: Column) -> Column:
        """Build the ``<stem>_<yyyymmdd>.<format>`` file name column. A string stem is treated as a literal."""
        return concat(
            lit(stem),
            lit("_"),
            date_format(date_col, "yyyyMMdd"),
            lit(f".{self.file_format}"),
        )

    def write(
        self,
        df: DataFrame,
        stem: Column | str,
        date_col: Column,
        covering: Iterable[date] = (),
    ) -> list[str]:
        """Write all dates in one job, overwriting files with the same names, and return the file names.

        With a string stem, ``covering`` lists the dates the load covers. If a covered date now has no rows,
        its existing file is overwritten with an empty one. ``covering`` is consumed only if there are
        existing files that this load did not overwrite.
        """
        if _FILE_COLUMN in map(str.lower, df.columns):
            raise ValueError(
                f"the column name {_FILE_COLUMN!r} is reserved for the landing file's name"
            )
        if self.file_format == "csv":
            df = _replace_nan_with_null(df)
        observation = Observation()
        (
            rebalance_for_write(
                df.withColumn(_FILE_COLUMN, self.file_name(stem, date_col)),
                [_FILE_COLUMN],
            )
            .observe(observation, collect_set(_FILE_COLUMN).alias("names"))
            .write.partitionBy(_FILE_COLUMN)
            .options(
                partitionOverwriteMode="dynamic", **_WRITE_OPTIONS[self.file_format]
            )
            .save(self.path, self.file_format, "overwrite")
        )
        names = set(get_observed_metric(observation, "names", []))
        old_files = (
            {
                name: subdir
                for name, subdir in self._folders().items()
                if name not in names
            }
            if covering
            else {}
        )
        covered_keys = (
            {(stem, covered_date) for covered_date in covering} if old_files else set()
        )
        for name in (
            name for name in old_files if parse_file_name(name) in covered_keys
        ):
            empty_writer = df.limit(0).write.options(**_WRITE_OPTIONS[self.file_format])
            empty_writer.save(
                f"{self.path}/{old_files[name]}", self.file_format, "overwrite"
            )
            names.add(name)
        return sorted(names)

    def names(self) -> list[str]:
        """Return the sorted names of all landing files."""
        return sorted(self._folders())

    def read(
        self, names: Sequence[str] | None = None, schema: StructType | None = None
    ) -> DataFrame:
        """Read the named files, or all files by default. Raise ``FileNotFoundError`` if any is missing.

        CSV requires a ``schema``, and the file headers must match it.
        """
        subdirs = self._folders()
        names = sorted(subdirs) if names is None else names
        if missing := [name for name in names if name not in subdirs]:
            raise FileNotFoundError(f"not landed in {self.path}: {', '.join(missing)}")
        if schema is None and self.file_format == "csv":
            raise ValueError("CSV landing files are read with a declared schema")
        if schema is None and not names:
            raise FileNotFoundError(f"nothing has landed in {self.path}")
        reader = self.spark.read.options(**_READ_OPTIONS[self.file_format])
        if schema is not None:
            reader = reader.schema(schema)
        return reader.load(
            [f"{self.path}/{subdirs[name]}" for name in names], self.file_format
        )

    def _folders(self) -> dict[str, str]:
        """Map each landing file name to its directory. Spark percent-encodes the names in paths."""
        return {
            unquote(subdir.removeprefix(f"{_FILE_COLUMN}=")): subdir
            for subdir in files.list_children(self.spark, self.path)
            if subdir.startswith(f"{_FILE_COLUMN}=")
            and subdir.endswith(f".{self.file_format}")
        }


def parse_file_name(name: str) -> tuple[str, date]:
    """Parse a landing file name into its stem and date."""
    stem, _, suffix = name.rpartition("_")
    return stem, date.fromisoformat(suffix.partition(".")[0])


def _replace_nan_with_null(df: DataFrame) -> DataFrame:
    float_columns = [
        f.name for f in df.schema if isinstance(f.dataType, (FloatType, DoubleType))
    ]
    return df.withColumns(
        {name: when(~isnan(quoted(name)), col(quoted(name))) for name in float_columns}
    )
