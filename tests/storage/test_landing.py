import math
from datetime import date

import pytest
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from tests.support import JOB_FAILURES, assert_rows, at, create_df
from varve.storage.landing import parse_file_name

MONDAY = date(2026, 3, 2)
TUESDAY = date(2026, 3, 3)
COLUMNS = "day date, name string"


@pytest.mark.parametrize("file_format", ["parquet", "csv"])
def test_rewriting_date_overwrites_only_its_landing_file(spark, lake, file_format):
    landing = lake.landing("lists", file_format)
    df = create_df(spark, COLUMNS, [(MONDAY, "a"), (TUESDAY, "b")])
    file_names = landing.write(df, "a/b_c", col("day"))
    assert file_names == [
        f"a/b_c_20260302.{file_format}",
        f"a/b_c_20260303.{file_format}",
    ]
    assert parse_file_name(file_names[0]) == ("a/b_c", MONDAY)

    assert (
        landing.write(create_df(spark, COLUMNS, [(TUESDAY, "c")]), "a/b_c", col("day"))
        == file_names[1:]
    )
    assert landing.write(df.limit(0), "a/b_c", col("day")) == []
    assert landing.names() == file_names
    assert_rows(landing.read(schema=df.schema), [(MONDAY, "a"), (TUESDAY, "c")])


def test_csv_round_trips_all_values_except_empty_string_and_nan(spark, lake):
    texts = [
        'a, "b"',
        "a\nb",
        "a\r\nb",
        "b\\",
        '\\"',
        " padded\t",
        "NA",
        "#a",
        "name",
        "Åsa",
    ]
    preserved_rows = [(text, 0.1 + 0.2, at(2.123456789)) for text in texts]
    df = create_df(
        spark,
        "name string, amount double, seen timestamp",
        [*preserved_rows, ("", math.nan, None)],
    )
    landing = lake.landing("lists", "csv")
    assert_rows(
        landing.read(landing.write(df, "list", lit(MONDAY)), df.schema),
        [*preserved_rows, (None, None, None)],
    )


def test_csv_headers_must_match_declared_schema(spark, lake):
    landing = lake.landing("lists", "csv")
    landing.write(create_df(spark, COLUMNS, [(MONDAY, "a")]), "list", col("day"))
    with pytest.raises(ValueError, match="declared schema"):
        landing.read()
    with pytest.raises(JOB_FAILURES, match="header"):
        landing.read(schema=StructType.fromDDL("day date, symbol string")).collect()


def test_raises_on_unsupported_format_or_missing_file(lake):
    with pytest.raises(ValueError, match="parquet or csv"):
        lake.landing("lists", "json")
    with pytest.raises(FileNotFoundError, match="list_20260302.parquet"):
        lake.landing("lists").read(["list_20260302.parquet"])
