import hashlib
import math
import sys
from collections.abc import Callable, Mapping
from datetime import date, datetime

from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import col

from tests.support import assert_rows, create_df, settings
from varve.functions import keys, numbers, text, times


def assert_maps(
    spark: SparkSession,
    transform: Callable[[Column], Column],
    data_type: str,
    cases: Mapping,
) -> None:
    df = create_df(spark, f"value {data_type}", [(value,) for value in cases])
    assert_rows(df.select("value", transform(col("value"))), cases.items())


def test_fixed_width_key_truncates_and_padded_key_does_not(spark):
    assert_maps(
        spark, keys.fixed_width_key, "int", {7: "0007", 12345: "1234", None: None}
    )
    assert_maps(spark, keys.padded_key, "int", {7: "0007", 12345: "12345", None: None})


def test_record_hash_distinguishes_null_positions_only_with_null_token(spark):
    def sha(value: str) -> str:
        return hashlib.sha256(value.encode()).hexdigest()

    df = create_df(
        spark, "a string, b string", [("é", None), (None, "é"), (None, None)]
    )
    assert_rows(
        df.select(
            keys.record_hash(["a", "b"]), keys.record_hash(["a", "b"], null_token="-")
        ),
        [(sha("é"), sha("é||-")), (sha("é"), sha("-||é")), (sha(""), sha("-||-"))],
    )


def test_unique_id_is_distinct_for_duplicate_rows(spark):
    ids = [
        row_id
        for (row_id,) in spark.range(500, numPartitions=7)
        .drop("id")
        .select(keys.unique_id(1000))
        .collect()
    ]
    assert (len(set(ids)), min(ids)) == (500, 1000)


def test_decimal_number_parses_only_decimal_strings(spark):
    valid_cases = {"007": 7.0, " -.5 ": -0.5, "+1e3": 1000.0, "2.": 2.0}
    invalid_cases = dict.fromkeys(
        ["NaN", "Infinity", "0x10", "1,204", "1d", "", ".", "1\n", "٣", None]
    )
    assert_maps(spark, numbers.decimal_number, "string", valid_cases | invalid_cases)


def test_numeric_code_accepts_dot_zero_suffix(spark):
    invalid_cases = dict.fromkeys(["4.5", "4.00", "-4", " 4", "1234567890", "n/a"])
    assert_maps(
        spark, numbers.numeric_code, "string", {"004": 4, "4.0": 4} | invalid_cases
    )


def test_finite_replaces_infinity_and_nan_with_null(spark):
    assert_maps(
        spark,
        numbers.finite,
        "double",
        {-1.5: -1.5, math.inf: None, -math.inf: None, math.nan: None},
    )


def test_trim_handles_all_unicode_whitespace(spark):
    # Exclude the four separator control characters that Python treats as whitespace but Unicode does not.
    padding = "".join(
        c
        for c in map(chr, range(sys.maxunicode))
        if c.isspace() and c not in "\x1c\x1d\x1e\x1f"
    )
    assert_maps(
        spark,
        text.trim_white_space,
        "string",
        {f"{padding}A B{padding}": "A B", padding: "", None: None},
    )


def test_decode_escapes_decodes_once_and_preserves_other_backslashes(spark):
    cases = {
        r"\u00c5land": "Åland",
        r'C\xf4te "d"': 'Côte "d"',
        r"\x5cu0041": r"\u0041",
        r"a\nb\u12": r"a\nb\u12",
        "tab\t\\": "tab\t\\",
    }
    assert_maps(spark, text.decode_escapes, "string", cases)


def test_quoting_escapes_special_characters_in_identifiers_and_literals(spark):
    special_chars = "a.b `c` \\ 'd'"
    result_df = spark.sql(
        f"SELECT {text.to_sql_literal(special_chars)} AS {text.quoted(special_chars)}"
    )
    assert result_df.first().asDict() == {special_chars: special_chars}


def test_datetime_functions_ignore_session_time_zone(spark):
    before = datetime(2026, 3, 1, 16, 59, 59, 999_999)
    after = datetime(2026, 3, 1, 17)
    with settings(spark, {"spark.sql.session.timeZone": "Asia/Kathmandu"}):
        assert_maps(
            spark,
            times.ingest_date,
            "timestamp",
            {before: date(2026, 3, 1), after: date(2026, 3, 2)},
        )
        assert_maps(
            spark,
            times.utc_date,
            "timestamp",
            {datetime(1969, 12, 31, 23, 59): date(1969, 12, 31)},
        )
        assert_maps(
            spark,
            times.utc_hour,
            "timestamp",
            {before: datetime(2026, 3, 1, 16), after: after},
        )
        assert_maps(
            spark, times.utc_midnight, "date", {date(2026, 3, 1): datetime(2026, 3, 1)}
        )
