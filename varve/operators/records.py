"""Parsing of JSON objects with dynamic keys.

Objects are parsed into maps from key to variant. Unlike structs or string maps, these both keep keys
case-sensitive and distinguish quoted numbers from unquoted ones.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    concat,
    exists,
    explode,
    isnull,
    lit,
    map_values,
    try_parse_json,
    try_variant_get,
    when,
    xxhash64,
)

from varve.operators.checks import ValidationResult, validate_rows
from varve.operators.columns import with_expensive_columns

RECORD = "record"
_ALLOW_DUPLICATE_KEYS_CONF = "spark.sql.variant.allowDuplicateKeys"


def parse_records(
    df: DataFrame, json_col: Column, value_type: str = "variant"
) -> DataFrame:
    """Parse ``json_col`` into the map ``record``, which is null unless the entire string is one valid JSON object.

    Members that aren't of ``value_type`` are null. For duplicate keys the last value is kept. Spark
    only supports this through a session config, which this function enables.
    """
    df.sparkSession.conf.set(_ALLOW_DUPLICATE_KEYS_CONF, "true")
    # Spark's parser ignores trailing content after the first value. Wrapping the input in an array
    # forces it to read on to a sentinel element. The sentinel is the input's own hash, so the input
    # can't spoof it.
    sentinel = xxhash64(json_col)
    wrapped_json = concat(
        lit("["), json_col, lit(","), sentinel.cast("string"), lit("]")
    )
    parsed_df = with_expensive_columns(df, _framed=try_parse_json(wrapped_json))
    is_fully_parsed = try_variant_get("_framed", "$[1]", "bigint") == sentinel
    record = when(
        is_fully_parsed,
        try_variant_get("_framed", "$[0]", f"map<string, {value_type}>"),
    )
    return with_expensive_columns(parsed_df, **{RECORD: record}).drop("_framed")


def explode_members(records_df: DataFrame) -> DataFrame:
    """Explode ``record`` into one row per top-level member, replacing it with ``key_name`` and ``value``."""
    return records_df.select("*", explode(RECORD).alias("key_name", "value")).drop(
        RECORD
    )


def parse_keyed_objects(documents_df: DataFrame, json_col: str) -> ValidationResult:
    """Parse documents of the form ``{"<key>": {<attributes>}, ...}``, rejecting any other document entirely.

    ``record`` maps each key to its attributes, which map names to variants.
    """
    accepted_df, rejected_df = validate_rows(
        parse_records(documents_df, col(json_col), value_type="map<string, variant>"),
        {
            "not_a_json_object": isnull(RECORD),
            "member_not_an_object": exists(map_values(RECORD), isnull),
        },
    )
    return ValidationResult(accepted_df.drop(json_col), rejected_df.drop(RECORD))
