"""Strict parsing of CSV files ingested as one row per line.

Spark's CSV reader tolerates stray and unclosed quotes. Malformed master data should be
rejected instead, so each line is validated against the CSV grammar.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    concat,
    decode,
    get,
    length,
    lit,
    regexp_extract_all,
    replace,
    size,
    split,
    when,
)
from pyspark.sql.types import IntegerType, StructField, StructType

from varve.functions.numbers import numeric_code
from varve.functions.text import decode_escapes
from varve.operators.checks import ValidationResult, validate_rows
from varve.operators.columns import with_expensive_columns

# Rejection reasons.
MISPLACED_QUOTE = "misplaced_quote"
WRONG_FIELD_COUNT = "wrong_field_count"

# Matches a quoted field with inner quotes doubled, or an unquoted field. Never backtracks, regardless of length.
_FIELD_PATTERN = r'(?>"[^"]*+(?:""[^"]*+)*+"|[^",]*+)'


def parse_csv_lines(
    lines: DataFrame, schema: StructType, encoding: str = "ISO-8859-1"
) -> ValidationResult:
    """Parse the bytes in ``raw_line`` into the schema's columns and reject malformed lines.

    Headers (``line_no`` 1) and empty lines are skipped. Hexadecimal escapes are decoded after
    splitting. Empty fields and values that can't be cast to their type become null.
    """
    data_lines = lines.where((col("line_no") != 1) & (length("raw_line") > 0))
    fields = col("_fields")
    valid_df, rejected_df = validate_rows(
        with_expensive_columns(
            data_lines, _fields=_split_fields(decode("raw_line", encoding))
        ),
        {
            MISPLACED_QUOTE: fields.isNull(),
            WRONG_FIELD_COUNT: size(fields) != len(schema),
        },
    )
    passthrough_columns = [name for name in lines.columns if name != "raw_line"]
    parsed_df = valid_df.select(
        *passthrough_columns,
        *(_unquote(get(fields, i)).alias(name) for i, name in enumerate(schema.names)),
    )
    return ValidationResult(
        parsed_df.withColumns({field.name: _cast_field(field) for field in schema}),
        rejected_df.drop("_fields"),
    )


def _split_fields(line: Column) -> Column:
    """Split a line into fields, preserving quotes. Return null if a quote is stray or unclosed."""
    regex_fields = regexp_extract_all(
        concat(line, lit(",")), lit(f"({_FIELD_PATTERN}),")
    )
    is_well_formed = line.rlike(rf"\A{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+\z")
    return when(~line.contains('"'), split(line, ",")).when(
        is_well_formed, regex_fields
    )


def _unquote(field: Column) -> Column:
    unquoted = replace(field.substr(lit(2), length(field) - 2), lit('""'), lit('"'))
    return (
        when(field.isin("", '""'), None)
        .when(field.startswith('"'), unquoted)
        .otherwise(field)
    )


def _cast_field(field: StructField) -> Column:
    text = decode_escapes(col(field.name))
    return (
        numeric_code(text)
        if field.dataType == IntegerType()
        else text.try_cast(field.dataType)
    )
