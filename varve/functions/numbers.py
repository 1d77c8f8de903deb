"""Strict number parsing. Unlike Spark's casts, these parsers reject ``NaN``, ``1d`` and ``0x1p3``."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import substring_index, when

# String representations of infinity returned by the profile service.
INFINITY_SPELLINGS = ("Infinity", "-Infinity", "inf", "-inf")

DECIMAL_NUMBER = r"\A *+[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)? *+\z"


def finite(number: Column) -> Column:
    """Replace NaN and positive or negative infinity with null."""
    # Spark orders NaN above infinity, so one comparison rules out all three.
    return when(F.abs(number) < float("inf"), number)


def is_decimal_text(text: Column) -> Column:
    """Return true for ASCII digits with an optional sign, fraction, exponent and surrounding spaces."""
    return text.rlike(DECIMAL_NUMBER)


def decimal_number(text: Column) -> Column:
    """Parse a decimal string as a double, returning null if it is invalid."""
    return when(is_decimal_text(text), text.try_cast("double"))


def numeric_code(text: Column) -> Column:
    """Parse one to nine digits as an int, or return null. Accepts the ``.0`` suffix that spreadsheets add."""
    return when(
        text.rlike(r"\A[0-9]{1,9}(?:\.0)?\z"),
        substring_index(text, ".", 1).try_cast("int"),
    )
