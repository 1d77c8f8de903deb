"""Typed accessors for JSON values stored in variant columns."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    expr,
    schema_of_variant,
    substring,
    try_element_at,
    when,
)

from varve.functions.numbers import decimal_number, finite

# Maps the first three letters of a variant's Spark SQL type to its JSON type.
_JSON_TYPES = (
    "map('STR', 'string', 'BIG', 'number', 'DEC', 'number', 'DOU', 'number', "
    "'BOO', 'boolean', 'VOI', 'null', 'ARR', 'array', 'OBJ', 'object')"
)


def json_type(value: Column) -> Column:
    """Return the JSON type: ``array``, ``boolean``, ``null``, ``number``, ``object`` or ``string``."""
    return try_element_at(expr(_JSON_TYPES), substring(schema_of_variant(value), 1, 3))


def as_text(value: Column) -> Column:
    """Return strings unquoted, JSON null as null, and any other value as JSON text."""
    return value.try_cast("string")


def is_integer(value: Column) -> Column:
    """Return true for a JSON number with no fraction or exponent."""
    return schema_of_variant(value) == "BIGINT"


def as_integer(value: Column) -> Column:
    """Cast a JSON number with no fraction or exponent to bigint; return null for other values."""
    return when(is_integer(value), value.try_cast("bigint"))


def as_number(value: Column) -> Column:
    """Cast a JSON number to double; return null for other values."""
    return when(json_type(value) == "number", value.try_cast("double"))


def as_finite_number(value: Column) -> Column:
    """Cast a JSON number or numeric string to double; return null if it is invalid or non-finite."""
    return finite(coalesce(as_number(value), decimal_number(as_text(value))))
