"""String normalization for symbols and source fields, and SQL quoting."""

import re

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    collate,
    concat,
    from_json,
    lit,
    regexp_replace,
    replace,
    upper,
    when,
)

# The code points with the Unicode White_Space property.
WHITE_SPACE = (
    "\t\n\v\f\r \u0085\u00a0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)


def quoted(name: str) -> str:
    """Quote a column name as a SQL identifier so that dots and spaces are treated literally."""
    return "`" + name.replace("`", "``") + "`"


def to_sql_literal(value: str) -> str:
    """Escape a string as a SQL literal, also preventing Spark's ``${variable}`` substitution."""
    return "'" + re.sub(r"[\\']|(?<=\$)\{", r"\\\g<0>", value) + "'"


def trim_white_space(text: Column) -> Column:
    """Strip Unicode whitespace from both ends; Spark's ``trim`` strips only spaces."""
    return btrim(text, lit(WHITE_SPACE))


def upper_case(text: Column) -> Column:
    """Apply full Unicode uppercasing. Without a collation, Spark would use the JVM locale (e.g. Turkish dotted I)."""
    return upper(collate(text, "en")).cast("string")


def normalize_share_class(symbol: Column) -> Column:
    """Convert a share class symbol to the profile service's format: ``ABC.B`` becomes ``ABC-B``."""
    return replace(symbol, lit("."), lit("-"))


def decode_escapes(text: Column) -> Column:
    r"""Decode ``\uXXXX`` and ``\xXX`` escape sequences, preserving other backslashes.

    The text is rewritten as a JSON string, whose ``\u`` escapes Spark can decode.
    """
    unicode_escaped = regexp_replace(text, r"\\x(\p{XDigit}{2})", r"\\u00$1")
    json_escaped = regexp_replace(unicode_escaped, r'\\(?!u\p{XDigit}{4})|"', r"\\$0")
    decoded = from_json(
        concat(lit('["'), json_escaped, lit('"]')),
        "array<string>",
        {"allowUnquotedControlChars": "true"},
    )
    return when(text.contains("\\"), decoded[0]).otherwise(text)
