"""Surrogate keys and content hashes."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    concat_ws,
    greatest,
    length,
    lit,
    lpad,
    monotonically_increasing_id,
    sha2,
)

KEY_WIDTH = 4
HASH_SEPARATOR = "||"


def fixed_width_key(number: Column, width: int = KEY_WIDTH) -> Column:
    """Zero-pad or truncate to exactly ``width`` characters. Truncation can cause key collisions."""
    return lpad(number.cast("string"), width, "0")


def padded_key(number: Column, width: int = KEY_WIDTH) -> Column:
    """Zero-pad to at least ``width`` characters without truncating, which preserves uniqueness."""
    digits = number.cast("string")
    return lpad(digits, greatest(length(digits), lit(width)), "0")


def record_hash(columns: Sequence[str], null_token: str | None = None) -> Column:
    """Return the SHA-256 hex digest of the columns, cast to strings and joined with ``||``.

    Nulls are skipped by default, so ``(a, null)`` and ``(null, a)`` have the same hash. Pass a
    ``null_token`` to replace nulls and distinguish such rows.
    """
    string_cols = [F.col(name).cast("string") for name in columns]
    if null_token is not None:
        string_cols = [coalesce(col, lit(null_token)) for col in string_cols]
    return sha2(concat_ws(HASH_SEPARATOR, *string_cols), 256)


def unique_id(start: int = 0) -> Column:
    """Generate unique row ids of at least ``start`` without a shuffle. The ids are not consecutive."""
    return monotonically_increasing_id() + start
