"""Word, symbol and repetition counts per document, computed with built-in Spark functions and no shuffle."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    coalesce,
    col,
    concat_ws,
    get,
    least,
    length,
    lit,
    regexp_count,
    sequence,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from varve.llm.corpus import document_struct
from varve.llm.words import WORD_PATTERN, words
from varve.operators.columns import with_expensive_columns

SYMBOL_PATTERN = "[#*$%&|<>]"
WINDOW_WORDS = 3
_POSITION_BITS = 32


def compute_text_signals(documents: DataFrame, stratum: Column | str) -> DataFrame:
    """Return each input row's ``document``, ``doc_id`` and ``stratum``, with these bigint counts for its ``text``:

    ==================  =================================================================
    ``n_words``         words
    ``word_chars``      code points in words
    ``n_symbols``       characters among ``# * $ % & | < >``
    ``n_capitals``      upper-case letters of any script
    ``n_lines``         lines that contain a word
    ``n_dup_lines``     lines that contain a word and duplicate an earlier line
    ``n_repeat_words``  words in trigrams that occur more than once in the text
    ==================  =================================================================

    All counts are exact, and 0 for a null text. Each text takes O(n log n) time, however repetitive it is.
    """
    text = coalesce("text", lit(""))
    passthrough_cols = ["document", "doc_id", "stratum"]
    tokenized = documents.select(
        document_struct(),
        "doc_id",
        (col(stratum) if isinstance(stratum, str) else stratum).alias("stratum"),
        text.alias("text"),
        words(text).alias("words"),
        F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN)).alias(
            "lines"
        ),
    )
    repeats = col("repeats")
    # Each repeated n-gram adds only the words not covered by the previous one; ``least`` ignores the null for the first.
    added_words = transform(
        repeats, lambda start, i: least(start - get(repeats, i - 1), lit(WINDOW_WORDS))
    )
    counts = {
        "n_words": size("words"),
        "word_chars": length(concat_ws("", "words")),
        "n_symbols": regexp_count("text", lit(SYMBOL_PATTERN)),
        "n_capitals": regexp_count("text", lit(r"\p{Lu}")),
        "n_lines": size("lines"),
        "n_dup_lines": size("lines") - size(array_distinct("lines")),
        "n_repeat_words": aggregate(added_words, lit(0), lambda acc, x: acc + x),
    }
    with_counts = _with_repeated_windows(tokenized).select(
        *passthrough_cols,
        struct(
            *(count.cast("bigint").alias(name) for name, count in counts.items())
        ).alias("counts")
    )
    return with_expensive_columns(with_counts, signals=col("counts")).select(
        *passthrough_cols, "signals.*"
    )


def _with_repeated_windows(tokenized: DataFrame) -> DataFrame:
    """Add ``repeats``, the start positions of repeated n-grams in ascending order.

    Candidate repeats are found by sorting integers that pack an n-gram's hash (high bits) and start position (low bits).
    Only those few are then sorted and compared by their words. Each step is a separate column, so it is computed once.
    """

    def get_ngram(start: Column) -> list[Column]:
        return [get("words", start + offset) for offset in range(WINDOW_WORDS)]

    def pack_hash_and_start(start: Column) -> Column:
        return (
            shiftleft(F.hash(*get_ngram(start)).cast("bigint"), _POSITION_BITS) + start
        )

    def resolve_ngram(packed: Column) -> Column:
        start = packed.bitwiseAND(2**_POSITION_BITS - 1).cast("int")
        return struct(
            concat_ws(" ", *get_ngram(start)).alias("window"), start.alias("start")
        )

    last_start = size("words") - WINDOW_WORDS
    starts = when(last_start >= 0, sequence(lit(0), last_start)).otherwise(array())
    candidates = _keep_duplicate_keys(
        "hashed", lambda packed: shiftright(packed, _POSITION_BITS)
    )
    return (
        tokenized.withColumn(
            "hashed", sort_array(transform(starts, pack_hash_and_start))
        )
        .withColumn("suspects", sort_array(transform(candidates, resolve_ngram)))
        .withColumn(
            "repeats",
            sort_array(
                _keep_duplicate_keys("suspects", lambda entry: entry["window"])["start"]
            ),
        )
    )


def _keep_duplicate_keys(sorted_col: str, key: Callable[[Column], Column]) -> Column:
    """Filter an array to the elements whose key occurs more than once. The array must be sorted by ``key``."""

    def is_duplicate(element: Column, i: Column) -> Column:
        return (key(element) == key(get(sorted_col, i - 1))) | (
            key(element) == key(get(sorted_col, i + 1))
        )

    return F.filter(sorted_col, is_duplicate)
