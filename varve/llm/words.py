"""Word splitting and hashing for Spark columns and Arrow arrays. Words are delimited by ASCII whitespace."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column
from pyspark.sql.functions import array_remove, coalesce, lit, replace, split

from varve.llm.ragged import RaggedArray

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
_OTHER_SPACES = "\t\n\v\f\r"
# 2**64 divided by the golden ratio: an odd multiplier with well-distributed bits.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def words(text: Column) -> Column:
    """Split text into words; null gives an empty array. Splitting on one literal character avoids a regex."""
    text = coalesce(text, lit(""))
    for whitespace in _OTHER_SPACES:
        text = replace(text, lit(whitespace), lit(" "))
    return array_remove(split(text, " "), "")


def hash_words(texts: pa.Array) -> RaggedArray:
    """Return the 64-bit hashes of each text's words. Each distinct word in the batch is hashed once."""
    word_lists = pc.ascii_split_whitespace(texts.fill_null(""))
    encoded = word_lists.flatten().dictionary_encode()
    distinct_words = encoded.dictionary.cast(pa.large_binary()).to_numpy(
        zero_copy_only=False
    )
    hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, distinct_words), np.uint64, len(distinct_words)
    )
    codes = RaggedArray(
        encoded.indices.to_numpy(), word_lists.value_lengths().to_numpy()
    )
    # Leading or trailing whitespace produces an empty string when splitting.
    is_empty = codes.values == pc.index(encoded.dictionary, "").as_py()
    empty_counts = np.diff(np.searchsorted(np.flatnonzero(is_empty), codes.bounds))
    return RaggedArray(hashes[codes.values[~is_empty]], codes.lengths - empty_counts)


def hash_windows(hashes: RaggedArray, window_size: int) -> RaggedArray:
    """Hash each n-gram of ``window_size`` words. A shorter text gives one hash, and a text without words gives none."""
    n_words = len(hashes.values)
    positions = hashes.positions()
    remaining = np.repeat(hashes.lengths, hashes.lengths) - positions
    padded = np.concatenate([hashes.values, np.zeros(window_size, np.uint64)])
    window_hashes = np.zeros(n_words, np.uint64)
    for offset in range(window_size):
        window_hashes = mix_bits(
            window_hashes + padded[offset : offset + n_words] * (remaining > offset)
        )
    window_counts = np.maximum(
        hashes.lengths - window_size + 1, np.minimum(hashes.lengths, 1)
    )
    return RaggedArray(
        window_hashes[(remaining >= window_size) | (positions == 0)], window_counts
    )


def mix_bits(values: np.ndarray) -> np.ndarray:
    """Apply a bijective bit mixer to unsigned 64-bit integers, so similar inputs give very different outputs."""
    values = values * _HASH_MULTIPLIER
    values ^= values >> np.uint64(32)
    return values
