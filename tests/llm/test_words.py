from collections import Counter

import numpy as np
import pyarrow as pa
import xxhash
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from tests.llm.corpus import EDGE_CASE_TEXTS, create_documents_df, split_words
from varve.llm.ragged import RaggedArray
from varve.llm.tasks import iter_sorted_groups, iter_text_ranges
from varve.llm.words import hash_windows, hash_words, words

TEXTS = st.lists(st.none() | st.text("ab \t\n\v\f\r\x1c\x85é", max_size=30), max_size=6)


def test_words_splits_on_ascii_whitespace_only(spark):
    actual = (
        create_documents_df(spark, enumerate(EDGE_CASE_TEXTS))
        .select("doc_id", words(col("text")))
        .collect()
    )
    assert dict(actual) == dict(enumerate(map(split_words, EDGE_CASE_TEXTS)))


@settings(deadline=None, database=None)
@given(TEXTS)
def test_hash_words_matches_reference_tokenization(texts):
    expected = [
        [xxhash.xxh3_64_intdigest(word.encode()) for word in split_words(text)]
        for text in texts
    ]
    assert [
        row.tolist() for row in hash_words(pa.array(texts, pa.string()))
    ] == expected


@settings(deadline=None, database=None)
@given(TEXTS, st.integers(1, 5))
def test_window_hashes_are_equal_iff_words_are_equal(texts, window_size):
    expected = [
        tuple(tokens[start : start + window_size])
        for tokens in map(split_words, texts)
        for start in range(max(len(tokens) - window_size + 1, bool(tokens)))
    ]
    hashes = hash_windows(
        hash_words(pa.array(texts, pa.string())), window_size
    ).values.tolist()
    assert (
        len(set(zip(hashes, expected, strict=True)))
        == len(set(hashes))
        == len(set(expected))
    )


@settings(deadline=None, database=None)
@given(st.lists(st.lists(st.integers(0, 3), max_size=5), min_size=1, max_size=5))
def test_ragged_array_value_counts_and_binary_round_trip(rows):
    ragged = RaggedArray.from_lists(pa.array(rows, pa.list_(pa.int64())))
    distinct, counts = ragged.tally()
    expected = [
        (row_index, *entry)
        for row_index, row in enumerate(rows)
        for entry in sorted(Counter(row).items())
    ]
    assert list(zip(distinct.rows, distinct.values, counts)) == expected
    assert [
        row.tolist()
        for row in RaggedArray.from_binary(ragged.to_binary()[1:], np.int64)
    ] == rows[1:]


def test_text_ranges_align_with_text_boundaries():
    texts = pa.array(["aa", None, "a" * 9, "a", "a"])
    assert list(iter_text_ranges(texts, 4)) == [slice(0, 3), slice(3, 4), slice(4, 5)]


def test_sorted_groups_span_batch_boundaries():
    batches = (
        pa.record_batch({"key": pa.array(keys, pa.int32())})
        for keys in ([1, 1, 2], [], [2, 3])
    )
    assert [
        (key, sum(map(len, chunks)))
        for key, chunks in iter_sorted_groups(batches, "key")
    ] == [((1,), 2), ((2,), 2), ((3,), 1)]
