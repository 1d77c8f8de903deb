"""Encode text as token ids using a tokenizer file from the ``tokenizers`` library."""

import os
from itertools import batched
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from varve.llm.ragged import RaggedArray

# Approximate size limit of each worker's word cache. This only affects speed; cache misses are re-encoded.
_MAX_CACHED_WORDS = 2**20
_WORDS_PER_CALL = 1024
# Delimiter inserted at word boundaries. This byte never occurs in valid UTF-8.
_SPLIT_MARKER = b"\xff"
# A space or line feed between whitespace, or between whitespace and the end of the text, may fall inside a token.
_INNER_SPACE_PATTERN = r"[\t-\r\x{85}\pZ][ \n]([\t-\r\x{85}\pZ]|$)"
_PROBE_TEXT = "It's one of the 1,024 tests in\nthe  U.S.\n\nSee: \n(naïve) - 7 8 :\r\n'tis the end. "


def get_tokenizer_path(name: str) -> str:
    """Return the path of a file in the folder set by the ``TOKENIZER_DIR`` environment variable."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


class CachingEncoder:
    """Produces the same ids as ``Tokenizer.encode(text, add_special_tokens=False)``, caching them per distinct word.

    This is exact for tokenizers that start a new token at the space or line feed before a word, as byte-level and
    word-level BPE do. Other tokenizers are detected with a probe text and fall back to full-text encoding, as do
    texts with runs of whitespace.
    """

    def __init__(self, tokenizer_json: str):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._words = pa.array([], pa.large_string())
        self._ids = pa.array([], pa.large_list(pa.uint32()))
        self._splits_at_spaces = self._by_words(
            pa.array([_PROBE_TEXT], pa.large_string())
        )[0].as_py() == self._whole(_PROBE_TEXT)

    def encode(self, texts: pa.Array, eos_id: int) -> RaggedArray:
        """Encode each text as unsigned 32-bit token ids followed by ``eos_id``. Null is treated as empty text."""
        # The growing word cache is copied to ever larger buffers, leaving freed memory that nothing would reuse.
        pa.default_memory_pool().release_unused()
        texts = texts.fill_null("").cast(pa.large_string())
        needs_fallback = pc.or_(
            pc.match_substring_regex(texts, _INNER_SPACE_PATTERN),
            not self._splits_at_spaces,
        )
        encoded = [
            self._by_words(texts.filter(pc.invert(needs_fallback))),
            self._by_texts(texts.filter(needs_fallback)),
        ]
        original_order = pc.sort_indices(pc.sort_indices(needs_fallback))
        token_ids = RaggedArray.from_lists(
            pa.concat_arrays(encoded).take(original_order)
        )
        return RaggedArray(
            np.insert(token_ids.values, token_ids.bounds[1:], eos_id),
            token_ids.lengths + 1,
        )

    def _whole(self, text: str) -> list[int]:
        return self._tokenizer.encode(text, add_special_tokens=False).ids

    def _by_texts(self, texts: pa.Array) -> pa.Array:
        return pa.array(
            [np.array(self._whole(text), np.uint32) for text in texts.to_pylist()],
            self._ids.type,
        )

    def _by_words(self, texts: pa.Array) -> pa.Array:
        delimited = texts.cast(pa.large_binary())
        for separator in (b"\n", b" "):
            delimited = pc.replace_substring(
                delimited, separator, _SPLIT_MARKER + separator
            )
        word_lists = pc.split_pattern(delimited, _SPLIT_MARKER)
        words = word_lists.flatten().dictionary_encode()
        token_ids = self._word_ids(words.dictionary.cast(pa.large_string())).take(
            words.indices
        )
        return pa.LargeListArray.from_arrays(
            token_ids.offsets.take(word_lists.offsets), token_ids.values
        )

    def _word_ids(self, words: pa.Array) -> pa.Array:
        if len(self._words) > _MAX_CACHED_WORDS:
            # Evict the newest entries, since frequent words tend to be cached first.
            self._words, self._ids = (
                self._words[: _MAX_CACHED_WORDS // 2],
                self._ids[: _MAX_CACHED_WORDS // 2],
            )
        # Look up the cached words in the input, rather than the reverse, to build the smaller hash table.
        input_indices = pc.index_in(self._words, words).fill_null(-1).to_numpy()
        cache_indices = np.full(len(words), -1)
        cache_indices[input_indices[input_indices >= 0]] = np.flatnonzero(
            input_indices >= 0
        )
        misses = np.flatnonzero(cache_indices < 0)
        cache_indices[misses] = len(self._words) + np.arange(len(misses))
        new_ids = map(
            self._encode_words,
            batched(words.take(misses).to_numpy(zero_copy_only=False), _WORDS_PER_CALL),
        )
        self._ids = pa.concat_arrays([self._ids, *new_ids])
        self._words = pa.concat_arrays([self._words, words.take(misses)])
        return self._ids.take(cache_indices)

    def _encode_words(self, words: tuple[str, ...]) -> pa.Array:
        encoding = self._tokenizer.encode(
            words, is_pretokenized=True, add_special_tokens=False
        )
        offsets = np.searchsorted(encoding.word_ids, np.arange(len(words) + 1))
        return pa.LargeListArray.from_arrays(offsets, np.array(encoding.ids, np.uint32))


def broadcast_encoder(
    spark: SparkSession, tokenizer_path: str
) -> Broadcast[CachingEncoder]:
    """Broadcast an encoder for a tokenizer file. A worker keeps it and its cache until it runs an unrelated task."""
    return spark.sparkContext.broadcast(
        CachingEncoder(Path(tokenizer_path).read_text(encoding="utf-8"))
    )
