"""Score documents by cross-entropy difference (Moore and Lewis, 2010) using two matched word bigram models.

The *target* model is trained on the selected documents and the *background* model on the whole corpus. They share one
vocabulary (all V words in the corpus), and both smooth bigram probabilities towards the unigram probability over the
N training tokens:

    P(w | v) = (c(v, w) + strength * p(w)) / (c(v) + strength)          p(w) = (c(w) + 1) / (N + V)

Background counts are scaled down to the target's size, so neither model is sharper just because it saw more text.
Scoring is leave-one-out: a document's own occurrences are subtracted from every c. Otherwise the score would mostly
reflect whether the document was in the target set.

No words or bigrams are pruned. They are identified by hash, and their counts stay partitioned across the ``postings``
buckets. All bigrams ending in the same rare word are co-located in one bucket, which can therefore also compute c(w).
Bigrams ending in a common word are spread across buckets, and the counts of the few common words are broadcast instead.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit

from varve.llm.corpus import build_id_set, deduplicate_by_id
from varve.llm.postings import CountingSpec, Postings, CorpusTotals, sum_over_postings
from varve.llm.ragged import RaggedArray
from varve.llm.tasks import Batches, Columns, map_batches, split_text_batches
from varve.llm.words import hash_words, mix_bits
from varve.storage import scratch

_MODELS = ("target", "background")
# Boundary token that marks both the start and the end of a text.
_BOUNDARY_HASH = xxhash.xxh3_64_intdigest(b"")
_COUNTING_SLICE_BYTES = 2**23
# Losses are summed as fixed-point integers so results don't depend on partitioning. Allows 2**34 bits of loss per text.
_UNITS_PER_BIT = 2**29


@dataclass(frozen=True)
class _ModelStats:
    """Broadcast statistics for both models: total ``tokens`` and the ``counts`` of the ``common`` words."""

    strength: float
    vocabulary_size: int
    tokens: np.ndarray
    common: np.ndarray
    counts: np.ndarray

    @cached_property
    def _places(self) -> pd.Index:
        return pd.Index(self.common)

    @cached_property
    def _place_bits(self) -> int:
        """Number of low bits in a bigram key that index a common second word. The other bits encode the first word."""
        return len(self.common).bit_length()

    def post(self, batch: pa.RecordBatch) -> Iterator[Postings]:
        """Yield each document's distinct bigrams with their counts for both models and their second word's count."""
        tokens = _tokenize(batch["text"])
        common_indices = self._places.get_indexer(tokens.values)
        is_rare = common_indices < 0
        token_ids = np.where(is_rare, tokens.values, common_indices.astype(np.uint64))
        # Every text ends with the boundary token, so rolling the whole batch also puts one before each text.
        prev_ids = np.roll(token_ids, 1)
        keys = np.where(is_rare, prev_ids, prev_ids << self._place_bits | token_ids)
        families = token_ids * is_rare
        unique_indices, counts = _count_in_rows(
            RaggedArray(keys ^ mix_bits(families), tokens.lengths)
        )
        in_target, doc_ids = (
            batch[name].to_numpy()[tokens.rows] for name in ("in_target", "doc_id")
        )
        counters = np.column_stack(
            [counts * in_target, counts, _count_in_rows(tokens)[1]]
        ).astype(np.int32)
        # Common-word indices are much narrower than rare-word hashes, so emit each rare/common combination separately.
        combinations = (2 * np.roll(is_rare, 1) + is_rare)[unique_indices]
        for combination in range(4):
            yield Postings(keys, families, doc_ids, counters).take(
                unique_indices[combinations == combination]
            )

    def losses(self, postings: Postings, totals: CorpusTotals) -> np.ndarray:
        """Return each posting's token count and its loss under both models, scaled by ``_UNITS_PER_BIT``."""
        occurrences = postings.counts[:, 1:2]
        own_bigram_counts = postings.counts[:, :2]
        word_counts = totals.of_family[:, :2].copy()
        is_common = postings.families == 0
        word_counts[is_common] = self.counts[
            postings.keys[is_common] % 2**self._place_bits
        ]
        target_size = max(self.tokens[0], 1)
        scale = target_size / np.maximum(self.tokens, 1)
        word_counts = (
            word_counts - postings.counts[:, 2:] * (own_bigram_counts > 0)
        ) * scale
        bigram_counts = (totals.of_key[:, :2] - own_bigram_counts) * scale
        numerators = bigram_counts + self.strength * (word_counts + 1) / (
            self.tokens * scale + self.vocabulary_size
        )
        # Within a text each token starts as many bigrams as it ends, so w can use the denominator of the one it starts.
        loss_bits = occurrences * np.log2((word_counts + self.strength) / numerators)
        return np.hstack(
            [occurrences, np.rint(loss_bits * _UNITS_PER_BIT).astype(np.int64)]
        )


def cross_entropy_difference(
    documents: DataFrame,
    target_ids: DataFrame,
    strength: float = 1000.0,
    common_share: float = 1e-6,
) -> DataFrame:
    """Return ``n_tokens``, ``target_entropy``, ``background_entropy`` and ``score`` for each ``doc_id``.

    Entropies are in bits per token. The score is the target entropy minus the background entropy: the lower it is,
    the more ``text`` resembles the documents in ``target_ids``. A word is common if it makes up at least
    ``common_share`` of all tokens, so at most 1 / ``common_share`` words are broadcast regardless of corpus size.
    This setting affects load balancing, not the scores.

    A text's tokens are its words plus an end token, so a null or empty text has one token. With no target documents
    the target model is uniform. Rows with a null id are dropped, and duplicate ids are deduplicated by keeping the
    maximum text. Texts are never truncated, other columns are ignored, and empty input returns no rows.
    """
    if strength <= 0 or common_share <= 0:
        raise ValueError(
            "the smoothing strength and the share of a common word are above 0"
        )
    texts = (
        deduplicate_by_id(documents.select(col("doc_id").cast("bigint"), "text"))
        .join(
            build_id_set(target_ids).withColumn("in_target", lit(1)), "doc_id", "left"
        )
        .fillna({"in_target": 0})
    )
    models = documents.sparkSession.sparkContext.broadcast(
        _fit_models(texts, strength, common_share)
    )
    spec = CountingSpec(
        lambda batch: models.value.post(batch),
        3,
        expected_postings=int(models.value.tokens[1]),
    )
    losses = sum_over_postings(
        texts, spec, lambda *args: models.value.losses(*args), ["tokens", *_MODELS]
    )
    entropy_cols = [
        (F.sum(name) / F.sum("tokens") / _UNITS_PER_BIT).alias(f"{name}_entropy")
        for name in _MODELS
    ]
    entropies = losses.groupBy("doc_id").agg(
        F.sum("tokens").alias("n_tokens"), *entropy_cols
    )
    return entropies.withColumn(
        "score", col("target_entropy") - col("background_entropy")
    )


def _tokenize(texts: pa.Array) -> RaggedArray:
    words = hash_words(texts)
    return RaggedArray(
        np.insert(words.values, words.bounds[1:], _BOUNDARY_HASH), words.lengths + 1
    )


def _count_in_rows(hashes: RaggedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return one index per distinct (row, hash) pair, and every element's occurrence count within its row."""
    codes, uniques = pd.factorize(
        hashes.values + mix_bits(hashes.rows.astype(np.uint64))
    )
    unique_indices = np.empty(len(uniques), np.intp)
    unique_indices[codes] = np.arange(len(codes))
    return unique_indices, np.bincount(codes)[codes]


@scratch.scope()
def _fit_models(texts: DataFrame, strength: float, common_share: float) -> _ModelStats:
    def count_tokens(batches: Batches) -> Iterator[Columns]:
        for batch in split_text_batches(batches, _COUNTING_SLICE_BYTES):
            tokens = _tokenize(batch["text"])
            codes, hashes = pd.factorize(tokens.values)
            in_target = np.repeat(batch["in_target"].to_numpy(), tokens.lengths)
            yield hashes.view(np.int64), np.bincount(codes, in_target).astype(
                np.int64
            ), np.bincount(codes)

    sum_cols = [coalesce(F.sum(name), lit(0)).alias(name) for name in _MODELS]
    partial_counts = map_batches(
        texts, count_tokens, "word bigint, target bigint, background bigint"
    )
    word_counts = scratch.materialize(partial_counts.groupBy("word").agg(*sum_cols))
    vocabulary_size, *totals = word_counts.agg(count("*"), *sum_cols).first()
    common = (
        word_counts.where(col("background") >= common_share * totals[1])
        .toArrow()
        .sort_by("word")
    )
    counts = np.column_stack([common[name].to_numpy() for name in _MODELS])
    return _ModelStats(
        strength,
        vocabulary_size,
        np.array(totals),
        common["word"].to_numpy().view(np.uint64),
        counts,
    )
