"""Classify document quality by k-nearest-neighbour voting in a latent semantic space.

A text's terms are its hashed words, its hashed byte trigrams, and its word and phrase repetition counts. Latent
semantic analysis on a bounded sample of labelled texts reduces these to a few dimensions. The sample's vectors are
broadcast, and each task multiplies blocks of its own documents against all of them, so the search is exact and the
corpus is never shuffled.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, avg, broadcast, col

from varve.llm.corpus import bounded_sample, document_struct
from varve.llm.ragged import RaggedArray
from varve.llm.tasks import (
    Batches,
    Columns,
    map_batches,
    prepare_workers,
    release_memory,
    iter_text_ranges,
)
from varve.llm.words import hash_windows, hash_words
from varve.storage.scratch import materialize

_TERM_BITS = 9
_HASHED_TERMS = 2**_TERM_BITS
# Repetition counts are bucketed by powers of two: 1, 2-3, 4-7, and so on.
_RECURRENCE_TERMS = 8
TERMS = 2 * _HASHED_TERMS + 2 * _RECURRENCE_TERMS
_BLOCK_ROWS = 256
# 2**32 divided by the golden ratio, for multiplicative hashing.
_TRIGRAM_MULTIPLIER = np.uint32(0x9E3779B1)
# Cosine similarities that differ only by rounding error are treated as ties.
_TIE_TOLERANCE = 1e-6


@dataclass(frozen=True)
class KnnModel:
    """A k-NN model: the ``projection`` from terms to the latent space, training unit ``vectors`` and ``labels``."""

    projection: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray
    neighbours: int

    def embed(self, texts: pa.Array) -> np.ndarray:
        """Return each text's unit vector in the latent space, or zeros if the text has no known terms."""
        return _normalize_rows(compute_term_weights(texts) @ self.projection)

    def score(self, texts: pa.Array) -> np.ndarray:
        """Return the mean label of each text's nearest neighbours, weighted by cosine similarity.

        Ties with the k-th neighbour are included. A text with no similar training example, such as a null or empty
        text, gets the mean of all labels. If the model has no labels, every score is 0.5.
        """
        if not len(self.labels):
            return np.full(len(texts), 0.5)
        return np.concatenate(
            [
                np.empty(0),
                *(
                    self._vote(self.embed(texts[rows]))
                    for rows in _iter_block_ranges(texts)
                ),
            ]
        )

    def _vote(self, queries: np.ndarray) -> np.ndarray:
        similarities = queries @ self.vectors.T
        kth = -min(self.neighbours, len(self.labels))
        thresholds = np.maximum(
            np.partition(similarities, kth, axis=1)[:, kth] - _TIE_TOLERANCE,
            _TIE_TOLERANCE,
        )
        rows, neighbour_indices = np.nonzero(similarities >= thresholds[:, None])
        weights = similarities[rows, neighbour_indices].astype(np.float64)
        weight_sums = np.bincount(rows, weights, len(queries))
        label_sums = np.bincount(
            rows, weights * self.labels[neighbour_indices], len(queries)
        )
        return np.divide(
            label_sums,
            weight_sums,
            out=np.full(len(queries), self.labels.mean()),
            where=weight_sums > 0,
        )


def fit_knn_model(
    documents: DataFrame,
    labels: DataFrame,
    max_labelled: int = 8192,
    dimensions: int = 48,
    neighbours: int = 7,
) -> KnnModel:
    """Fit a model on the ``text`` of documents that have a ``quality`` of 0 or 1 in ``labels``.

    At most ``max_labelled`` documents are sampled, by a hash of the id. Fitting uses about 8 kB of driver memory per
    sampled document, and the model stores ``4 * dimensions`` bytes for each. For duplicate ids, labels are averaged
    and the maximum text is used.
    """
    mean_labels = (
        labels.where(col("quality").isin(0, 1))
        .groupBy("doc_id")
        .agg(avg("quality").alias("label"))
    )
    matched_labels = materialize(
        mean_labels.join(documents.select("doc_id").distinct(), "doc_id")
    )
    sample = bounded_sample(matched_labels, "doc_id", max_labelled)
    texts = documents.select("doc_id", "text").join(broadcast(sample), "doc_id")

    def extract_features(batches: Batches) -> Iterator[Columns]:
        for batch in batches:
            for rows in _iter_block_ranges(batch["text"]):
                terms = [
                    weights.tobytes()
                    for weights in compute_term_weights(batch["text"][rows])
                ]
                yield batch["doc_id"][rows], batch["label"][rows], terms

    examples = texts.groupBy("doc_id", "label").agg(F.max("text").alias("text"))
    rows = sorted(
        map_batches(
            examples, extract_features, "doc_id bigint, label double, terms binary"
        ).collect()
    )
    terms = np.frombuffer(b"".join(row.terms for row in rows), np.float32).reshape(
        len(rows), TERMS
    )
    # Right singular vectors of the document-term matrix by descending singular value, excluding its null space.
    eigenvalues, eigenvectors = np.linalg.eigh((terms.T @ terms).astype(np.float64))
    components = eigenvectors[:, eigenvalues > 1e-6 * eigenvalues[-1]][:, ::-1]
    projection = np.ascontiguousarray(components[:, :dimensions], np.float32)
    return KnnModel(
        projection,
        _normalize_rows(terms @ projection),
        np.array([row.label for row in rows]),
        neighbours,
    )


def score_quality(documents: DataFrame, model: KnnModel) -> DataFrame:
    """Return each input row's ``document``, ``doc_id``, ``score`` in [0, 1] and ``predicted`` (1 if score >= 0.5).

    The score depends only on the full ``text``; see ``KnnModel.score`` for null texts and ties.
    Duplicate rows and rows with a null id are scored normally, and empty input returns no rows.
    """
    scored = documents.select(
        document_struct(),
        "doc_id",
        _score_column(documents.sparkSession, model).alias("score"),
    )
    return scored.withColumn("predicted", (col("score") >= 0.5).cast("int"))


def _score_column(spark: SparkSession, model: KnnModel) -> Column:
    prepare_workers(spark)
    broadcast_model = spark.sparkContext.broadcast(model)

    @arrow_udf("double")
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield pa.array(broadcast_model.value.score(texts))
        release_memory()

    return score("text")


def compute_term_weights(texts: pa.Array) -> np.ndarray:
    """Return ``TERMS`` weights per text: square roots of relative frequencies, so each feature group has unit norm."""
    words = hash_words(texts)
    feature_groups = [
        _build_histograms(
            RaggedArray((words.values % _HASHED_TERMS).astype(np.intp), words.lengths),
            _HASHED_TERMS,
        ),
        _count_trigrams(texts),
        _count_recurrences(words),
        _count_recurrences(hash_windows(words, 3)),
    ]
    frequencies = [
        counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)
        for counts in feature_groups
    ]
    return np.sqrt(np.hstack(frequencies), dtype=np.float32)


def _count_trigrams(texts: pa.Array) -> np.ndarray:
    counts = np.zeros((len(texts), _HASHED_TERMS))
    for row, text_bytes in enumerate(
        RaggedArray.from_binary(texts.fill_null(""), np.uint8)
    ):
        bytes_u32 = text_bytes.astype(np.uint32)
        trigrams = bytes_u32[:-2] << 16 | bytes_u32[1:-1] << 8 | bytes_u32[2:]
        counts[row] = np.bincount(
            trigrams * _TRIGRAM_MULTIPLIER >> (32 - _TERM_BITS), minlength=_HASHED_TERMS
        )
    return counts


def _count_recurrences(hashes: RaggedArray) -> np.ndarray:
    uniques, occurrences = hashes.tally()
    buckets = np.minimum(np.log2(occurrences).astype(np.intp), _RECURRENCE_TERMS - 1)
    return _build_histograms(
        RaggedArray(buckets, uniques.lengths), _RECURRENCE_TERMS, occurrences
    )


def _build_histograms(
    terms: RaggedArray, n_bins: int, weights: np.ndarray | None = None
) -> np.ndarray:
    return np.bincount(
        terms.rows * n_bins + terms.values, weights, len(terms) * n_bins
    ).reshape(len(terms), n_bins)


def _iter_block_ranges(texts: pa.Array) -> Iterator[slice]:
    """Yield row slices bounded by both byte size and row count."""
    for rows in iter_text_ranges(texts):
        for start in range(rows.start, rows.stop, _BLOCK_ROWS):
            yield slice(start, min(start + _BLOCK_ROWS, rows.stop))


def _normalize_rows(matrix: np.ndarray) -> np.ndarray:
    return matrix / np.maximum(
        np.linalg.norm(matrix, axis=1, keepdims=True), np.float32(1e-12)
    )
