import math
from collections import Counter
from itertools import pairwise

import pytest

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    generate_text,
    split_words,
)
from tests.support import create_df
from varve.llm import postings, queries
from varve.llm.corpus import is_held_out, read_corpus
from varve.llm.cross_entropy import cross_entropy_difference


def brute_force_cross_entropy(
    texts: dict, target_ids: set, smoothing: float
) -> dict[int, tuple]:
    """Compute leave-one-out scores by rebuilding both bigram models' counts without the document being scored."""
    bigrams = {
        doc_id: list(pairwise(["<s>", *split_words(text), "<s>"]))
        for doc_id, text in texts.items()
    }
    vocabulary = {word for pairs in bigrams.values() for _, word in pairs}
    corpora = [target_ids & set(texts), set(texts)]
    sizes = [sum(len(bigrams[doc_id]) for doc_id in corpus) for corpus in corpora]

    def compute_entropy(doc_id: int, corpus: set, size: int) -> float:
        bigram_counts = Counter(
            pair for other_id in corpus - {doc_id} for pair in bigrams[other_id]
        )
        context_counts, word_counts = (
            Counter(pair[i] for pair in bigram_counts.elements()) for i in (0, 1)
        )
        scale = max(sizes[0], 1) / max(size, 1)
        probabilities = [
            (
                scale * bigram_counts[context, word]
                + smoothing
                * (scale * word_counts[word] + 1)
                / (scale * size + len(vocabulary))
            )
            / (scale * context_counts[context] + smoothing)
            for context, word in bigrams[doc_id]
        ]
        return -sum(map(math.log2, probabilities)) / len(probabilities)

    entropies = {
        doc_id: [compute_entropy(doc_id, *model) for model in zip(corpora, sizes)]
        for doc_id in texts
    }
    return {
        doc_id: (len(bigrams[doc_id]), h_target, h_general, h_target - h_general)
        for doc_id, (h_target, h_general) in entropies.items()
    }


TARGET_IDS = {0, 3, *range(10, 30), 999}


@pytest.mark.parametrize(
    ("target", "common_share"),
    [(set(), 0.002), (TARGET_IDS, 1e-9), (TARGET_IDS, 0.002), (TARGET_IDS, 1)],
)
def test_scores_match_brute_force_with_small_buckets_across_broadcast_thresholds(
    spark, monkeypatch, target, common_share
):
    monkeypatch.setattr(postings, "POSTINGS_PER_BUCKET", 1000)
    hot_bigram_texts = [
        f"hot pair {generate_text(seed % 40, 60)}" for seed in range(60)
    ]
    texts = dict(
        enumerate([*EDGE_CASE_TEXTS, *hot_bigram_texts, generate_text(99, 20_000)])
    )
    docs = create_documents_df(
        spark, [*texts.items(), (12, texts[12]), (None, "no id")]
    )
    target_ids_df = create_df(spark, "doc_id bigint", zip([*target, *target, None]))
    actual = {
        row[0]: row[1:]
        for row in cross_entropy_difference(
            docs, target_ids_df, 20, common_share
        ).collect()
    }
    assert actual == {
        doc_id: pytest.approx(row)
        for doc_id, row in brute_force_cross_entropy(texts, target, 20).items()
    }


@pytest.mark.parametrize("rows", [[], [(1, None)]])
def test_scoring_handles_corpus_without_words(spark, rows):
    docs = create_documents_df(spark, rows)
    assert [row.score for row in cross_entropy_difference(docs, docs).collect()] == [
        0.0
    ] * len(rows)


def test_held_out_high_quality_documents_score_lower_than_low_quality(spark, samples):
    data_dir = f"{samples}/sf0.1"
    held_out_df = read_corpus(spark, data_dir, "labels").where(is_held_out())
    scored_pdf = (
        queries.likeness_to_good_text(spark, data_dir)
        .join(held_out_df, "doc_id")
        .toPandas()
    )
    positive_scores, negative_scores = (
        scored_pdf.score[scored_pdf.quality == quality].to_numpy() for quality in (1, 0)
    )
    assert (positive_scores[:, None] < negative_scores).mean() > 0.85
