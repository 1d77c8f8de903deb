import random
import string

import pytest
from pyspark.sql.functions import col

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    generate_text,
    split_words,
)
from tests.support import FIXED_SHUFFLE_CONF, assert_matches_sql, assert_rows, settings
from varve.llm import corpus, jaccard_join, postings, queries
from varve.llm.jaccard_join import drop_near_duplicates, cluster_near_duplicates
from varve.queries import equivalent_sql

ASCII_LOWERCASE_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def brute_force_clusters(
    texts: dict[int, str | None], shingle_size: int = 5, threshold_pct: int = 80
) -> list[tuple]:
    shingles = {}
    for doc_id, text in texts.items():
        words = split_words(text and text.translate(ASCII_LOWERCASE_TABLE))
        shingles[doc_id] = {
            tuple(words[start : start + shingle_size])
            for start in range(max(len(words) - shingle_size + 1, bool(words)))
        }
    neighbours = {
        a: {
            b
            for b, set_b in shingles.items()
            if a != b
            and set_a
            and 100 * len(set_a & set_b) >= threshold_pct * len(set_a | set_b)
        }
        for a, set_a in shingles.items()
    }
    cluster_ids = {doc_id: doc_id for doc_id in texts}
    while (
        next_cluster_ids := {
            a: min(cluster_ids[b] for b in {a, *neighbours[a]}) for a in texts
        }
    ) != cluster_ids:
        cluster_ids = next_cluster_ids
    return [
        (doc_id, len(shingles[doc_id]), cluster_ids[doc_id], len(neighbours[doc_id]))
        for doc_id in texts
    ]


def apply_random_edits(text: str, rng: random.Random, num_edits: int) -> str:
    words = text.split()
    for _ in range(num_edits):
        index = rng.randrange(len(words))
        words[index : index + rng.randrange(2)] = [
            f"edit{rng.randrange(3)}"
        ] * rng.randrange(2)
    return " ".join(words)


def make_numbered_words(start: int, stop: int) -> str:
    return " ".join(f"w{number}" for number in range(start, stop))


@pytest.mark.parametrize(("size", "percent"), [(5, 80), (2, 55), (1, 100)])
def test_clusters_match_brute_force_with_small_buckets_and_blocks(
    spark, monkeypatch, size, percent
):
    monkeypatch.setattr(postings, "POSTINGS_PER_BUCKET", 900)
    monkeypatch.setattr(jaccard_join, "BLOCK_SHINGLES", 2048)
    monkeypatch.setattr(jaccard_join, "_SETTLED_SETS", 10)
    monkeypatch.setattr(corpus, "MAX_BROADCAST_IDS", 0)
    rng = random.Random(size)
    boilerplate = generate_text(99, 30)
    texts = [
        apply_random_edits(generate_text(0, 90), rng, rng.randrange(5))
        for _ in range(150)
    ]
    texts += [
        apply_random_edits(generate_text(seed % 20, 60), rng, rng.randrange(4))
        for seed in range(80)
    ]
    texts += [
        f"{boilerplate} {generate_text(seed, seed % 12)}" for seed in range(100, 160)
    ]
    texts += EDGE_CASE_TEXTS * 2
    rng.shuffle(texts)
    docs = create_documents_df(spark, enumerate(texts, -5))
    expected = brute_force_clusters(dict(enumerate(texts, -5)), size, percent)
    with settings(spark, FIXED_SHUFFLE_CONF):
        assert_rows(cluster_near_duplicates(docs, size, percent), expected)
    assert_rows(
        drop_near_duplicates(docs, size, percent).select("doc_id"),
        {row[2:3] for row in expected},
    )


def test_clustering_has_inclusive_threshold_is_transitive_and_ignores_only_ascii_case(
    spark,
):
    texts = {
        1: make_numbered_words(0, 14),
        2: make_numbered_words(0, 12),
        3: make_numbered_words(100, 114),
        4: make_numbered_words(100, 111),
        **{
            10 + step: make_numbered_words(1000 + 10 * step, 1104 + 10 * step)
            for step in range(12)
        },
        30: "Short Text",
        31: " short\nTEXT ",
        32: "É",
        33: "é",
        40: make_numbered_words(10_000, 160_000),
        41: make_numbered_words(20_000, 160_000),
    }
    expected = brute_force_clusters(texts)
    assert [row[2] for row in expected] == [
        1,
        1,
        3,
        4,
        *[10] * 12,
        30,
        30,
        32,
        33,
        40,
        40,
    ]
    assert_rows(
        cluster_near_duplicates(create_documents_df(spark, texts.items())), expected
    )


def test_deduplication_keeps_one_full_row_per_cluster(spark):
    rows = [
        (3, generate_text(1, 80)),
        (2, generate_text(1, 79)),
        (2, generate_text(1, 79)),
        (None, "lost"),
        (5, None),
        (6, ""),
        (7, "a"),
        (7, "b"),
    ]
    docs = create_documents_df(spark, rows)
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert_rows(
        deduplicated_df,
        docs.where(col("doc_id").isin(2, 5, 6) | (col("text") == "b")).distinct(),
    )


@pytest.mark.parametrize("rows", [[], [(1, None), (2, " ")]])
def test_corpus_without_words_has_no_near_duplicates(spark, rows):
    assert_rows(
        cluster_near_duplicates(create_documents_df(spark, rows)),
        brute_force_clusters(dict(rows)),
    )


def test_query_matches_equivalent_sql(spark, samples):
    query = queries.near_duplicates
    data_dir = f"{samples}/sf0.01"
    assert_matches_sql(
        query(spark, data_dir).toArrow(), equivalent_sql(query), data_dir
    )
