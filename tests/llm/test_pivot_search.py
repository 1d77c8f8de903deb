import math
import random

import numpy as np
import pytest

from tests.llm.corpus import with_conflicting_columns
from tests.support import assert_matches_sql, assert_rows, create_df
from varve.llm import queries
from varve.llm.corpus import COLUMNS
from varve.llm.pivot_search import (
    VectorBlock,
    build_pivot_table,
    quantize,
    search,
    search_block,
)
from varve.queries import equivalent_sql


def brute_force_top_k(rows: list[tuple], k: int) -> list[tuple]:
    vectors = {
        vec_id: [math.floor(1024 * x) for x in embedding]
        for vec_id, embedding in rows
        if None not in (vec_id, embedding)
        and all(x is not None and math.isfinite(x) for x in embedding)
    }
    results = []
    for query_id in (vec_id for vec_id in vectors if vec_id % 5 == 0):
        products = {
            vec_id: sum(map(int.__mul__, vectors[query_id], vectors[vec_id]))
            for vec_id in vectors
        }
        ranked = sorted(
            (-max(min(product, 2**63 - 1), -(2**63)), vec_id)
            for vec_id, product in products.items()
        )
        top_k = [entry for entry in ranked if entry[1] != query_id][:k]
        results += [
            (query_id, rank, vec_id, -negated_score)
            for rank, (negated_score, vec_id) in enumerate(top_k, 1)
        ]
    return results


def run_pivot_search(spark, rows, k, **search_kwargs):
    vectors_df = quantize(
        with_conflicting_columns(create_df(spark, COLUMNS["embeddings"], rows))
    )
    return search(
        build_pivot_table(vectors_df, pivots=6),
        vectors_df.where("vec_id % 5 = 0"),
        k,
        **search_kwargs,
    )


@pytest.mark.parametrize("dimensions", [1, 3, 24])
def test_results_match_brute_force_across_blocks_with_ties_and_duplicate_vectors(
    spark, dimensions
):
    rng = random.Random(dimensions)
    rows = [
        (vec_id, [rng.randrange(-8, 9) / 7 for _ in range(dimensions)])
        for vec_id in range(-100, 300)
    ]
    rows += [(vec_id, [1.0] * dimensions) for vec_id in range(300, 500)]
    assert_rows(
        run_pivot_search(spark, rows, 10, block_values=50 * (dimensions + 6)),
        brute_force_top_k(rows, 10),
    )


def test_results_match_brute_force_for_edge_case_vectors(spark):
    rows = [
        (0, [1.0, -0.0001]),
        (1, None),
        (2, [None, 1.0]),
        (10, [math.nan, 1.0]),
        (4, [math.inf, 0.0]),
        (5, []),
    ]
    rows += [
        (None, [1.0, 1.0]),
        (7, [0.0, 0.0]),
        (8, [2.0]),
        (8, [2.0]),
        (9, [1.0, 1.0, 5.0]),
    ]
    rows += [(15, [1e12, 3.0]), (16, [1e12, 1.0]), (17, [-1e12, 1.0])]
    assert_rows(run_pivot_search(spark, rows, 10), brute_force_top_k(rows, 10))
    assert_rows(run_pivot_search(spark, rows, 2), brute_force_top_k(rows, 2))


@pytest.mark.parametrize("rows", [[], [(0, [1.0])], [(1, [1.0]), (2, [1.0])]])
def test_returns_no_rows_without_candidates_or_queries(spark, rows):
    assert run_pivot_search(spark, rows, 10).collect() == []


def test_search_prunes_most_candidates_for_clustered_vectors():
    rng = np.random.default_rng(0)
    vectors = np.repeat(
        rng.integers(-1000, 1000, (40, 16)), 100, axis=0
    ) + rng.integers(-20, 20, (4000, 16))
    distances = np.array(
        [np.linalg.norm(vectors - pivot, axis=1) for pivot in vectors[::125]]
    )
    block = VectorBlock(
        np.arange(4000), vectors, np.square(vectors, dtype=float).sum(axis=1), distances
    )
    total_scored = 0
    for query_id in range(0, 4000, 100):
        ids, _, num_scored = search_block(block, block, query_id, 10)
        assert (
            ids.tolist()
            == [
                n
                for n in np.argsort(-vectors @ vectors[query_id], kind="stable")
                if n != query_id
            ][:10]
        )
        total_scored += num_scored
    assert total_scored < 0.1 * 40 * 4000


def test_query_matches_equivalent_sql(spark, samples):
    query = queries.highest_inner_products
    data_dir = f"{samples}/sf0.1"
    assert_matches_sql(
        query(spark, data_dir).toArrow(), equivalent_sql(query), data_dir
    )
