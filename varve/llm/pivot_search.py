"""Exact maximum inner product search, pruned with a table of distances to pivots (LAESA; Mico et al., 1994).

For any pivot p, the triangle inequality gives |d(q, p) - d(x, p)| <= d(q, x). The largest of these lower bounds gives
an upper bound on a candidate's score, because 2 q.x = |q|^2 + |x|^2 - d(q, x)^2. Candidates are scored in descending
order of upper bound, until all remaining bounds are below the k-th best score.

Candidates and queries are both split into blocks of bounded size, and each pair of blocks (a tile) is searched
independently. Neither side is broadcast, and duplicate vectors do not cause skew. Pruning depends on the data: it skips
nearly all candidates for clustered vectors, and almost none for uniformly distributed, high-dimensional ones.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    explode,
    floor,
    forall,
    lit,
    pmod,
    row_number,
    sequence,
    transform,
    xxhash64,
)

from varve.llm.corpus import bounded_sample
from varve.llm.ragged import RaggedArray
from varve.llm.tasks import (
    Batches,
    Columns,
    map_batches,
    iter_sorted_groups,
    get_task_count,
)
from varve.storage.scratch import materialize_and_count

_PIVOT_TABLE_SCHEMA = "vec_id bigint, vector array<bigint>, distances binary"
_INT64_LIMITS = np.iinfo(np.int64)
# Bounds are computed in doubles and widened by this relative tolerance, which far exceeds their rounding error.
_BOUND_TOLERANCE = 1e-9
# Small tables are split further for parallelism, but not below this size, because larger blocks prune better.
_MIN_BLOCK_ROWS = 4096


def quantize(embeddings: DataFrame, scale: int = 1024) -> DataFrame:
    """Quantize each ``embedding`` to the integer ``vector`` floor(scale * x), so that scores are exact.

    Drops rows with a null ``vec_id``, and embeddings that are null or contain a null or non-finite component.
    """
    components = col("embedding").cast("array<double>")
    is_finite = forall(components, lambda x: coalesce(F.abs(x) < math.inf, lit(False)))
    return embeddings.where(col("vec_id").isNotNull() & is_finite).select(
        col("vec_id").cast("bigint"),
        transform(components, lambda x: floor(x * scale)).alias("vector"),
    )


@dataclass(frozen=True)
class PivotTable:
    """The ``pivots`` and ``count`` materialized ``rows``, each holding a vector's distances to every pivot."""

    pivots: np.ndarray
    rows: DataFrame
    count: int


def build_pivot_table(
    vectors: DataFrame, pivots: int = 32, sample_size: int = 4096
) -> PivotTable:
    """Index (``vec_id``, ``vector``) rows, deduplicating by id and keeping the greatest vector.

    Pivots are selected by farthest-first traversal of a sample of at most ``sample_size`` vectors. They affect
    performance only, not the results.
    """
    sample = bounded_sample(
        vectors.select("vec_id", "vector"), "vec_id", sample_size
    ).toArrow()
    sample_vectors = RaggedArray.from_lists(sample["vector"].combine_chunks())
    points = sample_vectors.to_matrix(sample_vectors.lengths.max(initial=0)).astype(
        np.float64
    )
    selected_pivots = [np.zeros(points.shape[1])]
    min_distances = np.linalg.norm(points, axis=1)
    while len(selected_pivots) < pivots and min_distances.any():
        selected_pivots.append(points[min_distances.argmax()])
        min_distances = np.minimum(
            min_distances, np.linalg.norm(points - selected_pivots[-1], axis=1)
        )
    return _compute_pivot_distances(vectors, np.array(selected_pivots))


def _compute_pivot_distances(vectors: DataFrame, pivots: np.ndarray) -> PivotTable:
    def add_distances(batches: Batches) -> Iterator[Columns]:
        for batch in batches:
            rows = RaggedArray.from_lists(batch["vector"])
            width = rows.lengths.max(initial=pivots.shape[1])
            points = rows.to_matrix(width).astype(np.float64)
            padded_pivots = np.pad(pivots, [(0, 0), (0, width - pivots.shape[1])])
            distances = np.column_stack(
                [np.linalg.norm(points - pivot, axis=1) for pivot in padded_pivots]
            )
            yield batch["vec_id"], batch["vector"], RaggedArray(
                distances, np.ones(len(rows), int)
            ).to_binary()

    deduplicated = vectors.groupBy("vec_id").agg(F.max("vector").alias("vector"))
    return PivotTable(
        pivots,
        *materialize_and_count(
            map_batches(deduplicated, add_distances, _PIVOT_TABLE_SCHEMA)
        ),
    )


def search(
    table: PivotTable, queries: DataFrame, k: int = 10, block_values: int = 2**22
) -> DataFrame:
    """Return up to ``k`` highest inner products per query as ``query_id``, ``rank``, ``vec_id`` and ``score``.

    ``queries`` has the same schema as the indexed vectors, and a query never matches its own id. Ties go to the
    smaller ``vec_id``. Shorter vectors are zero-padded, and scores that overflow are clamped to the bigint range.
    A block holds up to about ``block_values`` components and distances, of eight bytes each. The result is empty if
    there are no queries or no candidates.
    """
    pivots = table.pivots
    query_table = _compute_pivot_distances(queries, pivots)
    rows_per_block = max(block_values // sum(pivots.shape), 1)
    row_blocks = max(
        math.ceil(table.count / rows_per_block),
        get_task_count(queries, table.count // _MIN_BLOCK_ROWS),
    )
    query_blocks = math.ceil(query_table.count / rows_per_block) or 1
    tiles = _replicate_to_tiles(
        table.rows, "row_block", row_blocks, "query_block", query_blocks
    ).unionByName(
        _replicate_to_tiles(
            query_table.rows, "query_block", query_blocks, "row_block", row_blocks
        )
    )

    def search_tiles(batches: Batches) -> Iterator[Columns]:
        for _, tile_batches in iter_sorted_groups(batches, "row_block", "query_block"):
            tile = pa.concat_batches(list(tile_batches))
            width = pc.max(tile["vector"].value_lengths()).as_py()
            sides = (
                tile.filter(pc.invert(tile["is_query"])),
                tile.filter(tile["is_query"]),
            )
            candidate_block, query_block = (
                VectorBlock.of(side, width, len(pivots)) for side in sides
            )
            if results := [
                search_block(candidate_block, query_block, i, k)
                for i in range(len(query_block.ids))
            ]:
                ids, scores, _ = zip(*results)
                yield np.repeat(query_block.ids, list(map(len, ids))), np.concatenate(
                    ids
                ), np.concatenate(scores)

    tasks = get_task_count(queries, row_blocks * query_blocks)
    partition_id = (
        (col("row_block") * query_blocks + col("query_block")) % tasks
    ).cast("int")
    partitioned = tiles.repartitionById(tasks, partition_id).sortWithinPartitions(
        "row_block", "query_block"
    )
    # Spark also pushes the rank limit down to each task before the shuffle.
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    tile_top_k = map_batches(
        partitioned, search_tiles, "query_id bigint, vec_id bigint, score bigint"
    )
    return tile_top_k.select("query_id", rank.alias("rank"), "vec_id", "score").where(
        col("rank") <= k
    )


def _replicate_to_tiles(
    df: DataFrame, block_col: str, blocks: int, other_col: str, other_blocks: int
) -> DataFrame:
    return df.select(
        "*",
        lit(block_col == "query_block").alias("is_query"),
        pmod(xxhash64("vec_id"), lit(blocks)).alias(block_col),
        explode(sequence(lit(0), lit(other_blocks - 1))).alias(other_col),
    )


class VectorBlock(NamedTuple):
    """Vectors with their ids, their squared norms, and one row of ``distances`` per pivot."""

    ids: np.ndarray
    vectors: np.ndarray
    squares: np.ndarray
    distances: np.ndarray

    @classmethod
    def of(cls, batch: pa.RecordBatch, width: int, pivots: int) -> Self:
        """Build a block from a batch of pivot table rows, zero-padded to ``width`` components."""
        vectors = RaggedArray.from_lists(batch["vector"]).to_matrix(width)
        distances = RaggedArray.from_binary(
            batch["distances"], np.float64
        ).values.reshape(len(batch), pivots)
        squared_norms = np.square(vectors, dtype=np.float64).sum(axis=1)
        return cls(
            batch["vec_id"].to_numpy(), vectors, squared_norms, distances.T.copy()
        )


def search_block(
    candidates: VectorBlock, queries: VectorBlock, index: int, k: int
) -> tuple[np.ndarray, np.ndarray, int]:
    """Return the top-k ids and scores for the query at ``index``, and the number of candidates scored."""
    upper_bounds = _compute_score_bounds(
        candidates, queries.squares[index], queries.distances[:, index]
    )
    remaining = np.argsort(-upper_bounds)
    remaining = remaining[candidates.ids[remaining] != queries.ids[index]]
    fits_bigint = candidates.squares.max(initial=0) * queries.squares[index] < 2.0**124
    ids = np.empty(0, np.int64)
    scores = np.empty(0, np.int64)
    num_scored = 0
    while len(remaining):
        # Doubling the batch size scores at most twice as many candidates as scoring them one at a time.
        batch, remaining = np.split(remaining, [max(k, num_scored)])
        num_scored += len(batch)
        products = _compute_inner_products(
            candidates.vectors[batch], queries.vectors[index], fits_bigint
        )
        ids = np.concatenate([ids, candidates.ids[batch]])
        scores = np.concatenate([scores, products])
        if len(scores) >= k:
            kth_score = np.partition(scores, -k)[-k]
            ids = ids[scores >= kth_score]
            scores = scores[scores >= kth_score]
            remaining = remaining[upper_bounds[remaining] >= kth_score]
    top_k = np.lexsort([ids, ~scores])[:k]
    return ids[top_k], scores[top_k], num_scored


def _compute_score_bounds(
    candidates: VectorBlock, squared_norm: float, query_distances: np.ndarray
) -> np.ndarray:
    min_distance = np.zeros(len(candidates.ids))
    for query_distance, candidate_distances in zip(
        query_distances, candidates.distances
    ):
        np.maximum(
            min_distance, np.abs(candidate_distances - query_distance), out=min_distance
        )
    min_distance = np.maximum(
        min_distance * (1 - _BOUND_TOLERANCE)
        - _BOUND_TOLERANCE * query_distances.max(),
        0,
    )
    return np.maximum(
        ((squared_norm + candidates.squares) * (1 + _BOUND_TOLERANCE) - min_distance**2)
        / 2,
        _INT64_LIMITS.min,
    )


def _compute_inner_products(
    vectors: np.ndarray, query: np.ndarray, fits_bigint: bool
) -> np.ndarray:
    if fits_bigint:
        return vectors @ query
    return np.clip(
        vectors.astype(object) @ query.astype(object),
        _INT64_LIMITS.min,
        _INT64_LIMITS.max,
    ).astype(np.int64)
