"""Filter and verify candidate pairs in each tile of the grouped prefix join, using small dense matrices."""

from collections.abc import Iterator
from typing import NamedTuple, Self

import numpy as np
import pandas as pd
import pyarrow as pa

from varve.llm.ragged import RaggedArray
from varve.llm.tasks import Batches, Columns, iter_sorted_groups

# Key columns identifying the two blocks of a tile.
TILE_KEYS = ("left_anchor", "left_block", "right_anchor", "right_block")
# One row per linked set in a tile: the smallest set id it is connected to, and its number of linked documents.
LINKS_SCHEMA = "set_id bigint, root bigint, links bigint"
# Overlaps are computed by multiplying indicator matrices, built in chunks of this many shingles.
_MATRIX_COLUMNS = 4096


class SetBlock(NamedTuple):
    """Columnar representation of the sets on one side of a tile."""

    set_id: np.ndarray
    group_id: np.ndarray
    size: np.ndarray
    copies: np.ndarray
    n_prefix: np.ndarray
    shared: RaggedArray

    @classmethod
    def of(cls, tile: pa.RecordBatch, side: str) -> Self:
        rows = tile.filter(tile[side])
        return cls(
            *(rows[name].to_numpy() for name in cls._fields[:-1]),
            RaggedArray.from_lists(rows["shared"])
        )

    def take(self, indices: np.ndarray) -> Self:
        return type(self)(*(column.take(indices) for column in self))

    def groups(self) -> tuple[RaggedArray, np.ndarray, np.ndarray]:
        """Return the group prefixes, the set size of each group, and each member's group index."""
        _, first_indices, group_indices = np.unique(
            self.group_id, return_index=True, return_inverse=True
        )
        return (
            self.shared.take(first_indices, self.n_prefix[first_indices]),
            self.size[first_indices],
            group_indices,
        )


def verify_tiles(batches: Batches, min_percent: int) -> Iterator[Columns]:
    """Yield ``LINKS_SCHEMA`` rows. Input must be sorted by tile and flagged ``on_left``, ``on_right`` or both."""
    for tile_key, tile_batches in iter_sorted_groups(batches, *TILE_KEYS):
        tile = pa.concat_batches(list(tile_batches))
        left = SetBlock.of(tile, "on_left")
        right = SetBlock.of(tile, "on_right")
        candidates = _find_candidate_pairs(left, right, min_percent)
        rows = np.flatnonzero(candidates.any(axis=1))
        columns = np.flatnonzero(candidates.any(axis=0))
        left, right = left.take(rows), right.take(columns)
        overlap = _count_intersections(left.shared, right.shared)
        union = left.size[:, None] + right.size - overlap
        adjacency = candidates[np.ix_(rows, columns)] & (
            100 * overlap >= min_percent * union
        )
        if not adjacency.any():
            continue
        left_roots, right_roots = _find_component_roots(
            adjacency, left.set_id, right.set_id
        )
        results = [(left.set_id, left_roots, adjacency @ right.copies)]
        if tile_key[:2] != tile_key[2:]:
            results.append((right.set_id, right_roots, left.copies @ adjacency))
        for set_ids, roots, link_counts in results:
            yield set_ids[link_counts > 0], roots[link_counts > 0], link_counts[
                link_counts > 0
            ]


def _find_candidate_pairs(
    left: SetBlock, right: SetBlock, min_percent: int
) -> np.ndarray:
    """Apply the prefix and size filters to group pairs, and expand the result to a mask over member pairs."""
    left_prefixes, left_sizes, left_group_indices = left.groups()
    right_prefixes, right_sizes, right_group_indices = right.groups()
    smaller = np.minimum.outer(left_sizes, right_sizes)
    larger = np.maximum.outer(left_sizes, right_sizes)
    group_mask = (100 * smaller >= min_percent * larger) & (
        _count_intersections(left_prefixes, right_prefixes) > 0
    )
    return group_mask[np.ix_(left_group_indices, right_group_indices)] & (
        left.set_id[:, None] != right.set_id
    )


def _count_intersections(left: RaggedArray, right: RaggedArray) -> np.ndarray:
    """Return the intersection size of every pair of left and right sets."""
    codes, uniques = pd.factorize(np.concatenate([left.values, right.values]))
    rows = np.concatenate([left.rows, len(left) + right.rows])
    overlap = np.zeros((len(left), len(right)), np.int64)
    for start in range(0, len(uniques), _MATRIX_COLUMNS):
        width = min(_MATRIX_COLUMNS, len(uniques) - start)
        in_chunk = (codes >= start) & (codes < start + width)
        indicators = np.zeros((len(left) + len(right), width), np.float32)
        indicators[rows[in_chunk], codes[in_chunk] - start] = 1
        overlap += (indicators[: len(left)] @ indicators[len(left) :].T).astype(
            np.int64
        )
    return overlap


def _find_component_roots(
    adjacency: np.ndarray, left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Map each left and right id to the smallest id it is connected to within the tile, using label propagation."""
    sentinel = np.iinfo(np.int64).max
    while True:
        right = np.minimum(
            right, np.where(adjacency, left[:, None], sentinel).min(axis=0)
        )
        next_left = np.minimum(left, np.where(adjacency, right, sentinel).min(axis=1))
        if np.array_equal(next_left, left):
            return left, right
        left = next_left
