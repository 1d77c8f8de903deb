"""Plan the bin packing of token chunks into sequences, using only a histogram of chunk lengths.

Identical sequences are run-length encoded, so time and memory scale with capacity rather than corpus size.
"""

from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Mapping
from typing import NamedTuple

import numpy as np


class SlotRange(NamedTuple):
    """Consecutive sequences that each hold ``per_sequence`` chunks of ``length`` tokens, starting at ``offset``."""

    length: int
    first_sequence: int
    sequences: int
    per_sequence: int
    offset: int


def plan_slots(counts_by_length: Mapping[int, int], capacity: int) -> list[SlotRange]:
    """Allocate a slot for every chunk: fix dominating sets first, then pack the rest with best-fit decreasing."""
    histogram = np.zeros(capacity + 1, np.int64)
    for length, count in counts_by_length.items():
        if length is None or not 1 <= length <= capacity:
            raise ValueError(f"a piece holds 1 to {capacity} tokens, not {length}")
        histogram[length] = count
    fixed_slots, num_sequences, remaining_histogram = fix_dominating_sets(histogram)
    return fixed_slots + best_fit_decreasing(remaining_histogram, num_sequences)


def fix_dominating_sets(
    histogram: np.ndarray,
) -> tuple[list[SlotRange], int, np.ndarray]:
    """Apply the Martello and Toth (1990) reduction to a histogram of chunk lengths from 0 to the capacity.

    Returns the fixed slots, the number of sequences they use, and the remaining histogram. At least one optimal
    packing contains all these sequences. Removing chunks only eliminates alternatives, so a dominating set is
    repeated as many times as the counts allow.
    """
    histogram, slots, num_sequences = histogram.copy(), [], 0
    for length in np.flatnonzero(histogram)[::-1].tolist():
        while (
            histogram[length]
            and (dominating_lengths := _find_dominating_lengths(histogram, length))
            is not None
        ):
            pattern = Counter([length, *dominating_lengths])
            repeats = min(
                int(histogram[chunk_length]) // count
                for chunk_length, count in pattern.items()
            )
            offset = 0
            for chunk_length, count in pattern.items():
                slots.append(
                    SlotRange(chunk_length, num_sequences, repeats, count, offset)
                )
                histogram[chunk_length] -= repeats * count
                offset += chunk_length * count
            num_sequences += repeats
    return slots, num_sequences, histogram


def _find_dominating_lengths(histogram: np.ndarray, length: int) -> list[int] | None:
    """Return up to two lengths that form a dominating set with ``length``, or None if dominance can't be proven."""
    free_space = len(histogram) - 1 - length
    if histogram[free_space] > (free_space == length):
        return [free_space]
    feasible_lengths = np.flatnonzero(histogram[: free_space + 1])
    candidates = np.repeat(
        feasible_lengths,
        np.minimum(histogram[feasible_lengths] - (feasible_lengths == length), 3),
    )
    if len(candidates) == 0:
        return []
    if len(candidates) >= 3 and candidates[:3].sum() <= free_space:
        return None
    # At most two more chunks fit. Pair each candidate with the longest preceding one that fits alongside it.
    longest = int(candidates[-1])
    pair_indices = (
        np.minimum(
            np.searchsorted(candidates, free_space - candidates, "right"),
            np.arange(len(candidates)),
        )
        - 1
    )
    paired_lengths = np.where(pair_indices >= 0, candidates[pair_indices], 0)
    undominated_lengths = paired_lengths[candidates + paired_lengths > longest]
    if len(undominated_lengths) == 0:
        return [longest]
    return (
        [longest, int(paired_lengths[-1])]
        if undominated_lengths.max() <= paired_lengths[-1]
        else None
    )


def best_fit_decreasing(
    histogram: np.ndarray, first_sequence: int = 0
) -> list[SlotRange]:
    """Assign each chunk, longest first, to the sequence with the least free space that can hold it."""
    capacity, slots = len(histogram) - 1, []
    # Runs of sequences as (free space, first sequence, count). Start with one empty sequence per chunk.
    open_runs = [(capacity, first_sequence, int(histogram.sum()))]
    for length in np.flatnonzero(histogram)[::-1].tolist():
        remaining = int(histogram[length])
        while remaining:
            free_space, run_start, run_size = open_runs.pop(
                bisect_left(open_runs, (length,))
            )
            # A sequence remains the best fit as long as it can hold another chunk of this length.
            per_sequence = min(free_space // length, remaining)
            num_used = min(run_size, remaining // per_sequence)
            slots.append(
                SlotRange(
                    length, run_start, num_used, per_sequence, capacity - free_space
                )
            )
            remaining -= num_used * per_sequence
            insort(open_runs, (free_space - per_sequence * length, run_start, num_used))
            if num_used < run_size:
                insort(
                    open_runs, (free_space, run_start + num_used, run_size - num_used)
                )
    return slots
