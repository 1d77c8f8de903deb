"""Variable-length rows stored in one flat array, so that whole batches can use vectorized NumPy operations."""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import pairwise
from typing import Self

import numpy as np
import pyarrow as pa
from numpy.typing import DTypeLike


@dataclass(frozen=True)
class RaggedArray:
    """The concatenated ``values`` of all rows, and the row ``lengths``."""

    values: np.ndarray
    lengths: np.ndarray

    @classmethod
    def from_lists(cls, lists: pa.Array) -> Self:
        """Build a ragged array from an Arrow list column that contains no nulls."""
        return cls(lists.flatten().to_numpy(), lists.value_lengths().to_numpy())

    @classmethod
    def from_binary(cls, blobs: pa.Array, dtype: DTypeLike) -> Self:
        """Deserialize the output of ``to_binary`` without copying the values."""
        blobs = blobs.cast(pa.large_binary())
        _, offset_buffer, data_buffer = blobs.buffers()
        offsets = np.frombuffer(
            offset_buffer, np.int64, len(blobs) + 1, 8 * blobs.offset
        )
        values = np.frombuffer(data_buffer[int(offsets[0]) : int(offsets[-1])], dtype)
        return cls(values, np.diff(offsets) // values.itemsize)

    def __len__(self) -> int:
        return len(self.lengths)

    def __iter__(self) -> Iterator[np.ndarray]:
        return (self.values[start:end] for start, end in pairwise(self.bounds.tolist()))

    @cached_property
    def bounds(self) -> np.ndarray:
        """The start offset of each row, followed by the end offset of the last row."""
        return np.concatenate([[0], np.cumsum(self.lengths, dtype=np.int64)])

    @cached_property
    def rows(self) -> np.ndarray:
        """The row index of each value."""
        return np.repeat(np.arange(len(self)), self.lengths)

    def positions(self) -> np.ndarray:
        """Return the index of each value within its row."""
        return np.arange(len(self.values)) - np.repeat(self.bounds[:-1], self.lengths)

    def take(self, indices: np.ndarray, lengths: np.ndarray | None = None) -> Self:
        """Return the rows at ``indices``, optionally truncated to ``lengths``."""
        lengths = self.lengths[indices] if lengths is None else lengths
        shifts = np.repeat(
            self.bounds[indices] - (np.cumsum(lengths) - lengths), lengths
        )
        return type(self)(self.values[shifts + np.arange(len(shifts))], lengths)

    def tally(self) -> tuple[Self, np.ndarray]:
        """Return each row's distinct values in ascending order, and their counts within the row."""
        sorted_rows = type(self)(self.values.copy(), self.lengths)
        for row in sorted_rows:
            row.sort()
        is_run_start = np.ones(len(self.values) + 1, bool)
        is_run_start[1:-1] = sorted_rows.values[1:] != sorted_rows.values[:-1]
        is_run_start[self.bounds] = True
        starts = np.flatnonzero(is_run_start)
        return type(self)(
            sorted_rows.values[starts[:-1]],
            np.diff(np.searchsorted(starts, self.bounds)),
        ), np.diff(starts)

    def to_matrix(self, width: int) -> np.ndarray:
        """Return the rows as a dense matrix, zero-padded to ``width``. No row may be longer than that."""
        matrix = np.zeros((len(self), width), self.values.dtype)
        matrix[self.rows, self.positions()] = self.values
        return matrix

    def to_binary(self) -> pa.Array:
        """Serialize each row to bytes, which Spark transfers far more cheaply than arrays."""
        values = np.ascontiguousarray(self.values)
        offsets = self.bounds * (values.nbytes // max(len(values), 1))
        return pa.Array.from_buffers(
            pa.large_binary(),
            len(self),
            [None, pa.py_buffer(offsets), pa.py_buffer(values)],
        )
