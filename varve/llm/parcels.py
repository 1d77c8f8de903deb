"""Reduce shuffle overhead for many small entries by packing a batch's entries into one row (a *parcel*) per target.

An entry is a document id plus several unsigned integers. Ids are delta-encoded, and each column uses the minimum byte
width that fits its largest value.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa

from varve.llm.ragged import RaggedArray
from varve.llm.tasks import Batches, Columns, iter_sorted_groups, iter_size_ranges
from varve.llm.words import mix_bits

# Approximate number of entries to decode at a time.
_ENTRIES_PER_BATCH = 2**17


def parcel_schema(column_count: int) -> str:
    """Return the parcel schema for ``column_count`` integers per entry. Parcels sorted by ``layout`` decode fastest."""
    payload_fields = ", ".join(f"content_{i} binary" for i in range(column_count + 1))
    return f"target int, layout bigint, size int, first_id bigint, {payload_fields}"


def pack(
    keys: np.ndarray,
    target_count: int,
    doc_ids: np.ndarray,
    columns: Sequence[np.ndarray],
) -> Columns:
    """Hash-partition entries by ``keys`` and encode one parcel per non-empty target."""
    targets = (mix_bits(keys) % np.uint64(target_count)).astype(
        np.min_scalar_type(target_count)
    )
    order = np.lexsort([doc_ids, targets])
    targets = targets[order].astype(np.int32)
    doc_ids = doc_ids[order]
    starts = np.flatnonzero(np.diff(targets, prepend=-1))
    sizes = np.diff(starts, append=len(targets))
    deltas = np.diff(doc_ids, prepend=0)
    deltas[starts] = 0
    encoded_columns = [
        _narrow_to_bytes(values)
        for values in (deltas, *(column[order] for column in columns))
    ]
    layout = hash(tuple(values.shape[1] for values in encoded_columns))
    payloads = (RaggedArray(values, sizes).to_binary() for values in encoded_columns)
    return (
        targets[starts],
        np.full(len(starts), layout),
        sizes,
        doc_ids[starts],
        *payloads,
    )


def unpack(parcels: Batches) -> Iterator[tuple[np.ndarray, list[np.ndarray]]]:
    """Decode parcels into document ids and uint64 columns, yielding batches of bounded size."""
    for batch in (
        batch
        for _, layout_batches in iter_sorted_groups(parcels, "layout")
        for batch in layout_batches
    ):
        payload_names = [
            name for name in batch.column_names if name.startswith("content_")
        ]
        for rows in map(
            batch.__getitem__,
            iter_size_ranges(batch["size"].to_numpy(), _ENTRIES_PER_BATCH),
        ):
            sizes = rows["size"].to_numpy()
            deltas, *columns = (
                _widen_to_uint64(rows[name], sizes.sum()) for name in payload_names
            )
            offsets = np.cumsum(deltas).view(np.int64)
            yield offsets + np.repeat(
                rows["first_id"].to_numpy() - offsets[np.cumsum(sizes) - sizes], sizes
            ), columns


def _narrow_to_bytes(values: np.ndarray) -> np.ndarray:
    values = values.astype("<u8", copy=False)
    byte_width = (int(values.max(initial=0)).bit_length() + 7) // 8
    return values.view(np.uint8).reshape(-1, 8)[:, :byte_width]


def _widen_to_uint64(payloads: pa.Array, count: int) -> np.ndarray:
    raw_bytes = RaggedArray.from_binary(payloads, np.uint8).values
    byte_width = len(raw_bytes) // count
    padded = np.zeros((count, 8), np.uint8)
    padded[:, :byte_width] = raw_bytes.reshape(count, byte_width)
    return padded.view("<u8").ravel()
