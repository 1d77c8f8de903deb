import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from varve.llm.parcels import pack, parcel_schema, unpack

COLUMN_NAMES = [column.split()[0] for column in parcel_schema(2).split(",")]
ENTRIES = st.lists(
    st.tuples(
        st.integers(-(2**63), 2**63 - 1), st.integers(0, 2**64 - 1), st.integers(0, 300)
    )
)


def pack_entries(
    entries: list[tuple[int, int, int]], num_buckets: int
) -> pa.RecordBatch:
    doc_ids, keys, counts = (
        np.array([row[i] for row in entries], dtype)
        for i, dtype in enumerate(["i8", "u8", "i4"])
    )
    return pa.record_batch(
        list(pack(keys, num_buckets, doc_ids, [keys, counts])), COLUMN_NAMES
    )


@settings(deadline=None, database=None)
@given(ENTRIES, ENTRIES, st.integers(1, 300))
def test_pack_unpack_round_trips_with_mixed_layouts(
    first_entries, second_entries, num_buckets
):
    packed_batch = pa.concat_batches(
        [
            pack_entries(first_entries, num_buckets),
            pack_entries(second_entries, num_buckets),
        ]
    )
    unpacked = [
        row
        for ids, columns in unpack(iter([packed_batch]))
        for row in zip(*map(np.ndarray.tolist, [ids, *columns]))
    ]
    assert sorted(unpacked) == sorted(first_entries + second_entries)


def test_small_values_are_encoded_compactly():
    packed_batch = pack_entries([(10**15 + i, 70_000, 0) for i in range(100)], 8)
    assert [
        len(packed_batch[f"content_{number}"][0].as_py()) for number in range(3)
    ] == [100, 300, 0]
