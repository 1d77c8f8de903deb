"""Pack documents into fixed-capacity token sequences, splitting only documents that exceed the capacity.

The whole corpus is treated as one bin-packing problem, so no space is wasted at partition boundaries. Spark counts
pieces by length, ``bin_plan`` turns the counts into slots, and Spark numbers the pieces and joins each to its slot.
"""

from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    call_function,
    col,
    collect_list,
    concat,
    lit,
    monotonically_increasing_id,
    sort_array,
    struct,
)

from varve.llm.bin_plan import SlotRange, plan_slots
from varve.llm.ragged import RaggedArray
from varve.llm.tasks import Batches, Columns, map_batches, split_text_batches
from varve.llm.tokens import broadcast_encoder
from varve.operators.numbering import add_row_numbers
from varve.storage.scratch import materialize

_PIECES_SCHEMA = "doc_id bigint, piece int, start bigint, length bigint, ids binary"
# Broadcasting this many slot ranges takes tens of megabytes. A capacity of 2048 needs a few thousand ranges.
_MAX_BROADCAST_SLOTS = 500_000


def tokenize_and_chunk(
    documents: DataFrame, tokenizer_path: str, capacity: int, eos_id: int
) -> DataFrame:
    """Tokenize each ``text``, append ``eos_id``, and split the result every ``capacity`` tokens.

    Returns one row per piece with ``doc_id``, ``piece`` (zero-based), ``start`` offset in the document, ``length`` and
    ``ids`` (little-endian uint32). A null or empty text produces only the EOS token. Every input row produces its own
    pieces, including duplicates and rows with a null id.
    """
    if capacity < 1:
        raise ValueError(f"a sequence holds at least one token, not {capacity}")
    encoder = broadcast_encoder(documents.sparkSession, tokenizer_path)

    def chunk_documents(batches: Batches) -> Iterator[Columns]:
        for batch in split_text_batches(batches):
            token_ids = encoder.value.encode(batch["text"], eos_id)
            piece_counts = -(-token_ids.lengths // capacity)
            doc_lengths = RaggedArray(
                np.repeat(token_ids.lengths, piece_counts), piece_counts
            )
            piece_indices = doc_lengths.positions()
            lengths = np.minimum(
                doc_lengths.values - piece_indices * capacity, capacity
            )
            token_bytes = RaggedArray(
                token_ids.values.astype("<u4", copy=False), lengths
            ).to_binary()
            yield batch["doc_id"].take(
                doc_lengths.rows
            ), piece_indices, piece_indices * capacity, lengths, token_bytes

    return map_batches(
        documents.select(col("doc_id").cast("bigint"), "text"),
        chunk_documents,
        _PIECES_SCHEMA,
    )


def pack_pieces(pieces: DataFrame, capacity: int) -> DataFrame:
    """Assign each piece a ``sequence_id`` (contiguous from 0) and an ``offset``, overwriting those columns if present.

    Requires ``doc_id``, ``piece`` and ``length``; other columns pass through. Pieces of equal length are assigned to
    slots in id order, so packing is deterministic. Empty input returns no rows.
    """
    sort_keys = ["length", "doc_id", "piece"]
    keyed_pieces = materialize(
        pieces.select(
            struct("*").alias("row"), monotonically_increasing_id().alias("key")
        )
    )
    piece_metadata = keyed_pieces.select("key", *(f"row.{name}" for name in sort_keys))
    # Collects one row per distinct length, so at most ``capacity`` rows.
    plan = plan_slots(
        dict(piece_metadata.groupBy("length").count().collect()), capacity
    )

    slot_index = col("number") - col("first_number")
    assignments = (
        add_row_numbers(piece_metadata, sort_keys, "number")
        .join(_build_slot_table(pieces.sparkSession, plan), "length")
        .where(slot_index.between(0, col("sequences") * col("per_sequence") - 1))
        .select(
            "key",
            (
                col("first_sequence")
                + call_function("div", slot_index, col("per_sequence"))
            ).alias("sequence_id"),
            (col("offset") + slot_index % col("per_sequence") * col("length")).alias(
                "offset"
            ),
        )
    )
    updated_row = (
        col("row")
        .withField("sequence_id", col("sequence_id"))
        .withField("offset", col("offset"))
    )
    return (
        keyed_pieces.join(assignments, "key")
        .select(updated_row.alias("row"))
        .select("row.*")
    )


def assemble_sequences(packed_pieces: DataFrame) -> DataFrame:
    """Return each ``sequence_id`` with its concatenated ``ids`` and the ``doc_ids`` and ``lengths`` of its pieces."""
    sorted_pieces = sort_array(
        collect_list(struct("offset", "doc_id", "length", "ids"))
    )
    return (
        packed_pieces.groupBy("sequence_id")
        .agg(sorted_pieces.alias("pieces"))
        .select(
            "sequence_id",
            aggregate("pieces.ids", lit(b""), lambda acc, ids: concat(acc, ids)).alias(
                "ids"
            ),
            col("pieces.doc_id").alias("doc_ids"),
            col("pieces.length").alias("lengths"),
        )
    )


def _build_slot_table(spark: SparkSession, plan: list[SlotRange]) -> DataFrame:
    """Build a table of slot ranges, each with the row number of its first piece in ascending length order."""
    plan = sorted(plan)
    columns = {
        name: [getattr(slots, name) for slots in plan] for name in SlotRange._fields
    }
    columns["first_number"] = list(
        accumulate((slots.sequences * slots.per_sequence for slots in plan), initial=1)
    )[:-1]
    table = spark.createDataFrame(
        pa.table(
            {name: pa.array(values, pa.int64()) for name, values in columns.items()}
        )
    )
    return broadcast(table) if len(plan) <= _MAX_BROADCAST_SLOTS else table
