"""Store a tokenized corpus in seekable files, so readers decompress only the documents they request.

A folder holds the token files, in the ``seekable`` format, and a Parquet ``manifest`` with one row per file. The
manifest is written last and is the source of truth for readers. Task retries write the same bytes to the same paths.
"""

from collections.abc import Collection, Iterator
from itertools import chain, count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from tokenizers import Tokenizer

from varve.llm.seekable import FrameReader, FrameWriter
from varve.llm.shared_files import (
    create_output_folder,
    complete_output,
    open_input,
    repartition_files,
)
from varve.llm.tasks import (
    Batches,
    Columns,
    map_batches,
    iter_size_ranges,
    split_text_batches,
)
from varve.llm.tokens import broadcast_encoder
from varve.storage import files
from varve.storage.scratch import materialize

_WRITTEN_FILES_SCHEMA = "file string, first_doc_id bigint, last_doc_id bigint, n_documents bigint, n_tokens bigint"
_DOCUMENTS_SCHEMA = "doc_id bigint, start bigint, n_tokens bigint, ids binary"


def write_token_files(
    documents: DataFrame,
    folder: str,
    tokenizer_path: str,
    eos_id: int,
    tokens_per_file: int = 2**27,
    documents_per_file: int = 2**18,
    compression_level: int = 1,
) -> DataFrame:
    """Tokenize each ``text``, append ``eos_id``, write the ids in ascending ``doc_id`` order, and return the manifest.

    The writer rolls over to a new file once either limit is reached. Token ids take two bytes if the vocabulary
    allows, otherwise four. The folder must be new or empty.

    A null or empty text produces only the EOS token, and each text is one frame regardless of length. Every row is
    written: null ids sort first, and duplicate ids are ordered by text. Empty input produces no token files.
    """
    spark = documents.sparkSession
    folder = create_output_folder(spark, folder)
    encoder = broadcast_encoder(spark, tokenizer_path)
    id_bytes = (
        2
        if max(eos_id, *Tokenizer.from_file(tokenizer_path).get_vocab().values())
        < 2**16
        else 4
    )

    def write_partition(batches: Batches) -> Iterator[Columns]:
        encoded_docs = chain.from_iterable(
            zip(
                batch["doc_id"].to_pylist(), encoder.value.encode(batch["text"], eos_id)
            )
            for batch in split_text_batches(batches)
        )
        for file_index, first_doc in zip(count(), encoded_docs):
            name = f"tokens-{TaskContext.get().partitionId():08}-{file_index:06}.zst"
            n_documents = 0
            n_tokens = 0
            with complete_output(f"{folder}/{name}") as output:
                writer = FrameWriter(output, id_bytes, compression_level)
                for doc_id, token_ids in chain([first_doc], encoded_docs):
                    writer.add(doc_id, token_ids)
                    n_documents, n_tokens = n_documents + 1, n_tokens + len(token_ids)
                    if n_tokens >= tokens_per_file or n_documents >= documents_per_file:
                        break
                writer.finish()
            yield [name], [first_doc[0]], [doc_id], [n_documents], [n_tokens]

    texts = documents.select(col("doc_id").cast("bigint"), "text")
    sorted_texts = texts.repartitionByRange("doc_id").sortWithinPartitions(
        "doc_id", "text"
    )
    written_files = materialize(
        map_batches(sorted_texts, write_partition, _WRITTEN_FILES_SCHEMA)
    )
    # This unpartitioned window has only one row per file, and file names sort in document order.
    token_offset = F.sum("n_tokens").over(Window.orderBy("file")) - col("n_tokens")
    written_files.withColumn("start", token_offset).write.parquet(f"{folder}/manifest")
    return read_manifest(spark, folder)


def read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per ``file`` with its first and last ``doc_id``, counts, and global token offset ``start``."""
    return spark.read.schema(f"{_WRITTEN_FILES_SCHEMA}, start bigint").parquet(
        f"{folder}/manifest"
    )


def read_token_files(
    spark: SparkSession, folder: str, doc_ids: Collection[int] | None = None
) -> DataFrame:
    """Read all stored documents, or only those in ``doc_ids``. Unknown ids are ignored.

    Returns ``doc_id``, ``start`` (the global token offset), ``n_tokens`` and ``ids`` (little-endian unsigned
    32-bit integers). Each frame is validated on read, and a corrupt frame fails the job.
    """
    folder = files.qualify_path(spark, folder)
    manifest = read_manifest(spark, folder)
    requested_ids = None if doc_ids is None else pa.array(sorted(doc_ids), pa.int64())

    def read_partition(batches: Batches) -> Iterator[Columns]:
        for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
            if requested_ids is None or _may_contain_ids(
                entry, requested_ids.to_numpy()
            ):
                yield from _read_file(
                    f"{folder}/{entry['file']}", entry["start"], requested_ids
                )

    return map_batches(repartition_files(manifest), read_partition, _DOCUMENTS_SCHEMA)


def _may_contain_ids(entry: dict, requested_ids: np.ndarray) -> bool:
    if entry["last_doc_id"] is None:
        return False
    lower_bound = (
        0
        if entry["first_doc_id"] is None
        else np.searchsorted(requested_ids, entry["first_doc_id"])
    )
    return lower_bound < np.searchsorted(requested_ids, entry["last_doc_id"], "right")


def _read_file(
    path: str, token_offset: int, requested_ids: pa.Array | None
) -> Iterator[Columns]:
    with open_input(path) as source:
        reader = FrameReader(source)
        offsets = token_offset + np.cumsum(reader.lengths) - reader.lengths
        selected = (
            np.arange(len(offsets))
            if requested_ids is None
            else np.flatnonzero(pc.is_in(reader.doc_ids, requested_ids))
        )
        for row_range in iter_size_ranges(4 * reader.lengths[selected]):
            frame_indices = selected[row_range]
            token_ids = [
                reader.read(frame_index).astype("<u4").tobytes()
                for frame_index in frame_indices.tolist()
            ]
            yield reader.doc_ids.take(frame_indices), offsets[
                frame_indices
            ], reader.lengths[frame_indices], token_ids
