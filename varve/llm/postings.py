"""Look up the corpus-wide frequency of every document's n-grams in a single shuffle.

In SQL this is a ``groupBy`` on the n-gram and a join back, which shuffles one row per n-gram and document twice. Here
each buffered batch of documents packs its postings for one n-gram hash bucket into a parcel (see ``parcels``). Bucket
size is fixed and the bucket count scales with the corpus, so parcels shrink as it grows, down to one posting each.

Each batch pre-aggregates the n-grams shared by several of its documents. A bucket keeps only those partial sums and
the singleton postings in memory: one entry per n-gram and batch, as in any partial aggregation. The postings that were
pre-aggregated, including those of hot n-grams, are sorted last and streamed against the final totals.
"""

import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import partial
from itertools import chain
from typing import NamedTuple, Self

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from varve.llm import parcels
from varve.llm.tasks import (
    Batches,
    Columns,
    map_batches,
    iter_sorted_groups,
    get_task_count,
    split_text_batches,
)
from varve.llm.words import mix_bits

POSTINGS_PER_BUCKET = 1_000_000

# Kinds of shuffled rows, in the order a bucket reads them: partial sums, singleton postings, pre-aggregated postings.
_SUMS, _LONE, _SUMMED = range(3)


class Postings(NamedTuple):
    """Occurrences of keys in documents. ``counts`` has one row per posting and one column per counter.

    Keys may be grouped into moderately sized ``families``, which are identified by a hash and also aggregated; 0 means
    no family. A key only needs to be unique within its family.
    """

    keys: np.ndarray
    families: np.ndarray
    doc_ids: np.ndarray
    counts: np.ndarray

    def identities(self) -> np.ndarray:
        """Return a combined hash of key and family that distinguishes keys across families."""
        return self.keys ^ mix_bits(self.families)

    def take(self, indices: np.ndarray) -> Self:
        """Return the postings at the given indices."""
        return type(self)(*(column.take(indices, axis=0) for column in self))


class CorpusTotals(NamedTuple):
    """The counts of each posting's key and family, summed over all documents."""

    of_key: np.ndarray
    of_family: np.ndarray


class CountingSpec(NamedTuple):
    """Counting configuration: ``post`` extracts postings from a batch of documents, each with ``counters`` counts.

    It may split them into a fixed number of parts, so that small keys take fewer bytes in the shuffle.
    ``expected_postings`` sets the number of buckets and does not affect the result.
    """

    post: Callable[[pa.RecordBatch], Iterable[Postings]]
    counters: int
    expected_postings: int

    @property
    def buckets(self) -> int:
        return max(math.ceil(self.expected_postings / POSTINGS_PER_BUCKET), 1)


PostingsWithTotals = Iterator[tuple[Postings, CorpusTotals]]


def map_with_corpus_totals(
    documents: DataFrame,
    counting: CountingSpec,
    map_fn: Callable[[PostingsWithTotals], Iterable[Columns]],
    schema: str,
    tasks: int | None = None,
) -> DataFrame:
    """Apply ``map_fn`` to the documents' postings and their corpus totals. Each posting is passed exactly once.

    Postings are several times larger than the stored texts, so the default number of ``tasks`` is scaled up to match.
    """
    tasks = tasks or get_task_count(documents, counting.buckets, per_partition=3)

    def process_partition(batches: Batches) -> Iterable[Columns]:
        return map_fn(
            chain.from_iterable(
                _aggregate_bucket(bucket)
                for _, bucket in iter_sorted_groups(batches, "target")
            )
        )

    parcel_schema = f"{parcels.parcel_schema(2 + counting.counters)}, kind int"
    packed_postings = map_batches(
        documents, partial(_partition_postings, counting), parcel_schema
    )
    partitioned = packed_postings.repartitionById(tasks, col("target"))
    return map_batches(
        partitioned.sortWithinPartitions("target", "kind", "layout"),
        process_partition,
        schema,
    )


def sum_over_postings(
    documents: DataFrame,
    counting: CountingSpec,
    metric_fn: Callable[[Postings, CorpusTotals], np.ndarray],
    names: Sequence[str],
) -> DataFrame:
    """Sum the non-negative integers that ``metric_fn`` computes per posting by ``doc_id``, into the columns ``names``.

    In a large corpus nearly every posting of a document is in a different task, so the values are also shuffled back
    in parcels. A document may have several output rows, each holding partial sums.
    """
    tasks = get_task_count(documents, counting.buckets)

    def pack_partial_sums(with_totals: PostingsWithTotals) -> Iterator[Columns]:
        for doc_ids, sums in _sum_by_document(
            (part.doc_ids, metric_fn(part, totals)) for part, totals in with_totals
        ):
            yield parcels.pack(doc_ids.view(np.uint64), tasks, doc_ids, sums.T)

    def merge_sums(batches: Batches) -> Iterator[Columns]:
        parts = (
            (doc_ids, np.column_stack(columns).view(np.int64))
            for doc_ids, columns in parcels.unpack(batches)
        )
        for doc_ids, sums in _sum_by_document(parts):
            yield doc_ids, *sums.T

    packed = map_with_corpus_totals(
        documents, counting, pack_partial_sums, parcels.parcel_schema(len(names)), tasks
    )
    schema = ", ".join(f"{name} bigint" for name in ("doc_id", *names))
    return map_batches(
        packed.repartitionById(tasks, col("target")).sortWithinPartitions("layout"),
        merge_sums,
        schema,
    )


def _partition_postings(
    counting: CountingSpec, documents: Batches
) -> Iterator[Columns]:
    posting_batches = map(counting.post, split_text_batches(documents))
    while buffer := _buffer_postings(posting_batches):
        while buffer:
            yield from _pack(buffer.pop(), counting.buckets)


def _buffer_postings(posting_batches: Iterator[Iterable[Postings]]) -> list[Postings]:
    """Concatenate corresponding parts of the next batches, up to about one bucket's size, to produce larger parcels."""
    buffer = []
    for parts in posting_batches:
        buffer.append(list(parts))
        if (
            sum(len(part.keys) for part in chain(*buffer)) * (1 + 1 / len(buffer))
            > POSTINGS_PER_BUCKET
        ):
            break
    return [
        Postings(*map(np.concatenate, zip(*matching_parts)))
        for matching_parts in zip(*buffer, strict=True)
    ]


def _pack(postings: Postings, num_buckets: int) -> Iterator[Columns]:
    def pack(part: Postings, kind: int) -> Columns:
        keys, families, doc_ids, counts = part
        packed = parcels.pack(
            np.where(families, families, keys),
            num_buckets,
            doc_ids,
            [keys, families, *counts.T],
        )
        return *packed, np.full(len(packed[0]), kind)

    is_shared = pd.Index(postings.identities()).duplicated(keep=False)
    shared = postings.take(np.flatnonzero(is_shared))
    postings = postings.take(np.flatnonzero(~is_shared))
    codes, sums = _sum_by_key(shared.identities(), shared.counts)
    yield pack(
        shared.take(np.unique(codes, return_index=True)[1])._replace(counts=sums), _SUMS
    )
    yield pack(postings, _LONE)
    yield pack(shared, _SUMMED)


def _unpack(batches: Batches) -> Iterator[Postings]:
    for doc_ids, (keys, families, *counts) in parcels.unpack(batches):
        yield Postings(
            keys, families, doc_ids, np.column_stack(counts).astype(np.int32)
        )


def _aggregate_bucket(bucket: Batches) -> PostingsWithTotals:
    buffered: dict[int, list[Postings]] = {_SUMS: [], _LONE: []}
    streamed: Iterable[Postings] = ()
    for (kind,), batches in iter_sorted_groups(bucket, "kind"):
        if kind == _SUMMED:
            streamed = _unpack(batches)
            break
        buffered[kind].extend(_unpack(batches))

    entries = (
        (part.identities(), part.families, part.counts)
        for part in (*buffered[_SUMS], *buffered[_LONE])
    )
    identities, families, counts = map(np.concatenate, zip(*entries))
    aggregates = [_sum_by_key(identities, counts), _sum_by_key(families, counts)]

    def get_totals(indices: np.ndarray | slice) -> CorpusTotals:
        return CorpusTotals(
            *(sums.take(codes[indices], axis=0) for codes, sums in aggregates)
        )

    offset = sum(len(part.keys) for part in buffered[_SUMS])
    shared_keys, shared_indices = np.unique(identities[:offset], return_index=True)
    for postings in buffered[_LONE]:
        yield postings, get_totals(slice(offset, offset := offset + len(postings.keys)))
    key_index = pd.Index(shared_keys)
    for postings in streamed:
        yield postings, get_totals(
            shared_indices[key_index.get_indexer(postings.identities())]
        )


def _sum_by_key(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each entry's index into the distinct keys, and the summed counts per distinct key."""
    codes, _ = pd.factorize(keys)
    return codes, np.column_stack(
        [np.bincount(codes, counter).astype(np.int64) for counter in counts.T]
    )


def _sum_by_document(
    parts: Iterable[tuple[np.ndarray, np.ndarray]],
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Sum rows of values by document id, flushing the partial sums once their count reaches half the bucket size."""

    def aggregate(
        chunks: list[tuple[np.ndarray, np.ndarray]],
    ) -> tuple[np.ndarray, np.ndarray]:
        doc_ids, values = map(np.concatenate, zip(*chunks))
        sums = pd.DataFrame(values).groupby(doc_ids).sum()
        return sums.index.to_numpy(), sums.to_numpy()

    buffer, rows_added = [], 0
    for part in parts:
        buffer.append(part)
        if 2 * (rows_added := rows_added + len(part[0])) >= POSTINGS_PER_BUCKET:
            buffer, rows_added = [aggregate(buffer)], 0
            if 2 * len(buffer[0][0]) >= POSTINGS_PER_BUCKET:
                yield buffer.pop()
    if buffer:
        yield aggregate(buffer)
