"""WARC archives: write pages, make whole-file gzip archives seekable, and read records by offset.

An archive compressed as a single gzip stream is not splittable: one task must read it from the start.
``normalize_archives`` does that once, rewriting each record as its own gzip member and recording the offsets in a
sidecar index that Spark reads as a table. Any subset of records can then be read in parallel.
"""

import gzip
import hashlib
import io
import json
import posixpath
import zlib
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from itertools import chain, count, groupby
from operator import itemgetter
from typing import BinaryIO

from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    lit,
    regexp_extract,
    replace,
    sha2,
    url_decode,
    when,
)

from varve.llm import warc_records
from varve.llm.shared_files import (
    CorruptFileError,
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
    get_task_count,
    iter_text_ranges,
)
from varve.llm.warc_records import RECORD_END, RecordHeader
from varve.operators.joins import lookup
from varve.storage import files
from varve.storage.scratch import materialize

INDEX_SUFFIX = ".index.jsonl"
_INDEX_SCHEMA = """
    file string, offset bigint, length bigint, block_bytes bigint, record_id string, record_type string, url string
"""
_CAPTURES_SCHEMA = """
    record_id string, record_type string, url string, refers_to string,
    payload_bytes bigint, payload_digest string, payload binary
"""
_PAGE_RECORD_PREFIX = "urn:page:"
# Tells zlib to wrap a stream as a gzip member.
_GZIP_WBITS = 16 + zlib.MAX_WBITS
_COPY_BUFFER_BYTES = 2**20
# Target number of compressed bytes per read task.
_READ_RANGE_BYTES = 2**22


def page_id(record_id: Column) -> Column:
    """Extract the page id from a record id generated by ``write_archives``; null for any other record."""
    return regexp_extract(record_id, f"^{_PAGE_RECORD_PREFIX}(-?[0-9]+):", 1).try_cast(
        "bigint"
    )


def write_archives(
    pages: DataFrame,
    folder: str,
    captured_at: datetime,
    min_revisit_bytes: int = 1000,
    bytes_per_file: int = 2**30,
    compression_level: int = 1,
) -> DataFrame:
    """Write one record per row (``page_id``, ``url``, ``html``) to whole-file gzip archives and return each ``path``.

    The payload is the UTF-8 encoded HTML, or empty if null. Identical payloads of at least ``min_revisit_bytes`` are
    deduplicated: the page with the largest id is written as a response and the others as revisits of it. Rows tied
    for that id are all responses, and a null id sorts lowest. A null URL is written as ``about:blank``. Each page is
    one record regardless of length, extra columns are ignored, and empty input produces no archives.

    The folder must be new or empty. A lost task may leave complete orphan archives that the result doesn't list.
    """
    folder = create_output_folder(pages.sparkSession, folder)
    date = f"{captured_at.astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"

    def write_partition(batches: Batches) -> Iterator[Columns]:
        chunks = (
            batch[row_range]
            for batch in batches
            for row_range in iter_text_ranges(batch["payload"])
        )
        records = (
            warc_records.serialize_record(date=date, **row)
            for chunk in chunks
            for row in chunk.to_pylist()
        )
        task = TaskContext.get()
        for file_index, first_record in zip(count(), records):
            # Row order may differ between task attempts, so attempts must not share file names.
            path = f"{folder}/pages-{task.partitionId():06}-{file_index:04}-{task.taskAttemptId()}.warc.gz"
            with complete_output(path) as output:
                _write_gzip_member(
                    output,
                    _take_until_size(chain([first_record], records), bytes_per_file),
                    compression_level,
                )
            yield ([path],)

    return materialize(
        map_batches(
            _build_page_records(pages, min_revisit_bytes),
            write_partition,
            "path string",
        )
    )


def _build_page_records(pages: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """Build the record fields for each page, setting ``refers_to`` on revisits.

    Only digests are aggregated and only duplicates are joined back, so most payloads avoid a shuffle.
    """

    def build_record_id(id_col: str) -> Column:
        return concat(
            lit(_PAGE_RECORD_PREFIX),
            coalesce(col(id_col).cast("string"), lit("")),
            lit(":"),
            "digest",
        )

    payload = coalesce("html", lit("")).cast("binary")
    payloads = pages.select(
        "page_id", "url", payload.alias("payload"), sha2(payload, 256).alias("digest")
    )
    originals = materialize(
        payloads.where(F.length("payload") >= min_revisit_bytes)
        .groupBy("digest")
        .agg(F.max("page_id").alias("original"), F.count("*").alias("pages"))
        .where((col("pages") > 1) & col("original").isNotNull())
    )
    is_revisit = col("original").isNotNull() & ~col("original").eqNullSafe(
        col("page_id")
    )
    return lookup(payloads, originals, ["digest"]).select(
        build_record_id("page_id").alias("record_id"),
        "url",
        "payload",
        when(is_revisit, build_record_id("original")).alias("refers_to"),
    )


def list_archives(spark: SparkSession, pattern: str) -> DataFrame:
    """Return the ``path`` of each file in a folder or matching a glob pattern."""
    archives = spark.read.format("binaryFile").load(pattern)
    return archives.select(
        url_decode(replace("_metadata.file_path", lit("+"), lit("%2B"))).alias("path")
    )


def normalize_archives(
    archives: DataFrame, folder: str, compression_level: int = 4
) -> DataFrame:
    """Rewrite the gzip archive at each ``path`` with one member per record and a sidecar index; see ``read_index``.

    Each archive is decompressed once, as a stream, so neither an archive nor a record has to fit in memory. Headers
    and content are preserved byte for byte, regardless of record type or input member boundaries. A truncated or
    malformed archive fails the job. Null paths are skipped and repeated paths are deduplicated. The folder must be
    new or empty. Task retries write the same bytes to the same paths.
    """
    spark = archives.sparkSession
    folder = create_output_folder(spark, folder)

    def normalize_partition(batches: Batches) -> Iterator[Columns]:
        for batch in batches:
            yield (
                [
                    _normalize_archive(path, folder, compression_level)
                    for path in batch["path"].to_pylist()
                ],
            )

    paths = repartition_files(archives.select("path").dropna().distinct())
    map_batches(paths, normalize_partition, "file string").write.format("noop").mode(
        "overwrite"
    ).save()
    return read_index(spark, folder)


def _normalize_archive(path: str, folder: str, compression_level: int) -> str:
    # The hash prefix avoids collisions between archives with the same name in different folders.
    name = f"{hashlib.sha1(path.encode()).hexdigest()[:12]}-{posixpath.basename(path)}"
    with (
        open_input(path) as source,
        io.BufferedReader(
            gzip.GzipFile(fileobj=source), _COPY_BUFFER_BYTES
        ) as decompressed,
        complete_output(f"{folder}/{name}{INDEX_SUFFIX}") as index,
        complete_output(f"{folder}/{name}") as archive,
    ):
        offset = 0
        while header := warc_records.read_header(decompressed):
            length = _write_gzip_member(
                archive, _iter_record_parts(header, decompressed), compression_level
            )
            entry = {
                "file": name,
                "offset": offset,
                "length": length,
                "block_bytes": header.block_bytes,
                "record_id": header.fields.get("warc-record-id", "").strip("<>"),
                "record_type": header.fields.get("warc-type"),
                "url": header.fields.get("warc-target-uri"),
            }
            index.write(json.dumps(entry).encode() + b"\n")
            offset += length
    return name


def read_index(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per normalized record: its ``file``, gzip member ``offset`` and ``length``, id, type and URL."""
    return spark.read.schema(_INDEX_SCHEMA).json(
        folder, pathGlobFilter=f"*{INDEX_SUFFIX}", mode="FAILFAST"
    )


def read_records(index: DataFrame, folder: str) -> DataFrame:
    """Read the records listed in ``index`` as ``warc_records.Capture`` rows. No other records are decompressed."""
    folder = files.qualify_path(index.sparkSession, folder)

    def read_partition(batches: Batches) -> Iterator[Columns]:
        for batch in batches:
            for row_range in iter_size_ranges(batch["block_bytes"].to_numpy()):
                for name, entries in groupby(
                    batch[row_range].to_pylist(), itemgetter("file")
                ):
                    with open_input(f"{folder}/{name}") as source:
                        members = [
                            source.read_at(entry["length"], entry["offset"])
                            for entry in entries
                        ]
                    yield zip(
                        *(
                            warc_records.read_capture(
                                io.BytesIO(gzip.decompress(member))
                            )
                            for member in members
                        )
                    )

    locations = index.select("file", "offset", "length", "block_bytes")
    # Index rows are tiny compared to the records they reference, so base the task count on the bytes to be read.
    n_ranges = (locations.agg(F.sum("length")).first()[0] or 0) // _READ_RANGE_BYTES + 1
    n_tasks = get_task_count(index, n_ranges)
    sorted_locations = locations.repartitionByRange(
        n_tasks, "file", "offset"
    ).sortWithinPartitions("file", "offset")
    return map_batches(sorted_locations, read_partition, _CAPTURES_SCHEMA)


def _iter_record_parts(header: RecordHeader, stream: BinaryIO) -> Iterator[bytes]:
    yield header.raw
    remaining_bytes = header.block_bytes
    while remaining_bytes:
        if not (chunk := stream.read(min(remaining_bytes, _COPY_BUFFER_BYTES))):
            raise CorruptFileError("an archive ends inside a record")
        remaining_bytes -= len(chunk)
        yield chunk
    yield RECORD_END


def _write_gzip_member(
    output: BinaryIO, chunks: Iterable[bytes], compression_level: int
) -> int:
    """Write the chunks as one gzip member and return its compressed length."""
    compressor = zlib.compressobj(compression_level, wbits=_GZIP_WBITS)
    return sum(
        output.write(compressor.compress(chunk)) for chunk in chunks
    ) + output.write(compressor.flush())


def _take_until_size(records: Iterator[bytes], size: int) -> Iterator[bytes]:
    for record in records:
        yield record
        if (size := size - len(record)) <= 0:
            return
