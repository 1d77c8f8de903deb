"""WARC tests. All pages and archives are synthetic, and some are deliberately corrupt."""

import gzip
import hashlib
import io
import zlib
from datetime import UTC, datetime

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col

from tests.llm.corpus import with_conflicting_columns
from tests.support import JOB_FAILURES, assert_rows, create_df
from varve.llm import queries, warc, warc_records
from varve.llm.corpus import COLUMNS
from varve.llm.shared_files import CorruptFileError

CAPTURED_AT = datetime(2026, 3, 1, tzinfo=UTC)
RESPONSE_RECORD = warc_records.serialize_record(
    "urn:one", "http://a.org/", "2026-03-01T00:00:00Z", b"<p>one</p>", None
)
WARCINFO_RECORD = b"WARC/1.0\r\nwarc-type: warcinfo\r\nX-Note: folded\r\n line\r\ncontent-length: 4\r\n\r\ninfo\r\n\r\n"


def test_pages_round_trip_through_write_normalize_and_read(spark, tmp_path):
    large = "é" * 500
    small = "x" * 999
    warc_like = "\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n"
    rows = [
        (1, large, 7),
        (7, large, None),
        (7, large, None),
        (-3, large, 7),
        (None, large, 7),
        (4, small, None),
    ]
    rows += [
        (5, small, None),
        (8, None, None),
        (9, "", None),
        (10, warc_like, None),
        (11, "long " * 1_000_000, None),
    ]
    page_urls = [
        None,
        "http://a.org/é\r\nWARC-Type: forged",
        *(f"http://a.org/{i}" for i in range(9)),
    ]
    pages_df = create_df(
        spark,
        COLUMNS["pages"],
        [(row[0], url, row[1]) for row, url in zip(rows, page_urls)],
    ).coalesce(2)
    archives_df = warc.write_archives(
        with_conflicting_columns(pages_df),
        str(tmp_path / "whole"),
        CAPTURED_AT,
        bytes_per_file=3000,
    )
    for path in (tmp_path / "whole").iterdir():
        decompressor = zlib.decompressobj(31)
        assert (
            decompressor.decompress(path.read_bytes()).startswith(b"WARC/1.1")
            and not decompressor.unused_data
        )

    output_dir = str(tmp_path / "seekable")
    records_df = warc.read_records(
        warc.normalize_archives(archives_df, output_dir), output_dir
    )
    page_ids = (warc.page_id(col(name)) for name in ("record_id", "refers_to"))
    expected = [
        (
            page_id,
            original_id,
            "revisit" if original_id else "response",
            len(payload),
            hashlib.sha1(payload).hexdigest(),
        )
        + (None if original_id else payload,)
        for page_id, html, original_id in rows
        for payload in [(html or "").encode()]
    ]
    assert archives_df.count() > 2
    assert_rows(
        records_df.select(
            *page_ids, "record_type", "payload_bytes", "payload_digest", "payload"
        ),
        expected,
    )


def test_normalizes_external_archives_losslessly_to_one_indexed_gzip_member_per_record(
    spark, tmp_path
):
    warc_bytes = WARCINFO_RECORD + RESPONSE_RECORD * 2
    for name, content in [
        ("a b", gzip.compress(warc_bytes)),
        ("c", gzip.compress(warc_bytes[:50]) + gzip.compress(warc_bytes[50:])),
    ]:
        (tmp_path / "in" / name).mkdir(parents=True)
        (tmp_path / "in" / name / "crawl.warc.gz").write_bytes(content)
    output_dir = tmp_path / "out"
    index_df = warc.normalize_archives(
        warc.list_archives(spark, f"{tmp_path}/in/*/*.gz"), str(output_dir)
    )
    entries = index_df.orderBy("file", "offset").collect()
    members = [
        (output_dir / entry.file).read_bytes()[entry.offset :][: entry.length]
        for entry in entries
    ]
    assert [gzip.decompress(member) for member in members] == [
        WARCINFO_RECORD,
        RESPONSE_RECORD,
        RESPONSE_RECORD,
    ] * 2
    assert [gzip.decompress(path.read_bytes()) for path in output_dir.glob("*.gz")] == [
        warc_bytes
    ] * 2
    warcinfo_df = warc.read_records(
        index_df.where("record_type = 'warcinfo'"), str(output_dir)
    )
    assert_rows(warcinfo_df.select("payload"), [(b"info",)] * 2)


@pytest.mark.parametrize(
    "content",
    [
        gzip.compress(RESPONSE_RECORD)[:-12],
        *map(gzip.compress, [RESPONSE_RECORD[:-9], WARCINFO_RECORD[:30], b"text"]),
    ],
    ids=len,
)
def test_corrupt_archive_fails_job_and_leaves_no_output(spark, tmp_path, content):
    (tmp_path / "broken.warc.gz").write_bytes(content)
    with pytest.raises(JOB_FAILURES, match="DamagedFileError|EOFError"):
        warc.normalize_archives(
            warc.list_archives(spark, f"{tmp_path}/*.gz"), str(tmp_path / "out")
        )
    assert not list((tmp_path / "out").iterdir())


def test_modified_payload_fails_digest_check():
    with pytest.raises(CorruptFileError, match="digest"):
        warc_records.read_capture(
            io.BytesIO(RESPONSE_RECORD.replace(b">one<", b">two<"))
        )


def test_empty_input_produces_no_records(spark, tmp_path):
    archives_df = warc.write_archives(
        create_df(spark, COLUMNS["pages"], []), str(tmp_path / "whole"), CAPTURED_AT
    )
    output_dir = str(tmp_path / "seekable")
    assert (
        warc.read_records(
            warc.normalize_archives(archives_df, output_dir), output_dir
        ).collect()
        == []
    )


def test_round_trip_query_returns_every_page(spark, sample_data):
    pages = pq.read_table(f"{sample_data}/pages.parquet").to_pylist()
    actual_df = queries.archive_round_trip(spark, sample_data).select(
        "page_id", "payload_digest"
    )
    assert_rows(
        actual_df,
        [
            (page["page_id"], hashlib.sha1(page["html"].encode()).hexdigest())
            for page in pages
        ],
    )
