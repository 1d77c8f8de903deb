import zlib
from functools import cache
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
import zstandard
from hypothesis import example, given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, normalizers

from tests.llm.corpus import EDGE_CASE_TEXTS, create_documents_df, generate_text
from tests.support import JOB_FAILURES, assert_rows
from varve.llm import queries
from varve.llm.seekable import FrameReader, FrameWriter
from varve.llm.shared_files import CorruptFileError, complete_output
from varve.llm.token_files import read_token_files, write_token_files
from varve.llm.tokens import CachingEncoder, get_tokenizer_path

TEXT_FRAGMENTS = [
    " ",
    " ",
    "\n",
    "\t",
    " ",
    "\x85",
    "\x1c",
    " ",
    "a",
    "The",
    "'s",
    "'",
    "12",
    ".",
    "é",
    "́",
    "Σ",
]


@cache
def tokenizer(name: str = queries.FILE_TOKENIZER) -> Tokenizer:
    return Tokenizer.from_file(get_tokenizer_path(name))


@cache
def encoder(name: str) -> CachingEncoder:
    return CachingEncoder(tokenizer(name).to_str())


def expected_rows(rows: list[tuple], end_id: int = 2) -> list[tuple]:
    encoded = [
        tokenizer().encode(text or "", add_special_tokens=False).ids + [end_id]
        for _, text in rows
    ]
    offsets = accumulate(map(len, encoded), initial=0)
    return [
        (row[0], offset, len(ids), np.array(ids, "<u4").tobytes())
        for row, offset, ids in zip(rows, offsets, encoded)
    ]


@pytest.mark.parametrize("name", [queries.FILE_TOKENIZER, queries.PACKING_TOKENIZER])
@settings(deadline=None, database=None, max_examples=500)
@given(
    st.lists(
        st.none()
        | st.text()
        | st.lists(st.sampled_from([*TEXT_FRAGMENTS, "<|endoftext|>"])).map("".join),
        max_size=5,
    )
)
@example(EDGE_CASE_TEXTS)
def test_per_word_encoding_matches_full_text_encoding(name, texts):
    expected = [
        tokenizer(name).encode(text or "", add_special_tokens=False).ids + [7]
        for text in texts
    ]
    assert [
        ids.tolist() for ids in encoder(name).encode(pa.array(texts, pa.string()), 7)
    ] == expected


def test_prepend_normalizer_falls_back_to_full_text_encoding():
    prefix_tokenizer = Tokenizer.from_str(tokenizer().to_str())
    prefix_tokenizer.normalizer = normalizers.Prepend("^")
    [ids] = CachingEncoder(prefix_tokenizer.to_str()).encode(pa.array(["two words"]), 0)
    assert ids.tolist() == prefix_tokenizer.encode("two words").ids + [0]


@pytest.mark.parametrize("end_id", [2, 70_000])
def test_round_trip_preserves_all_rows_in_doc_id_order(spark, tmp_path, end_id):
    rows = [
        (None, "no id"),
        *enumerate(EDGE_CASE_TEXTS, -3),
        (20, "same"),
        (20, "same"),
        (20, "twin"),
        (21, generate_text(0, 200_000)),
    ]
    rows += [(doc_id, generate_text(doc_id, 30)) for doc_id in range(30, 90)]
    output_dir = str(tmp_path / "token ids")
    tokenizer_path = get_tokenizer_path(queries.FILE_TOKENIZER)
    manifest_df = write_token_files(
        create_documents_df(spark, rows[::-1]),
        output_dir,
        tokenizer_path,
        end_id,
        documents_per_file=4,
    )
    expected = expected_rows(rows, end_id)
    assert manifest_df.count() >= len(rows) / 4
    assert_rows(read_token_files(spark, output_dir), expected)
    assert_rows(
        read_token_files(spark, output_dir, [20, -3, 77, 1000]),
        [row for row in expected if row[0] in (-3, 20, 77)],
    )

    compressed = b"".join(
        file.read_bytes() for file in sorted(Path(output_dir).glob("*.zst"))
    )
    decompressed = (
        zstandard.ZstdDecompressor()
        .stream_reader(compressed, read_across_frames=True)
        .read()
    )
    ids = np.frombuffer(decompressed, "<u2" if end_id == 2 else "<u4")
    assert ids.astype("<u4").tobytes() == b"".join(row[3] for row in expected)


def test_checksum_fails_only_when_reading_corrupt_document(spark, tmp_path):
    rows = [(doc_id, generate_text(doc_id, 5)) for doc_id in range(40)]
    write_token_files(
        create_documents_df(spark, rows),
        str(tmp_path),
        get_tokenizer_path(queries.FILE_TOKENIZER),
        2,
    )
    first_file = min(tmp_path.glob("*.zst"))
    # Deliberately corrupt one token ID in the first document.
    content = bytearray(first_file.read_bytes())
    content[12] ^= 1
    first_file.write_bytes(content)
    assert_rows(
        read_token_files(spark, str(tmp_path), range(1, 40)), expected_rows(rows)[1:]
    )
    with pytest.raises(JOB_FAILURES, match="fails its checksum"):
        read_token_files(spark, str(tmp_path), [0]).collect()


@pytest.mark.parametrize("kept", [slice(0, 3), slice(0, -1), slice(1, None)])
def test_rejects_truncated_file(kept):
    output = pa.BufferOutputStream()
    writer = FrameWriter(output, 2, 1)
    writer.add(1, np.arange(5))
    writer.finish()
    with pytest.raises(CorruptFileError):
        FrameReader(pa.BufferReader(output.getvalue().to_pybytes()[kept]))


def test_empty_input_writes_no_token_files_and_overwrite_is_rejected(spark, tmp_path):
    args = (
        create_documents_df(spark, []),
        str(tmp_path),
        get_tokenizer_path(queries.FILE_TOKENIZER),
        2,
    )
    assert (
        write_token_files(*args).count()
        == read_token_files(spark, str(tmp_path)).count()
        == 0
    )
    with pytest.raises(FileExistsError):
        write_token_files(*args)


def test_failed_write_leaves_no_partial_file(tmp_path):
    with pytest.raises(ZeroDivisionError), complete_output(
        f"file:{tmp_path}/part"
    ) as output:
        output.write(bytes(1 // 0))
    assert not list(tmp_path.iterdir())


def test_round_trip_query_matches_tokenizer_output(spark, sample_data):
    table = pq.read_table(f"{sample_data}/documents.parquet").sort_by("doc_id")
    expected = expected_rows(
        list(zip(table["doc_id"].to_pylist(), table["text"].to_pylist()))
    )
    assert_rows(
        queries.token_file_round_trip(spark, sample_data),
        [(*row[:3], zlib.crc32(row[3])) for row in expected],
    )
