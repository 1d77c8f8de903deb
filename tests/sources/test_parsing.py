"""Tests for CSV and JSON parsing. All malformed lines and documents are synthetic."""

import os
from datetime import date

import pytest
from pyspark.sql.functions import col, map_contains_key, map_keys, size, to_json
from pyspark.sql.types import StructType

from tests.support import assert_rows, at, create_df, get_physical_plan
from varve.errors import MissingColumnsError
from varve.operators.records import RECORD, parse_records, parse_keyed_objects
from varve.sources.csv_lines import parse_csv_lines
from varve.sources.datasets import dataset_path, read_dataset, read_source
from varve.sources.deliveries import (
    read_csv_deliveries,
    read_json_deliveries,
    read_screener_csv,
)

CODE_NAME_SCHEMA = "code int, name string"


def test_rejects_malformed_csv_lines_with_reason(spark):
    raw_lines = [
        b"code,name",
        b'4.0,"a, ""b"""',
        b"",
        b"n/a,C\xf4te",
        b',""',
        b"1",
        b"1,a,b",
        b'1,"open',
        b'1,st"ray',
    ]
    lines_df = create_df(
        spark, "line_no int, raw_line binary", enumerate(raw_lines, start=1)
    )
    accepted_df, rejected_df = parse_csv_lines(
        lines_df, StructType.fromDDL(CODE_NAME_SCHEMA)
    )
    assert_rows(accepted_df, [(2, 4, 'a, "b"'), (4, None, "Côte"), (5, None, None)])
    assert_rows(
        rejected_df.select("line_no", "reason"),
        [
            (6, "wrong_field_count"),
            (7, "wrong_field_count"),
            (8, "misplaced_quote"),
            (9, "misplaced_quote"),
        ],
    )


def test_parses_long_csv_lines_without_truncation(spark):
    long_field = b'1,"' + b'a""' * 100_000 + b'"'
    many_fields = b'"a",' * 100_000
    lines_df = create_df(
        spark, "line_no int, raw_line binary", [(2, long_field), (3, many_fields)]
    )
    accepted_df, rejected_df = parse_csv_lines(
        lines_df, StructType.fromDDL(CODE_NAME_SCHEMA)
    )
    assert_rows(accepted_df, [(2, 1, 'a"' * 100_000)])
    assert_rows(rejected_df.select("line_no", "reason"), [(3, "wrong_field_count")])


def test_parse_records_requires_single_valid_json_object(spark):
    invalid_texts = [
        None,
        "",
        "null",
        "[{}]",
        '{"a": 1',
        '{"a": 1} x',
        "{}]",
        "{},0]",
        '{"a": NaN}',
        '{"a": 1,}',
        "{'a': 1}",
    ]
    cases = {
        " {\n} ": "{}",
        '{"a": 1, "A": "1", "a": {"b": 1, "b": 2}}': '{"A":"1","a":{"b":2}}',
    }
    cases |= dict.fromkeys(invalid_texts)
    parsed_df = parse_records(
        create_df(spark, "text string", [(text,) for text in cases]), col("text")
    )
    assert_rows(parsed_df.select("text", to_json(RECORD)), cases.items())


def test_record_is_parsed_once_when_referenced_multiple_times(spark, sample_data):
    parsed_df = parse_records(
        read_dataset(spark, sample_data, "profile_responses"), col("payload")
    )
    result_df = (
        parsed_df.where(size(RECORD) > 1)
        .where(map_contains_key(RECORD, "city"))
        .select(map_keys(RECORD))
    )
    assert get_physical_plan(result_df).count("parseJson") == 1


def test_keyed_objects_are_accepted_or_rejected_per_document(spark):
    texts = ['{"USD": {"digits": 2}, "JPY": {}}', "{}", '{"USD": {}, "JPY": 0}', "[]"]
    accepted_df, rejected_df = parse_keyed_objects(
        create_df(spark, "id int, text string", enumerate(texts)), "text"
    )
    assert_rows(accepted_df.select("id", size(RECORD)), [(0, 2), (1, 0)])
    assert_rows(
        rejected_df,
        [(2, texts[2], "member_not_an_object"), (3, texts[3], "not_a_json_object")],
    )


def test_delivery_readers_preserve_raw_bytes_and_modification_time(spark, tmp_path):
    for name, content in {
        "countries.csv": b"code,name\r\n1,C\xf4te\x85\n2,b",
        "signs.json": '"€"\n'.encode(),
    }.items():
        (tmp_path / name).write_bytes(content)
        os.utime(tmp_path / name, (0, at(2).timestamp()))
    assert_rows(
        read_csv_deliveries(spark, f"{tmp_path}/*.csv").drop("file_id"),
        [(1, at(2), b"code,name"), (2, at(2), b"1,C\xf4te\x85"), (3, at(2), b"2,b")],
    )
    assert_rows(
        read_json_deliveries(spark, f"{tmp_path}/signs.json").drop("file_id"),
        [(at(2), '"€"\n')],
    )


def test_reads_screener_csv_as_symbol_list(spark, tmp_path):
    csv_path = tmp_path / "screener.csv"
    day = date(2026, 3, 2)
    csv_path.write_text(
        'Volume,Symbol,Last Sale,Name,Market Cap\n7,NA,$1,"A, ""B""\nC",5e7\nn/a, AB ,$2,,\n'
    )
    assert_rows(
        read_screener_csv(spark, str(csv_path), "nyse", day).drop("line_id"),
        [
            ("nyse", day, "NA", 'A, "B"\nC', 5e7, 7, None, None),
            ("nyse", day, " AB ", *[None] * 5),
        ],
    )


def test_line_ids_follow_file_order_and_are_unique_across_feeds_and_dates(
    spark, tmp_path
):
    csv_path = tmp_path / "screener.csv"
    csv_path.write_text("Symbol\nB\nA\n")
    symbol_lists = [
        sorted(
            read_screener_csv(spark, str(csv_path), feed, date(2026, 3, day)).collect()
        )
        for feed in ("nyse", "amex")
        for day in (2, 3)
    ]
    assert all([row.symbol for row in rows] == ["B", "A"] for rows in symbol_lists)
    assert len({row.line_id for rows in symbol_lists for row in rows}) == 8


def test_read_source_raises_on_missing_columns(spark, sample_data):
    with pytest.raises(MissingColumnsError) as exc_info:
        read_source(
            spark, dataset_path(sample_data, "customer_snapshot"), "customer_changes"
        )
    assert exc_info.value.missing == ["change_id", "is_deleted", "arrived_at"]
