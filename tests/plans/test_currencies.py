"""Tests for the currency pipeline. All currencies and malformed files are synthetic."""

import json
import os
from pathlib import Path

import pytest

from tests.support import assert_rows, at
from varve.errors import MissingTableError
from varve.plans.currencies import jobs
from varve.plans.layers.bootstrap import bootstrap


def deliver(directory: Path, day: float, content: object) -> str:
    path = directory / f"currencies_{day}.json"
    path.write_text(json.dumps(content))
    os.utime(path, (0, at(day).timestamp()))
    return str(path)


def test_bronze_preserves_all_attributes_and_rejects_malformed_files(lake, tmp_path):
    with pytest.raises(MissingTableError, match="bronze_currency_profiles"):
        jobs.load_currency_dimension(lake, at(15))
    deliver(tmp_path, 2, {"XTS": {"name": "Tester", "digits": "02", "rounding": 0.05}})
    deliver(tmp_path, 3, {"XTS": {}, "XXX": 1})
    for _ in range(2):
        bronze_table = jobs.ingest_currencies(lake, str(tmp_path))
    assert_rows(
        bronze_table.read().select("currency_code", "digits", "attributes"),
        [("XTS", 2, {"name": "Tester", "digits": "02", "rounding": "0.05"})],
    )
    assert_rows(
        jobs.rejected_files_table(lake).read().select("reason"),
        [("member_not_an_object",)],
    )
    with pytest.raises(MissingTableError, match="dim_currency"):
        jobs.load_currency_dimension(lake, at(15))


def test_dimension_load_adds_keyed_version_per_newer_entry_and_is_idempotent(
    spark, lake, tmp_path
):
    bootstrap(spark, lake.base, lake.prefix)
    jobs.ingest_currencies(
        lake, deliver(tmp_path, 2, {"XXX": {"name": "None"}, "XTS": {"name": "Old"}})
    )
    jobs.load_currency_dimension(lake, at(10))
    jobs.ingest_currencies(
        lake,
        deliver(
            tmp_path, 3, {"XXX": {"name": "n" * 31}, "XTS": {"name": "New"}, "XUA": {}}
        ),
    )
    jobs.load_currency_dimension(lake, at(11))
    dimension_df = jobs.load_currency_dimension(lake, at(12)).read()
    assert_rows(
        dimension_df.drop("created_at", "updated_at"),
        [
            ("0001", "Old", "XTS", False, at(10), at(11)),
            ("0002", "None", "XXX", True, at(10), None),
            ("0003", "New", "XTS", True, at(11), None),
        ],
    )
    assert_rows(
        jobs.rejected_entries_table(lake).read().select("currency_code", "reason"),
        [("XXX", "currency_name_too_long"), ("XUA", "missing_name")],
    )


def test_corrected_delivery_clears_rejects_for_its_date(lake, tmp_path):
    for content, expected_reject_count in [([], 1), ({}, 0)]:
        jobs.ingest_currencies(lake, deliver(tmp_path, 2, content))
        assert jobs.rejected_files_table(lake).read().count() == expected_reject_count
