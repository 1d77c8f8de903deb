"""Tests for the country pipeline. All countries and malformed lines are synthetic."""

import logging
import os
from datetime import date
from pathlib import Path

import pytest

from tests.support import assert_rows, at
from varve.errors import MissingTableError
from varve.plans.countries import jobs


def deliver(directory: Path, day: float, *lines: str) -> str:
    path = directory / f"countries_{day}.csv"
    path.write_text(
        "\n".join(["iso2,iso3,iso_num,country,country_common", *lines]),
        encoding="latin-1",
    )
    os.utime(path, (0, at(day).timestamp()))
    return str(path)


@pytest.mark.parametrize(
    "stage", [jobs.promote_to_silver, jobs.publish_to_gold, jobs.build_country_history]
)
def test_stage_raises_when_source_table_is_missing(lake, stage):
    with pytest.raises(MissingTableError):
        stage(lake)


def test_redelivery_overwrites_only_its_partition_in_every_layer(
    lake, tmp_path, caplog
):
    deliver(tmp_path, 2, "AX,AXA,7,Axia,", "AX,AXA,7,Axia,", "BX,cut short")
    deliver(tmp_path, 3, "AX,AXA,7,Misspelt,")
    with caplog.at_level(logging.INFO, "varve"):
        jobs.run_country_pipeline(lake, str(tmp_path), "first")
    assert "3 bronze rows, 2 after removing repeats" in caplog.text
    assert "published 2 silver rows" in caplog.text
    initial_files = set(jobs.gold_table(lake).read().inputFiles())

    jobs.run_country_pipeline(lake, deliver(tmp_path, 3.5, "AX,AXA,7,Axía,"), "second")
    gold_df = jobs.gold_table(lake).read()
    assert_rows(
        gold_df.select("country_key", "country_name", "ingest_date"),
        [("0007", "Axia", date(2026, 3, 2)), ("0007", "Axía", date(2026, 3, 3))],
    )
    assert len(initial_files & set(gold_df.inputFiles())) == 1
    assert_rows(
        jobs.rejects_table(lake).read().select("line_no", "raw_line"),
        [(4, b"BX,cut short")],
    )


def test_failed_stage_stops_pipeline_and_restart_skips_completed_stages(
    lake, tmp_path, monkeypatch
):
    def failing_stage(*_):
        raise OSError("broken on purpose")

    source_path = deliver(tmp_path, 2, "AX,AXA,7,Axia,")
    with monkeypatch.context() as patch, pytest.raises(
        OSError, match="broken on purpose"
    ):
        patch.setattr(jobs, "promote_to_silver", failing_stage)
        jobs.run_country_pipeline(lake, source_path, "load")
    assert not jobs.gold_table(lake).exists()

    monkeypatch.setattr(jobs, "land_deliveries", failing_stage)
    monkeypatch.setattr(jobs, "load_bronze", failing_stage)
    jobs.run_country_pipeline(lake, source_path, "load")
    assert_rows(jobs.gold_table(lake).read().select("country_name"), [("Axia",)])


def test_corrected_delivery_clears_rejects_for_its_date(lake, tmp_path):
    for day in (2, 3):
        jobs.ingest_countries(lake, deliver(tmp_path, day, "BX,cut short"))
    jobs.ingest_countries(lake, deliver(tmp_path, 3, "BX,BXA,8,Bxia,"))
    assert_rows(
        jobs.rejects_table(lake).read().select("ingest_date"), [(date(2026, 3, 2),)]
    )
