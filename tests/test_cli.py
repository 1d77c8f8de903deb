"""End-to-end CLI tests, from source files to tables. All input data is synthetic."""

import os
import subprocess
import sys
from pathlib import Path

import pytest

import varve
from tests.support import assert_rows
from varve.cli import main
from varve.queries import QUERIES
from varve.sources.datasets import dataset_path, read_dataset, register_dataset
from varve.storage.lakehouse import BRONZE


@pytest.fixture
def run(lake):
    def run_cli(line: str, *args: str) -> None:
        main(
            [
                "--base",
                lake.base,
                "--prefix",
                lake.prefix,
                "--run-time",
                "2026-03-01T17:00",
                *line.split(),
                *args,
            ]
        )

    return run_cli


def test_list_shows_every_query_with_description(capsys):
    main(["list"])
    descriptions = dict(
        line.split(": ", 1) for line in capsys.readouterr().out.splitlines()
    )
    assert list(descriptions) == list(QUERIES)
    assert all(description.endswith(".") for description in descriptions.values())


@pytest.mark.parametrize(
    "line", ["", "list then bootstrap", "list then query no_such_query folder"]
)
def test_invalid_command_line_runs_no_commands(capsys, line):
    with pytest.raises(SystemExit):
        main(line.split())
    assert capsys.readouterr().out == ""


def test_query_writes_full_result(spark, sample_data, tmp_path):
    main(["query", "screen_listings", sample_data, "--out", f"{tmp_path}/verdicts"])
    assert_rows(
        spark.read.parquet(f"{tmp_path}/verdicts"),
        QUERIES["screen_listings"](spark, sample_data),
    )


def test_loads_master_data_files_into_gold_and_dimension_tables(run, tmp_path, capsys):
    (tmp_path / "countries.csv").write_text("header\nAX,AXA,7,Axia,Axia\n")
    (tmp_path / "currencies.json").write_text('{"XTS": {"name": "Tester"}}')
    run(
        f"bootstrap then countries {tmp_path}/countries.csv then currencies {tmp_path}/currencies.json then sql",
        "SELECT country_key || country_name FROM {gold_db}.gold_country_iso_profiles "
        "UNION ALL SELECT currency_key || currency_name FROM {silver_db}.dim_currency",
    )
    output = capsys.readouterr().out
    assert "0007Axia" in output and "0001Tester" in output


def test_tables_persist_across_processes(run, lake, tmp_path):
    (tmp_path / "first.json").write_text('{"XTS": {"name": "Tester"}}')
    (tmp_path / "second.json").write_text('{"XXX": {"name": "Other"}}')
    run(f"bootstrap then currencies {tmp_path}/first.json")
    line = f"-m varve --base {lake.base} bootstrap then currencies {tmp_path}/second.json then sql"
    statement = "SELECT currency_key || currency_name FROM {silver_db}.dim_currency"
    environment = os.environ | {"PYTHONPATH": str(Path(varve.__file__).parents[1])}
    output = subprocess.check_output(
        [sys.executable, *line.split(), statement],
        cwd=tmp_path,
        env=environment,
        timeout=300,
    )
    assert b"0001Tester" in output and b"0002Other" in output


def test_companies_command_provides_surrogate_keys_for_fact_table(run, lake, tmp_path):
    (tmp_path / "countries.csv").write_text("header\nAX,AXA,7,Republic of Axia,Axia\n")
    (tmp_path / "members.csv").write_text("Symbol\nAB\n")
    (tmp_path / "AB.json").write_text(
        '{"marketCap": 12, "longName": "Ash", "exchange": "X", "country": "Axia"}'
    )
    run(
        f"bootstrap then countries {tmp_path}/countries.csv then symbol-list amex {tmp_path}/members.csv "
        f"then fetch {tmp_path.as_uri()}/{{symbol}}.json --pause 0 then profiles amex then companies "
        "then publish-profiles then compact bronze_db.profile_fetch_log"
    )
    join_sql = "{gold_db}.fact_company_daily JOIN {gold_db}.company_directory USING (company_key, market_cap)"
    assert_rows(
        lake.sql(f"SELECT company_key, exchange_code, country_name FROM {join_sql}"),
        [(1, "X", "Republic of Axia")],
    )


def test_fetches_profiles_for_screener_symbols_and_publishes_to_gold(
    run, lake, tmp_path
):
    (tmp_path / "members.csv").write_text("Symbol\nAB.C\n")
    (tmp_path / "AB-C.json").write_text('{"marketCap": 12}')
    run(
        f"bootstrap then symbol-list sp500 {tmp_path}/members.csv "
        f"then fetch {tmp_path.as_uri()}/{{symbol}}.json --pause 0 --tasks 1 then profiles sp500 then publish-profiles "
        f"then load-landing {lake.landing('sp500_profiles').path} silver_db copy --partition-by ingest_date"
    )
    for table in (
        "{bronze_db}.bronze_sp500_profiles",
        "{silver_db}.copy",
        "{gold_db}.fact_company_daily",
    ):
        actual_df = lake.sql(
            f"SELECT symbol, market_cap, string(ingest_date) FROM {table}"
        )
        assert_rows(actual_df, [("AB-C", 12, "2026-03-02")])
    assert_rows(
        lake.sql("SELECT symbol, market_cap FROM {silver_db}.silver_profiles"),
        [("AB-C", 12)],
    )


def test_initial_loads_populate_empty_dimensions(run, lake, sample_data):
    register_dataset(lake.table(BRONZE, "updates"), sample_data, "company_updates")
    run(
        "bootstrap then load-history bronze_db.updates gold_db.dim_company --keys company_symbol exchange_key "
        f"then merge-customers {dataset_path(sample_data, 'customer_snapshot')}"
    )
    assert_rows(
        lake.sql("SELECT DISTINCT string(effective_date) FROM {gold_db}.dim_company"),
        [("2026-03-02",)],
    )
    assert_rows(
        lake.sql("SELECT DISTINCT is_current FROM {silver_db}.dim_customer"), [(True,)]
    )


def test_stream_and_backfill_write_same_responses(
    spark, run, lake, sample_data, tmp_path
):
    read_dataset(spark, sample_data, "profile_responses").write.parquet(
        f"{tmp_path}/log"
    )
    run(f"stream responses_to_bronze {tmp_path}/log then backfill {tmp_path}/log")
    streamed_df = lake.sql(
        "SELECT response_id FROM {bronze_db}.bronze_usable_responses UNION ALL "
        "SELECT response_id FROM {bronze_db}.bronze_unusable_responses WHERE reason != 'failed' AND payload IS NOT NULL"
    )
    assert_rows(
        lake.sql("SELECT response_id FROM {bronze_db}.bronze_responses"), streamed_df
    )
