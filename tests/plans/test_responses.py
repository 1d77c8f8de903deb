"""These tests use a fake service and synthetic responses."""

import json
import logging
from datetime import date

import pytest

from tests.awkward_data import write_datasets
from tests.support import assert_rows, at, create_dataset_df, run_sql
from varve.errors import MissingColumnsError
from varve.plans.responses import extracts, jobs, reports
from varve.sources.datasets import dataset_path, read_dataset
from varve.sources.service import FetchPolicy, Response

MONDAY = date(2026, 3, 2)
TUESDAY = date(2026, 3, 3)
VALID_PROFILE = {
    "market_cap": 1e9,
    "volume": 20_000,
    "sector": "Energy",
    "industry": "Oil",
}


def write_source_files(
    directory, feed: str, records: list[tuple[date, str, dict]]
) -> list[str]:
    """Write a symbol list row and a response for each (day, symbol, profile) and return both dataset paths."""
    symbol_rows, responses = [], []
    for row_id, (day, symbol, profile) in enumerate(records):
        request = {"feed": feed, "symbol": symbol}
        response = {"fetched_at": at(2), "payload": json.dumps(profile)}
        symbol_rows.append(
            request | VALID_PROFILE | {"line_id": row_id, "list_date": day}
        )
        responses.append(request | response | {"response_id": row_id, "run_date": day})
    data_dir = write_datasets(
        directory, {"symbol_lists": symbol_rows, "profile_responses": responses}
    )
    return [
        dataset_path(data_dir, name) for name in ("symbol_lists", "profile_responses")
    ]


def test_nasdaq_stores_all_fields_cleaned_and_reloads_only_selected_days(
    lake, tmp_path
):
    profile = {
        "marketCap": "12",
        "trailingPE": "Infinity",
        "fax": "inf",
        "rare": {"a": 1},
        "beta": "1.5",
        "eps": "-inf",
    }
    initial_paths = write_source_files(
        tmp_path, "nasdaq", [(MONDAY, "AB", profile), (TUESDAY, "AB", profile)]
    )
    extracts.ingest_profiles(lake, extracts.NASDAQ, *initial_paths)
    corrected_paths = write_source_files(
        tmp_path,
        "nasdaq",
        [(day, "inf", {"marketCap": "n/a", "new": 7}) for day in (MONDAY, TUESDAY)],
    )
    bronze_df = extracts.ingest_profiles(
        lake, extracts.NASDAQ, *corrected_paths, days=[TUESDAY]
    ).read()
    assert_rows(
        bronze_df.select(
            "ingest_date",
            "symbol",
            "market_cap",
            "trailing_pe",
            "fax",
            "rare",
            "beta",
            "eps",
            "new",
        ),
        [
            (MONDAY, "AB", 12.0, None, None, '{"a":1}', 1.5, None, None),
            (TUESDAY, "inf", *[None] * 6, 7.0),
        ],
    )
    expected_record = dict.fromkeys(["trailingPE", "fax", "eps"]) | {
        "marketCap": "12",
        "rare": '{"a":1}',
        "beta": "1.5",
    }
    assert_rows(
        bronze_df.selectExpr("CAST(record AS map<string, string>)"),
        [(expected_record,), ({"marketCap": "n/a", "new": "7"},)],
    )
    assert lake.landing("nasdaq_profiles").names() == [
        f"nasdaq_profiles_2026030{day}.parquet" for day in (2, 3)
    ]


@pytest.mark.parametrize("days", [None, [TUESDAY]])
def test_reloading_day_without_profiles_clears_it_from_landing_and_bronze(
    lake, tmp_path, days
):
    initial_paths = write_source_files(
        tmp_path, "nasdaq", [(day, "AB", {"marketCap": 1}) for day in (MONDAY, TUESDAY)]
    )
    initial_files = (
        extracts.ingest_profiles(lake, extracts.NASDAQ, *initial_paths)
        .read()
        .inputFiles()
    )
    corrected_paths = write_source_files(
        tmp_path, "nasdaq", [(TUESDAY, "AB", {"marketCap": 0})]
    )
    bronze_df = extracts.ingest_profiles(
        lake, extracts.NASDAQ, *corrected_paths, days=days
    ).read()
    for df in (bronze_df, lake.landing("nasdaq_profiles").read()):
        assert_rows(df.select("ingest_date"), [(MONDAY,)])
    assert {path for path in initial_files if str(MONDAY) in path} <= set(
        bronze_df.inputFiles()
    )


def test_nyse_records_removed_symbols_and_logs_profile_count(lake, tmp_path, caplog):
    paths = write_source_files(
        tmp_path, "nyse", [(MONDAY, "AB", {"rare": 1}), (MONDAY, "AB^C", {})]
    )
    with caplog.at_level(logging.INFO, "varve"):
        profiles_df = extracts.land_profiles(lake, extracts.NYSE, *paths)
    assert_rows(
        profiles_df.selectExpr("symbol", "to_json(record)"), [("AB", '{"rare":1}')]
    )
    assert_rows(
        extracts.removed_symbols_table(lake, extracts.NYSE).read(),
        [(1, MONDAY, "AB^C")],
    )
    assert "nyse: collected 1 profiles" in caplog.text
    extracts.land_profiles(
        lake, extracts.NYSE, *write_source_files(tmp_path, "nyse", [(MONDAY, "AB", {})])
    )
    assert extracts.removed_symbols_table(lake, extracts.NYSE).read().isEmpty()


def test_refetch_requests_only_new_or_failed_symbols_and_extract_uses_latest_attempts(
    spark, lake, caplog
):
    def create_symbols_df(*symbols: str | None):
        common_fields = {"feed": "nyse", "list_date": MONDAY}
        return create_dataset_df(
            spark,
            "symbol_lists",
            *(
                common_fields | {"line_id": n, "symbol": symbol}
                for n, symbol in enumerate(symbols)
            ),
        )

    def fetch(run_number: int, symbols_df, down: str | None = None):
        def fake_service(request):
            return (
                Response(None, "503")
                if request["symbol"] == down
                else Response(json.dumps({"longName": f"Run {run_number}"}))
            )

        policy = FetchPolicy(
            tasks=2, pause_per_request=0, pause_per_batch=0, first_retry_wait=0
        )
        return jobs.fetch_into_log(
            lake, jobs.build_requests(symbols_df), fake_service, policy
        ).read()

    fetch(1, create_symbols_df("AB", " AB", "", None, "OUT"), down="OUT")
    with caplog.at_level(logging.INFO, "varve"):
        log_df = fetch(2, symbols_df := create_symbols_df("AB", "OUT", "XY"))
    assert log_df.select("response_id").distinct().count() == log_df.count() == 6
    assert "collected 2 profiles" in caplog.text
    assert_rows(
        jobs.summarize_request_outcomes(log_df).select("tries", "answered"),
        [(1, True)] * 3,
    )
    profiles_df = extracts.extract_profiles(
        extracts.NYSE, symbols_df, jobs.get_latest_attempts(log_df)
    )
    assert_rows(
        profiles_df.select("symbol", "long_name"),
        [("AB", "Run 1"), ("OUT", "Run 2"), ("XY", "Run 2")],
    )


def test_symbols_are_requested_in_list_order(spark, lake):
    symbols = [f"S{n * 37 % 100}" for n in range(100)]
    symbol_rows = (
        {"line_id": n, "feed": "nyse", "list_date": MONDAY, "symbol": symbol}
        for n, symbol in enumerate(symbols)
    )
    policy = FetchPolicy(
        tasks=1, threads=1, batch_size=30, pause_per_request=0, pause_per_batch=0
    )
    requests_df = jobs.build_requests(
        create_dataset_df(spark, "symbol_lists", *symbol_rows)
    )
    log_df = jobs.fetch_into_log(
        lake, requests_df, lambda _: Response("{}"), policy
    ).read()
    assert [row.symbol for row in log_df.orderBy("response_id").collect()] == symbols


def test_resumed_backfill_overwrites_only_incomplete_day(spark, lake):
    rows = [
        {"response_id": n, "run_date": day, "payload": "{}"}
        for n, day in enumerate([MONDAY, TUESDAY, TUESDAY])
    ]
    interrupted = jobs.Backfill(
        lake, create_dataset_df(spark, "profile_responses", *rows[:2])
    )
    interrupted.load([MONDAY])
    completed_files = set(interrupted.table.read().inputFiles())
    interrupted.write([TUESDAY])

    resumed = jobs.Backfill(lake, create_dataset_df(spark, "profile_responses", *rows))
    assert resumed.pending_days() == [TUESDAY]
    resumed.load()
    assert_rows(
        resumed.report().drop("symbol_count"), [(MONDAY, 1, 1), (TUESDAY, 2, 2)]
    )
    assert completed_files < set(resumed.table.read().inputFiles())


def test_require_load_columns_reports_all_missing_keys(spark):
    response = {
        "feed": "nyse",
        "run_date": MONDAY,
        "payload": '{"Currency": "XTS", "sector": null}',
    }
    responses_df = create_dataset_df(spark, "profile_responses", response)
    reports.require_load_columns(responses_df, "sector")
    with pytest.raises(MissingColumnsError) as exc_info:
        reports.require_load_columns(responses_df, ["longName", "sector", "currency"])
    assert exc_info.value.missing == ["longName", "currency"]


@pytest.mark.parametrize("data", ["sample_data", "awkward_data", "empty_data"])
def test_wide_table_round_trips_all_valid_payloads(request, spark, lake, data):
    data_dir = request.getfixturevalue(data)
    wide_df = jobs.build_wide_table(
        lake, read_dataset(spark, data_dir, "profile_responses")
    ).read()
    column_by_key = {
        field.metadata["comment"]: field.name
        for field in wide_df.schema
        if "comment" in field.metadata
    }
    valid_predicate = (
        "error_text IS NULL AND json_type(try_cast(payload AS JSON)) = 'OBJECT'"
    )
    responses = run_sql(
        f"SELECT DISTINCT response_id, payload FROM profile_responses WHERE {valid_predicate}",
        data_dir,
    )
    payloads = {
        row["response_id"]: json.loads(row["payload"]) for row in responses.to_pylist()
    }

    for row in wide_df.collect():
        null_values = (None, "", "Infinity", "-Infinity", "inf", "-inf")
        expected = {
            key: value
            for key, value in payloads.pop(row.response_id).items()
            if value not in null_values
        }
        actual = {
            key: row[column]
            for key, column in column_by_key.items()
            if row[column] is not None
        }
        assert actual.keys() == expected.keys()
        for key, value in expected.items():
            if isinstance(actual[key], float):
                assert actual[key] == float(value)
            else:
                assert actual[key] == value or json.loads(actual[key]) == value
    assert not payloads
