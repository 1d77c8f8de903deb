"""Small cases with hand-computed results, each covering a boundary, a null and a tie. All data is synthetic."""

import math
from datetime import date, datetime, timedelta

import pytest

from tests.awkward_data import write_datasets
from tests.support import assert_rows, at
from varve.queries import QUERIES

ONE_MICROSECOND = timedelta(microseconds=1)
# Midnight in Bangkok at the start of 3 March.
MIDNIGHT = datetime(2026, 3, 2, 17)
BEFORE_MIDNIGHT = MIDNIGHT - ONE_MICROSECOND
T1, T2, T3, T4, T5 = map(at, range(1, 6))
D1, D2, D3, D4, D5 = (date(2026, 3, day) for day in range(1, 6))


def rows(columns: str, *values: tuple, **common: object) -> list[dict]:
    return [common | dict(zip(columns.split(), row, strict=True)) for row in values]


def add_row_numbers(column: str, records: list[dict]) -> list[dict]:
    return [record | {column: row_number} for row_number, record in enumerate(records)]


def responses(columns: str, *values: tuple, **common: object) -> list[dict]:
    """Build response records, appending a duplicate of the first."""
    defaults = {"feed": "amex", "run_date": D2, "symbol": "A", "fetched_at": T2}
    records = add_row_numbers(
        "response_id", rows(columns, *values, **defaults | common)
    )
    return records + records[:1]


def make_list_lines(columns: str, *values: tuple, **common: object) -> list[dict]:
    return add_row_numbers(
        "line_id", rows(columns, *values, **{"feed": "amex", "list_date": D2} | common)
    )


def make_profiles(columns: str, *values: tuple, **common: object) -> list[dict]:
    """Build profile records, appending a duplicate of the first."""
    records = add_row_numbers(
        "record_id",
        rows(
            columns,
            *values,
            **{"feed": "amex", "symbol": "A", "ingested_time": T2} | common,
        ),
    )
    return records + records[:1]


@pytest.fixture
def run(spark, tmp_path):
    return lambda name, **datasets: QUERIES[name](
        spark, write_datasets(tmp_path, datasets)
    )


def test_screen_listings_reports_first_matching_rejection_reason(run):
    valid_row = {
        "symbol": "A",
        "market_cap": 50_000_001.0,
        "volume": 10_001,
        "sector": "",
        "industry": "blank checks",
    }
    cases = [
        ({}, "kept"),
        ({"symbol": ""}, "kept"),
        ({"symbol": None, "volume": 0}, "no_symbol"),
        ({"symbol": "A^B", "security_name": "Units"}, "caret"),
        ({"security_name": "CopyRIGHTS Inc", "industry": "Blank Checks"}, "derivative"),
        ({"industry": "Blank Checks", "market_cap": None}, "blank_check"),
        ({"market_cap": 50_000_000.0, "sector": None}, "small_cap"),
        ({"market_cap": math.nan}, "small_cap"),
        ({"industry": None, "volume": None}, "unclassified"),
        ({"volume": 10_000}, "low_volume"),
    ]
    listings = [valid_row | {"feed": "nyse"} | overrides for overrides, _ in cases] + [
        valid_row | {"feed": "sp500"}
    ]
    verdicts_df = run(
        "screen_listings", symbol_lists=add_row_numbers("line_id", listings)
    ).select("line_id", "verdict")
    assert_rows(verdicts_df, enumerate(verdict for _, verdict in cases))


def test_symbols_are_normalized_and_split(run):
    listings = make_list_lines(
        "symbol", (" a.b c\t",), ("A^B",), ("A^B",), (" ",), (None,)
    )
    assert_rows(
        run("split_and_normalize_symbols", symbol_lists=listings).drop("feed"),
        [
            (0, "a-b c", "kept", True),
            (1, "A^B", "removed", False),
            (2, "A^B", "removed", False),
            (3, "", "kept", True),
        ],
    )


def test_responses_are_deduplicated_and_classified(run):
    cases = [
        (None, '{"marketCap": 0, "marketCap": 1e-9}', "OK"),
        (None, '{"marketCap": "Infinity"}', "OK"),
        (None, '{"marketCap": -0.0}', "FILTERED"),
        (None, '{"marketCap": null}', "FILTERED"),
        (None, '{"MarketCap": 5, "inner": {"marketCap": 5}}', "FILTERED"),
        (None, " { } ", "NO_DATA"),
        ("", '{"marketCap": 5}', "ERROR"),
        (None, "[{}]", "ERROR"),
        (None, None, "ERROR"),
    ]
    result_df = run(
        "classify_profile_responses",
        profile_responses=responses("error_text payload status", *cases),
    )
    expected = [
        (response_id, status, status == "ERROR")
        for response_id, (_, _, status) in enumerate(cases)
    ]
    assert_rows(result_df.select("response_id", "status", "should_retry"), expected)


def test_amex_extract_uses_only_earliest_response_per_listing(run):
    response_log = responses(
        "symbol fetched_at payload",
        ("A^", T2, '{"longName": "First", "symbol": "Z", "sector": null}'),
        ("A^", T2, '{"longName": "Tied"}'),
        ("B", T3, '{"longName": "Second try"}'),
        ("B", T2, "{"),
        ("C", T2, "{}"),
    )
    listings = make_list_lines(
        "symbol", (" A^",), ("A^",), ("B",), ("C",), ("c",), (None,)
    )
    assert_rows(
        run(
            "amex_profiles_extract",
            symbol_lists=listings,
            profile_responses=response_log,
        ),
        [
            (0, D2, "A^", "First", None, 3),
            (1, D2, "A^", "First", None, 3),
            (3, D2, "C", None, None, 1),
        ],
    )


def test_only_first_three_distinct_attempts_are_used(run):
    valid_payload = '{"marketCap": 1}'
    attempts = [
        ("A", None),
        ("A", "{"),
        ("A", valid_payload),
        *[("B", None)] * 3,
        ("B", valid_payload),
        ("C", "{}"),
        ("C", valid_payload),
    ]
    response_log = responses("symbol payload", *attempts, feed="nasdaq")
    listings = make_list_lines(
        "symbol",
        "A",
        "B",
        "C",
        feed="nasdaq",
        market_cap=1e9,
        volume=10**6,
        sector="",
        industry="",
    )
    assert_rows(
        run(
            "nasdaq_profiles_to_bronze",
            symbol_lists=listings,
            profile_responses=response_log,
        ).select("symbol"),
        ["A"],
    )
    outcomes_df = run("fetch_retry_outcomes", profile_responses=response_log).select(
        "answered_at_try", "symbol_count"
    )
    assert_rows(outcomes_df, [(1, 1), (3, 1), (None, 1)])


def test_changed_customers_joins_every_strictly_older_current_row(run):
    snapshot = rows(
        "customer_id datetime_updated",
        (1, T2),
        (1, T2),
        (2, T2),
        (3, None),
        (4, T2),
        (None, T2),
    )
    dimension = rows(
        "customer_id email datetime_updated is_current",
        *[
            (1, "a", T1, True),
            (1, "b", T2 - ONE_MICROSECOND, True),
            (1, "closed", T1, False),
            (2, "tied", T2, True),
        ],
        *[(3, "c", T1, True), (4, "d", None, True), (None, "e", T1, True)],
    )
    changed_df = run(
        "changed_customers", customer_snapshot=snapshot, dim_customer=dimension
    )
    assert_rows(
        changed_df,
        [(1, None, None, T2, "a", T1), (1, None, None, T2, "b", T2 - ONE_MICROSECOND)]
        * 2,
    )


def test_staged_companies_are_matched_on_composite_key(run):
    staged = [
        (1, "A", 1, T2),
        (1, "A", 1, T2),
        (2, "A", 1, T1),
        (3, "A", 2, T2),
        (4, "B", 2, T2),
        (5, None, 1, T1),
    ]
    updates = rows(
        "company_key company_symbol exchange_key created_at", *staged, (6, "C", 1, T2)
    )
    versions = [
        ("A", 1, T1, True),
        ("A", 1, T3, True),
        ("B", 2, T1, False),
        (None, 1, T3, True),
        ("C", 1, None, True),
    ]
    dimension = rows("company_symbol exchange_key created_at is_current", *versions)
    changes_df = run(
        "new_or_changed_companies", company_updates=updates, dim_company=dimension
    )
    assert_rows(
        changes_df.select("company_key", "change_type"),
        [(1, "changed"), (3, "new"), (5, "new")],
    )


def test_merge_preview_reports_action_per_customer(run):
    snapshot = [
        (1, T1),
        (1, None),
        (3, T1),
        (3, T1),
        (4, T2),
        (5, T2),
        (6, T1),
        (7, T1),
        (8, None),
        (None, T1),
    ]
    versions = [
        (2, T1, True),
        (4, T1, False),
        (5, T1, True),
        (5, T3, True),
        (6, T2, True),
        (7, T1, True),
        (8, T1, True),
    ]
    assert_rows(
        run(
            "customer_merge_preview",
            customer_snapshot=rows("customer_id datetime_updated", *snapshot),
            dim_customer=rows("customer_id datetime_updated is_current", *versions),
        ),
        [
            *[
                (1, 2, 0, 0, "reject"),
                (2, 0, 1, 1, "deactivate"),
                (3, 1, 0, 0, "insert"),
                (4, 1, 1, 0, "closed_only"),
            ],
            *[
                (5, 1, 2, 2, "new_version"),
                (6, 1, 1, 1, "stale"),
                (7, 1, 1, 1, "unchanged"),
                (8, 1, 1, 1, "unchanged"),
            ],
        ],
    )


def test_merge_replay_applies_latest_change_per_day_in_order(run):
    changes = rows(
        "customer_id first_name datetime_updated is_deleted arrived_at",
        *[
            (1, "Lost tie", T2, False, T2),
            (1, "Won tie", T2, False, T3 - ONE_MICROSECOND),
            (1, None, T1, True, T3),
        ],
        *[
            (1, "Not newer", T2, False, T4),
            (1, "Back", T5, False, T5),
            (2, "Unknown time", T2, False, T2),
        ],
    )
    dimension = rows(
        "customer_id datetime_updated",
        (1, T1),
        (2, None),
        first_name="Old",
        is_current=True,
        is_active=True,
    )
    replayed_df = run(
        "customer_merge_replay",
        dim_customer=dimension,
        customer_changes=add_row_numbers("change_id", changes),
    )
    assert_rows(
        replayed_df.select(
            "customer_id", "first_name", "valid_to", "is_current", "is_active"
        ),
        [
            (1, "Old", T2, False, False),
            (1, "Won tie", T5, False, False),
            (1, "Back", None, True, True),
        ]
        + [(2, "Old", None, True, True)],
    )


def test_validity_interval_is_start_inclusive_and_end_exclusive(run):
    january, february, march = (datetime(2026, month, 1) for month in (1, 2, 3))
    versions = [
        (1, "a", january, february),
        (1, None, march, None),
        (1, "B", march, None),
        (2, "c", None, None),
    ]
    dimension = rows(
        "customer_id email valid_from valid_to", *versions, (None, "d", january, None)
    )
    assert_rows(
        run("customers_as_of", dim_customer=dimension),
        [(january, 1, "a", None, january, 1), (march, 1, "B", None, march, 2)],
    )


def test_scd2_collapses_only_contiguous_identical_versions(run):
    versions = [
        (None, T1, T2),
        (None, T1, T2),
        (None, T2, T3),
        (None, T3 + ONE_MICROSECOND, T4),
        ("a", T4, None),
        ("b", None, None),
    ]
    collapsed_df = run(
        "scd2_collapse_versions",
        dim_customer=rows("email valid_from valid_to", *versions, customer_id=1),
    )
    assert_rows(
        collapsed_df.drop("customer_id", "first_name"),
        [
            (1, None, T1, T3, 2),
            (2, None, T3 + ONE_MICROSECOND, T4, 1),
            (3, "a", T4, None, 1),
        ],
    )


def test_scd2_audits_count_violations_by_type(run):
    versions = [
        (1, T1, T2, False),
        (1, T2, None, True),
        (2, T1, None, True),
        (2, T1, T2, False),
        (2, T3, None, True),
    ]
    versions += [(3, T2, T1, False), (3, None, None, False), (None, T1, None, False)]
    expected = [
        (2, "many_current", 2),
        (2, "repeated_start", 2),
        (2, "overlap", 1),
        (2, "gap", 1),
    ]
    expected += [
        (3, "no_current", 2),
        (3, "backward", 1),
        (3, "missing_start", 1),
        (3, "open_history", 1),
    ]
    customers = rows("customer_id valid_from valid_to is_current", *versions)
    assert_rows(run("scd2_integrity_audit", dim_customer=customers), expected)
    companies = rows(
        "exchange_key effective_date expiry_date is_current",
        *versions,
        company_symbol="A",
    )
    assert_rows(
        run("company_history_audit", dim_company=companies).drop("company_symbol"),
        expected,
    )


def test_country_history_adds_version_when_max_record_per_load_changes(run):
    loads = [
        ("AX", None, T1),
        ("AX", None, T2),
        ("AX", None, T3),
        ("AX", "Axia", T3),
        ("AX", None, T5),
        (None, "B", T4),
    ]
    history_df = run(
        "dim_country_history",
        bronze_countries=rows("iso2 country ingested_time", *loads),
    )
    assert_rows(
        history_df.drop("iso2", "iso3", "iso_num"),
        [
            (1, None, T1, T3, False),
            (2, "Axia", T3, T5, False),
            (3, None, T5, None, True),
        ],
    )


def test_row_counts_by_stage_and_deduplication_across_loads(run):
    countries = rows(
        "iso3 ingested_time",
        ("", BEFORE_MIDNIGHT),
        ("", BEFORE_MIDNIGHT),
        (None, T2),
        (None, MIDNIGHT),
    )
    assert_rows(
        run("stage_row_audit", bronze_countries=countries),
        [
            (D2, "read", 3, 0, 2, 13),
            (D2, "deduplicated", 2, 1, 2, 9),
            (D2, "with_iso3", 1, 1, 1, 4),
        ]
        + [
            (D3, "read", 1, 0, 1, 5),
            (D3, "deduplicated", 1, 0, 1, 5),
            (D3, "with_iso3", 0, 1, 0, 0),
        ],
    )
    deduplicated_df = run("dedupe_across_loads", bronze_countries=countries).drop(
        "iso2", "iso_num", "country", "country_common"
    )
    assert_rows(
        deduplicated_df,
        [("", BEFORE_MIDNIGHT, BEFORE_MIDNIGHT, 2, 1), (None, T2, MIDNIGHT, 2, 2)],
    )


def test_padded_key_check_detects_truncation_collisions(run):
    codes = [
        (0, None),
        (9999, "a"),
        (9999, "A"),
        (1000, "B"),
        (1000, "B"),
        (10000, "C"),
        (None, "D"),
    ]
    assert_rows(
        run("padded_key_check", bronze_countries=rows("iso_num iso2", *codes)),
        [
            (0, "0000", True, 1, 0, 1),
            (9999, "9999", True, 1, 2, 2),
            (1000, "1000", True, 2, 1, 2),
        ]
        + [(10000, "1000", False, 2, 1, 1)],
    )


def test_uppercasing_is_unaffected_by_turkish_locale(spark, run):
    names = [
        ("", "Straße island"),
        ("", "Straße island"),
        ("X", "Ål"),
        (None, "Axia"),
        ("Y", None),
    ]
    locale = spark._jvm.java.util.Locale
    original_locale = locale.getDefault()
    locale.setDefault(locale.forLanguageTag("tr"))
    try:
        result_df = run(
            "country_name_filter", bronze_countries=rows("iso3 country", *names)
        )
        assert result_df.dtypes[-1] == ("country_uppercase", "string")
        assert_rows(result_df.select("country_uppercase"), [("STRASSE ISLAND",)] * 2)
    finally:
        locale.setDefault(original_locale)


def test_csv_lines_are_counted_by_error_type(run):
    raw_lines = [
        b"header",
        b",,,,",
        b",,,,",
        b'"a,b",,,,',
        b"",
        b",,,",
        b",,,,,",
        b'"open,,,,',
    ]
    csv_lines = rows(
        "line_no raw_line", *enumerate(raw_lines, 1), file_id=1, received_at=T1
    )
    assert_rows(
        run("country_delivery_faults", country_csv_lines=csv_lines), [(1, T1, 3, 1, 2)]
    )


def test_json_key_counts_per_feed_and_schema_drift_between_loads(run):
    response_log = responses(
        "run_date payload",
        (D1, '{"a": 1, "a": null, "gone": {"inner": 1}, "same": 1}'),
        (D2, "broken"),
        *[(D3, '{"a": "1", "A": [], "same": 2.5}'), (D3, '{"a": 2}'), (D3, "{}")],
    )
    assert_rows(
        run("profile_key_union", profile_responses=response_log).drop("feed"),
        [
            ("a", 3, 2, 1, D1, D3),
            ("gone", 1, 1, 3, D1, D1),
            ("same", 2, 2, 2, D1, D3),
            ("A", 1, 1, 3, D3, D3),
        ],
    )
    assert_rows(
        run("profile_schema_drift", profile_responses=response_log).drop("feed"),
        [
            (D3, "a", "retyped", "", "number,string"),
            (D3, "gone", "removed", "object", None),
        ]
        + [(D3, "A", "added", None, "array")],
    )


def test_coverage_report_reconciles_symbol_list_with_response_log(run):
    listings = make_list_lines(
        "symbol", ("A.B",), ("A-B",), ("F",), ("N",), ("",), (None,), feed="sp500"
    )
    attempts = [
        ("A-B", D2, "500"),
        ("A-B", D2, None),
        ("F", D2, ""),
        ("A.B", D2, None),
        ("N", D3, None),
    ]
    response_log = responses("symbol run_date error_text", *attempts, feed="sp500")
    report_df = run(
        "fetch_coverage_report", symbol_lists=listings, profile_responses=response_log
    ).drop("feed")
    assert_rows(report_df, [(D2, 3, 1, 1, 1, 1), (D3, 0, 0, 0, 0, 1)])


def test_consecutive_lists_yield_daily_changes_and_membership_periods(run):
    entries = [
        (D1, "A", None),
        (D1, " A", "Later line"),
        (D3, "A", "Named"),
        (D4, None, None),
        (D5, "A", "Named"),
    ]
    listings = make_list_lines("list_date symbol security_name", *entries)
    assert_rows(
        run("listing_daily_changes", symbol_lists=listings).drop("feed", "symbol"),
        [
            (D3, "renamed", None, "Named", D1),
            (D4, "removed", "Named", None, D3),
            (D5, "added", None, "Named", D4),
        ],
    )
    periods_df = run("list_membership_periods", symbol_lists=listings).drop(
        "feed", "symbol"
    )
    assert_rows(periods_df, [(D1, D3, 2, D4, False), (D5, D5, 1, None, True)])


def test_load_calendar_reports_missing_and_duplicate_loads(run):
    profiles = make_profiles(
        "feed ingested_time",
        ("amex", BEFORE_MIDNIGHT),
        ("amex", T2),
        ("nyse", MIDNIGHT),
    )
    assert_rows(
        run("load_calendar_gaps", bronze_profiles=profiles),
        [("amex", D2, 2, 3, "repeated", 0), ("amex", D3, 0, 0, "missing", 1)]
        + [("nyse", D2, 0, 0, "missing", None), ("nyse", D3, 1, 1, "ok", 0)],
    )


def test_changes_to_and_from_null_are_logged_in_load_order(run):
    profiles = make_profiles(
        "ingested_time phone sector",
        (T2, None, "x"),
        (T2, "1", "x"),
        (T1, "0", "X"),
        (T5, "1", "x"),
    )
    assert_rows(
        run("profile_attribute_changes", bronze_profiles=profiles).drop(
            "feed", "symbol"
        ),
        [
            (0, "phone", "0", None, T2),
            (0, "sector", "X", "x", T2),
            (1, "phone", None, "1", T2),
        ],
    )


def test_profiles_and_facts_join_to_point_in_time_company_version(run):
    versions = [(1, D1, D3), (1, D1, D3), (2, D3, None), (3, D3, D4)]
    tables = {
        "dim_company": rows(
            "company_key effective_date expiry_date", *versions, company_symbol="A"
        ),
        "bronze_profiles": make_profiles(
            "symbol ingested_time market_cap",
            ("A", BEFORE_MIDNIGHT, 5),
            ("A", MIDNIGHT, 6),
            ("A", MIDNIGHT, None),
            ("a", T2, 8),
        ),
    }
    assert_rows(
        run("profiles_point_in_time", **tables).drop("symbol", "market_cap"),
        [
            (0, D2, 1, D1, 1),
            (1, D3, 3, D3, 2),
            (2, D3, 3, D3, 2),
            (3, D2, None, None, 0),
        ],
    )
    facts_df = run("company_daily_facts", **tables).select(
        "company_key", "symbol", "ingest_date", "market_cap"
    )
    assert_rows(facts_df, [(1, "A", D2, 5), (3, "A", D3, None), (None, "a", D2, 8)])


def test_foreign_keys_are_checked_without_join_fanout(run):
    companies = [
        (7, "0007", True),
        (7, "0007", False),
        (8, "7", True),
        (None, "0008", False),
        (None, None, True),
    ]
    assert_rows(
        run(
            "dim_company_reference_check",
            dim_company=rows("country_key currency_key is_current", *companies),
            bronze_countries=rows("iso_num", (7,), (7,), (None,)),
            dim_currency=rows(
                "currency_key is_current",
                ("0007", True),
                ("0007", False),
                ("0008", False),
            ),
        ),
        [
            ("country_key", "ok", 2, 1, 1),
            ("country_key", "unknown", 1, 1, 1),
            ("country_key", "missing", 2, 1, 0),
        ]
        + [
            ("currency_key", "ok", 2, 1, 1),
            ("currency_key", "unknown", 1, 1, 1),
            ("currency_key", "closed", 1, 0, 1),
        ]
        + [("currency_key", "missing", 1, 1, 0)],
    )


def test_initial_load_assigns_surrogate_keys_in_code_point_order(run):
    profiles = make_profiles(
        "symbol exchange_code industry sector country currency",
        *[
            ("a", "X", "Oil", "Energy", None, None),
            ("a", "X", "Tea", None, "Axia", "XTS"),
        ],
        *[
            ("B", "Y", None, "Energy", "axia", "OLD"),
            ("C", None, "Oil", "Energy", None, None),
        ],
    )
    assert_rows(
        run("company_lookup_dimensions", bronze_profiles=profiles),
        [("exchange", 1, None, "X", 1), ("exchange", 2, None, "Y", 1)]
        + [("industry", 1, None, "Tea", 1), ("industry", 2, "Energy", "Oil", 2)],
    )
    dim_company_df = run(
        "dim_company_build",
        bronze_profiles=profiles,
        bronze_countries=rows(
            "iso_num ingested_time",
            (1, T1),
            (9, T2),
            (8, T2),
            (None, T3),
            country_common="Axia",
        ),
        dim_currency=rows(
            "currency_key currency_iso_code is_current",
            ("10", "XTS", True),
            ("9", "XTS", True),
            ("1", "OLD", False),
        ),
    )
    assert_rows(
        dim_company_df.drop("company_fullname", "ipo_date"),
        [(1, "B", 2, None, None, None, True, D2), (2, "a", 1, 1, 8, "9", True, D2)],
    )


def test_inventory_includes_duplicate_rows_and_empty_tables(run):
    inventory_df = run(
        "catalog_drop_and_inventory",
        bronze_countries=[{}, {}],
        currency_files=[{}],
        dim_customer=[{}],
    )
    assert_rows(
        inventory_df,
        [
            ("bronze_db", "bronze_countries", True, 6, 2),
            ("bronze_db", "currency_files", False, None, None),
        ]
        + [
            ("silver_db", "dim_currency", True, 8, 0),
            ("gold_db", "dim_company", True, 22, 0),
        ]
        + [
            ("test_db", "dim_customer", True, 8, 1),
            ("gold_db", "dim_country", False, None, None),
        ]
        + [("missing_db", "dim_company", False, None, None)],
    )


def test_values_that_overflow_double_are_dropped_as_infinite(run):
    response_log = responses("payload", ('{"a": 1e999, "b": "-1e999", "c": 1e308}',))
    assert_rows(
        run("profile_values_cleaned", profile_responses=response_log),
        [(0, "c", 1e308, None)],
    )


def test_only_profiles_that_differ_from_every_current_row_are_staged(run):
    tables = {
        "dim_exchange": rows(
            "exchange_key exchange_code", (-(2**40), "X"), (3, "X"), (4, "X"), (5, None)
        ),
        "dim_location": rows(
            "location_key city country", (1, "Ax", None), (2, "Ax", "Axia")
        ),
        "dim_company": rows(
            "company_key company_symbol is_current",
            (7, "Same", True),
            (8, "Shut", False),
            exchange_key=3,
        ),
        "bronze_profiles": make_profiles(
            "symbol exchange_code city country market_cap",
            *[
                ("Same", "X", "Ax", "Axia", 5),
                ("Same", "X", "Ax", None, 0),
                ("Shut", "X", None, None, 1),
            ],
            *[("New", "X", "Ax", "Axia", 1), ("Lost", None, None, None, 1)],
        ),
    }
    staged_df = run("stage_company_updates", **tables).select(
        "company_key", "company_symbol", "exchange_key", "location_key"
    )
    assert_rows(staged_df, [(9, "New", 3, 2), (10, "Shut", 3, None)])
    assert_rows(
        run("company_directory", **tables).select(
            "company_key", "exchange_code", "market_cap"
        ),
        [(7, "X", 5)],
    )
