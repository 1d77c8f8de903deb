from collections import defaultdict
from datetime import date, timedelta

import pytest

from tests.support import (
    JOB_FAILURES,
    assert_rows,
    at,
    create_dataset_df,
    with_injected_failure,
)
from varve.plans.companies import jobs, maintenance
from varve.plans.companies.lookups import Lookups
from varve.plans.companies.queries import company_profiles_to_gold
from varve.plans.dimensions import load_dimension
from varve.plans.layers.bootstrap import DIM_COMPANY_SCHEMA, dim_company
from varve.sources.datasets import read_dataset


def apply_profiles_sequentially(
    profiles: list[dict], dimension: list[dict], exchanges: list[dict]
) -> list[dict]:
    """Apply profiles to the dimension one at a time, as a pure-Python reference for the SCD Type 2 load."""
    valid_exchanges = [
        row
        for row in exchanges
        if row["exchange_code"] is not None and -(2**31) <= row["exchange_key"] < 2**31
    ]
    exchange_keys = {
        row["exchange_code"]: row["exchange_key"]
        for row in sorted(valid_exchanges, key=lambda row: -row["exchange_key"])
    }
    latest_profiles = {
        (
            (row["ingested_time"] + timedelta(hours=7)).date(),
            row["symbol"],
            exchange_keys[row["exchange_code"]],
        ): row
        for row in sorted(
            profiles, key=lambda row: (row["ingested_time"], row["record_id"])
        )
        if row["exchange_code"] in exchange_keys and row["long_name"] is not None
    }
    versions_by_company = defaultdict(list)
    for row in dimension:
        versions_by_company[row["company_symbol"], row["exchange_key"]].append(row)
    for (day, symbol, exchange_key), profile in sorted(latest_profiles.items()):
        versions, ingested_time = (
            versions_by_company[symbol, exchange_key],
            profile["ingested_time"],
        )
        tracked_values = {
            "company_fullname": profile["long_name"],
            "phone": profile["phone"],
            "website": profile["website"],
        }
        current_versions = [row for row in versions if row["is_current"]]
        is_newer = any(
            row["created_at"] and row["created_at"] < ingested_time
            for row in current_versions
        )
        if versions and (
            not is_newer
            or any(tracked_values.items() <= row.items() for row in current_versions)
        ):
            continue
        name_change = None, None
        if current_versions:
            sort_columns = (
                "effective_date",
                "company_fullname",
                "name_change_date",
                "previous_name",
            )
            previous = max(
                current_versions,
                key=lambda row: [
                    (row[name] is not None, row[name]) for name in sort_columns
                ],
            )
            is_renamed = previous["company_fullname"] != profile["long_name"]
            name_change = (
                (previous["company_fullname"], day)
                if is_renamed
                else (previous["previous_name"], previous["name_change_date"])
            )
        for row in current_versions:
            row.update(is_current=False, expiry_date=day)
        new_version = tracked_values | dict(
            zip(("previous_name", "name_change_date"), name_change)
        )
        new_version.update(
            company_symbol=symbol, exchange_key=exchange_key, created_at=ingested_time
        )
        versions.append(
            new_version
            | {"is_current": True, "effective_date": day, "expiry_date": None}
        )
    return [row for versions in versions_by_company.values() for row in versions]


@pytest.mark.parametrize("data", ["sample_data", "awkward_data", "empty_data"])
def test_catch_up_load_matches_sequential_daily_loads(request, spark, data):
    data_dir = request.getfixturevalue(data)
    dataset_names = ("bronze_profiles", "dim_company", "dim_exchange")
    expected = apply_profiles_sequentially(
        *(
            [row.asDict() for row in read_dataset(spark, data_dir, name).collect()]
            for name in dataset_names
        )
    )
    actual_df = company_profiles_to_gold(spark, data_dir)
    assert_rows(
        actual_df, [tuple(row[name] for name in actual_df.columns) for row in expected]
    )


@pytest.fixture
def lookups(spark) -> Lookups:
    return Lookups(
        create_dataset_df(
            spark, "dim_exchange", {"exchange_key": 1, "exchange_code": "X"}
        ),
        create_dataset_df(
            spark, "dim_industry", {"industry_key": 2, "industry": "Oil"}
        ),
        create_dataset_df(
            spark, "dim_location", {"location_key": 3, "city": "Ax", "country": "Axia"}
        ),
        create_dataset_df(
            spark, "bronze_countries", {"iso_num": 4, "country_common": "Axia"}
        ),
        create_dataset_df(
            spark,
            "dim_currency",
            {"currency_key": "5", "currency_iso_code": "XTS", "is_current": True},
        ),
    )


@pytest.fixture
def profiles(spark):
    common_fields = {
        "symbol": "A",
        "exchange_code": "X",
        "industry": "Oil",
        "city": "Ax",
        "country": "Axia",
        "currency": "XTS",
    }
    daily_values = [
        (1, "First", "1"),
        (2, "First", "2"),
        (3, "Second", "2"),
        (4, None, "2"),
    ]
    rows = (
        {"record_id": day, "ingested_time": at(day), "long_name": name, "phone": phone}
        for day, name, phone in daily_values
    )
    return create_dataset_df(
        spark, "bronze_profiles", *(common_fields | row for row in rows)
    )


def test_failed_run_commits_nothing_and_retry_applies_each_day_once(
    lake, profiles, lookups, monkeypatch
):
    def apply_profiles(through: date | None = None):
        return maintenance.apply_daily_profiles(
            lake, profiles, lookups, ["company_fullname"], through
        )

    table = dim_company(lake).create(DIM_COMPANY_SCHEMA)
    initial_rows = apply_profiles(date(2026, 3, 1)).read().collect()
    assert_rows(apply_profiles(date(2026, 3, 2)).read(), initial_rows)
    with monkeypatch.context() as patch, pytest.raises(
        JOB_FAILURES, match="broken on purpose"
    ):
        original_close_versions = maintenance.close_versions
        patch.setattr(
            maintenance,
            "close_versions",
            lambda *args: with_injected_failure(original_close_versions(*args)),
        )
        apply_profiles()
    assert (table.read().collect(), maintenance.get_watermark(lake)) == (
        initial_rows,
        date(2026, 3, 2),
    )

    assert apply_profiles().layout() == apply_profiles().layout()
    key_columns = [
        "company_key",
        "exchange_key",
        "industry_key",
        "location_key",
        "country_key",
        "currency_key",
    ]
    assert_rows(
        table.read().select(*key_columns, "previous_name", "is_current"),
        [(1, 1, 2, 3, 4, "5", None, False), (2, 1, 2, 3, 4, "5", "First", True)],
    )
    assert_rows(
        maintenance.skipped_profiles_table(lake).read().select("record_id", "reason"),
        [(4, "missing_name")],
    )


def test_staged_rows_load_as_scd2_and_are_not_restaged(spark, lake, profiles, lookups):
    table = dim_company(lake).create(DIM_COMPANY_SCHEMA)
    profiles = profiles.union(
        create_dataset_df(
            spark, "bronze_profiles", {"symbol": "B", "exchange_code": "Y"}
        )
    )
    for _ in range(2):
        staged_df = maintenance.stage_updates(
            lake, profiles, table.read(), lookups
        ).read()
    assert (
        load_dimension(
            table, staged_df, jobs.COMPANY, 2, as_of=date(2026, 3, 15)
        ).count()
        == staged_df.count()
        == 1
    )
    assert (
        maintenance.stage_updates(lake, profiles, table.read(), lookups)
        .read()
        .isEmpty()
    )
    assert_rows(
        maintenance.unstaged_profiles_table(lake).read().select("symbol", "reason"),
        [("B", "unknown_exchange")],
    )


def test_lookup_surrogate_keys_are_stable_across_loads(spark, lake):
    for codes in (["M"], ["Z", "M", "A"]):
        jobs.extend_lookup_dimensions(
            lake,
            create_dataset_df(
                spark, "bronze_profiles", *({"exchange_code": code} for code in codes)
            ),
        )
    assert_rows(
        jobs.read_lookup_members(lake).select("member_name", "member_key"),
        [("M", 1), ("A", 2), ("Z", 3)],
    )
