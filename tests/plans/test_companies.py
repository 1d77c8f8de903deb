from datetime import date

import pytest

from tests.support import (
    JOB_FAILURES,
    assert_rows,
    at,
    create_dataset_df,
    with_injected_failure,
)
from varve.errors import MissingColumnsError, MissingTableError
from varve.operators import scd
from varve.plans.companies import jobs
from varve.plans.companies.jobs import COMPANY
from varve.plans.dimensions import (
    expire_in_table,
    load_dimension,
    load_scd2_between_tables,
)
from varve.plans.layers.bootstrap import dim_company
from varve.sources.datasets import register_dataset
from varve.storage.lakehouse import BRONZE

START = date(2026, 3, 1)
RUN_DATE = date(2026, 3, 15)
CURRENT_FIELDS = {"is_current": True, "effective_date": START}
EXPIRED_FIELDS = {"is_current": False, "expiry_date": RUN_DATE}


def make_company(company_key: int, symbol: str, exchange_key: int, day: int) -> dict:
    key_fields = {
        "company_key": company_key,
        "company_symbol": symbol,
        "exchange_key": exchange_key,
    }
    return key_fields | {
        "company_fullname": f"Name {company_key}",
        "phone": str(company_key),
        "created_at": at(day),
    }


OUTDATED = make_company(1, "AB", 1, day=1) | CURRENT_FIELDS
NEWER = make_company(11, "AB", 1, day=5)
# Each row matches only part of the update's business key: one the symbol, the other the exchange.
UNAFFECTED_ROWS = [
    make_company(2, "AB", 2, day=1) | CURRENT_FIELDS,
    make_company(3, "XY", 1, day=1) | CURRENT_FIELDS,
]

NAME_CHANGE_OPTIONS = {
    "attribute": "company_fullname",
    "previous": "previous_name",
    "changed_on": "name_change_date",
}
RENAMED_FIELDS = {
    "company_fullname": "Name 11",
    "previous_name": "Name 1",
    "name_change_date": date(2026, 3, 5),
}


@pytest.fixture
def table(spark, lake):
    return dim_company(lake).append(
        create_dataset_df(spark, "dim_company", OUTDATED, *UNAFFECTED_ROWS)
    )


@pytest.fixture
def updates(spark):
    return create_dataset_df(
        spark,
        "company_updates",
        NEWER,
        make_company(10, "AB", 1, day=5),
        make_company(12, "AB", 1, day=4),
    )


@pytest.mark.parametrize(
    ("dimension_type", "options", "outcome"),
    [
        (1, {}, [OUTDATED | NEWER | {"company_key": 1}]),
        (
            2,
            {"as_of": RUN_DATE},
            [
                OUTDATED | EXPIRED_FIELDS,
                NEWER | {"is_current": True, "effective_date": RUN_DATE},
            ],
        ),
        (3, NAME_CHANGE_OPTIONS, [OUTDATED | RENAMED_FIELDS]),
    ],
)
def test_each_scd_type_writes_all_columns_and_is_idempotent(
    spark, table, updates, dimension_type, options, outcome
):
    for _ in range(2):
        load_dimension(table, updates, COMPANY, dimension_type, **options)
        assert_rows(
            table.read(),
            create_dataset_df(spark, "dim_company", *outcome, *UNAFFECTED_ROWS),
        )
    assert table.layout().partition_by == ["effective_date"]


def test_load_rewrites_only_affected_partitions_and_noop_rewrites_none(
    spark, table, updates
):
    table.append(
        create_dataset_df(
            spark,
            "dim_company",
            make_company(4, "ZZ", 1, day=1)
            | CURRENT_FIELDS
            | {"effective_date": date(2025, 1, 1)},
        )
    )
    unaffected_files = {
        path for path in table.read().inputFiles() if "2025-01-01" in path
    }
    load_dimension(table, updates, COMPANY, 2, as_of=RUN_DATE)
    files_after_load = set(table.read().inputFiles())
    expire_in_table(table, updates.limit(0), COMPANY, RUN_DATE)
    assert unaffected_files and unaffected_files < files_after_load == set(
        table.read().inputFiles()
    )


def test_load_partitions_registered_dimension_even_without_updates(
    lake, updates, sample_data
):
    table = register_dataset(dim_company(lake), sample_data, "dim_company")
    load_dimension(table, updates.limit(0), COMPANY, 2, as_of=RUN_DATE)
    assert table.layout().partition_by == ["effective_date"]


def test_rejects_unsupported_scd_type(lake, updates):
    with pytest.raises(ValueError, match="1, 2 and 3"):
        load_dimension(dim_company(lake), updates, COMPANY, 6)


def test_no_rows_expire_if_new_version_insert_fails(spark, table, updates, monkeypatch):
    original_open_versions = scd.open_versions
    monkeypatch.setattr(
        scd,
        "open_versions",
        lambda *args: with_injected_failure(original_open_versions(*args)),
    )
    with pytest.raises(JOB_FAILURES, match="broken on purpose"):
        load_dimension(table, updates, COMPANY, 2, as_of=RUN_DATE)
    assert_rows(
        table.read(),
        create_dataset_df(spark, "dim_company", OUTDATED, *UNAFFECTED_ROWS),
    )


def test_repeated_expiry_preserves_original_expiry_date(spark, table, updates):
    for day in (RUN_DATE, date(2026, 4, 1)):
        expire_in_table(table, updates, COMPANY, day)
    assert_rows(
        table.read(),
        create_dataset_df(
            spark, "dim_company", OUTDATED | EXPIRED_FIELDS, *UNAFFECTED_ROWS
        ),
    )


def test_load_scd2_between_tables_rejects_missing_tables_and_columns(
    spark, lake, table, updates
):
    source_name = lake.table(BRONZE, "updates").append(updates).name
    missing_name = lake.table(BRONZE, "absent").name
    for table_names in [(missing_name, table.name), (source_name, missing_name)]:
        with pytest.raises(MissingTableError, match="absent"):
            load_scd2_between_tables(spark, *table_names, COMPANY.keys, RUN_DATE)
    with pytest.raises(MissingColumnsError) as exc_info:
        load_scd2_between_tables(
            spark,
            source_name,
            table.name,
            ["isin", "company_symbol", "previous_name"],
            RUN_DATE,
        )
    assert exc_info.value.missing == ["isin", "previous_name"]
    with pytest.raises(
        MissingColumnsError, match="effective_date, expiry_date, is_current"
    ):
        load_scd2_between_tables(spark, table.name, source_name, COMPANY.keys, RUN_DATE)


@pytest.mark.usefixtures("table")
def test_initial_load_does_not_overwrite_existing_history(spark, lake):
    input_dfs = (
        create_dataset_df(spark, name)
        for name in ("bronze_profiles", "bronze_countries", "dim_currency")
    )
    with pytest.raises(ValueError, match="already has a history"):
        jobs.build_company_dimension(lake, *input_dfs)


def test_assigned_surrogate_keys_are_stable_across_loads(spark, lake):
    companies_df = create_dataset_df(spark, "dim_company", OUTDATED, *UNAFFECTED_ROWS)
    initial_profiles = [
        {"symbol": symbol, "ingested_time": at(day)}
        for symbol, day in [("AB", 2), ("M", 3), ("N", 2)]
    ]
    late_arriving_profile = {"symbol": "A", "ingested_time": at(1)}
    for profiles in (initial_profiles, [*initial_profiles, late_arriving_profile]):
        key_map = jobs.extend_key_map(
            lake, companies_df, create_dataset_df(spark, "bronze_profiles", *profiles)
        )
    assert_rows(
        key_map.read(),
        [
            ("AB", 1, False),
            ("XY", 3, False),
            ("N", 4, True),
            ("M", 5, True),
            ("A", 6, True),
        ],
    )
