"""Tests for the customer dimension jobs. All customers are synthetic."""

from datetime import date

import pytest
from pyspark.sql import DataFrame

from tests.support import (
    JOB_FAILURES,
    assert_matches_sql,
    assert_rows,
    at,
    with_injected_failure,
    create_df,
)
from varve import Table
from varve.operators import full_extracts
from varve.plans.customers import jobs
from varve.plans.customers.queries import customer_merge_replay
from varve.queries import equivalent_sql
from varve.sources.datasets import DATASET_SCHEMAS, read_dataset


def make_customer_version(
    customer_id, name, start_day, end_day=None, current=True, active=True
) -> tuple:
    return (
        customer_id,
        None,
        name,
        at(start_day),
        at(start_day),
        end_day and at(end_day),
        current,
        active,
    )


UNCHANGED = make_customer_version(2, "Same", 1)
DISPUTED = make_customer_version(5, "Disputed", 1)
RETIRED = make_customer_version(6, "Retired", 1, 2, False)
INITIAL_ROWS = [
    make_customer_version(1, "Old", 1),
    make_customer_version(3, "Gone", 1),
    UNCHANGED,
    DISPUTED,
    RETIRED,
]


@pytest.fixture
def dimension(spark, lake) -> Table:
    return jobs.dimension_table(lake).append(
        create_df(spark, DATASET_SCHEMAS["dim_customer"], INITIAL_ROWS)
    )


@pytest.fixture
def snapshot(spark) -> DataFrame:
    rows = [
        (1, "New", 5),
        (1, "New", 5),
        (2, "Same", 1),
        (4, "Joined", 6),
        (5, "A", 5),
        (5, "B", 5),
        (6, "Back", 5),
    ]
    return create_df(
        spark,
        DATASET_SCHEMAS["customer_snapshot"],
        [(customer_id, None, name, at(day)) for customer_id, name, day in rows],
    )


def test_merge_expires_inserts_and_soft_deletes_idempotently(lake, dimension, snapshot):
    updated_versions = [
        make_customer_version(1, "Old", 1, 5, current=False),
        make_customer_version(1, "New", 5),
    ]
    expected = [
        *updated_versions,
        make_customer_version(3, "Gone", 1, active=False),
        make_customer_version(4, "Joined", 6),
        UNCHANGED,
        DISPUTED,
        RETIRED,
    ]
    for _ in range(2):
        assert_rows(jobs.merge_extract(lake, snapshot).read(), expected)
    assert dimension.layout().partition_by == ["is_current"]
    rejected_df = jobs.rejects_table(lake).read().select("first_name", "reason")
    assert_rows(rejected_df, [("A", "conflicting_rows"), ("B", "conflicting_rows")])


def test_deleted_customer_is_end_dated_when_first_missing_from_snapshot(
    lake, dimension, snapshot
):
    for day in (10, 11):
        jobs.merge_extract(lake, snapshot, close_deleted_at=at(day))
    assert_rows(
        dimension.read().where("customer_id = 3"),
        [make_customer_version(3, "Gone", 1, 10, active=False)],
    )


def test_failed_merge_leaves_dimension_unchanged(
    lake, dimension, snapshot, monkeypatch
):
    original_merge_extract = full_extracts.merge_extract
    monkeypatch.setattr(
        full_extracts,
        "merge_extract",
        lambda *args: with_injected_failure(original_merge_extract(*args)),
    )
    with pytest.raises(JOB_FAILURES, match="broken on purpose"):
        jobs.merge_extract(lake, snapshot)
    assert_rows(dimension.read(), INITIAL_ROWS)


def test_merge_versions_only_tracked_column_changes_and_is_idempotent(
    lake, dimension, snapshot
):
    assert_rows(
        jobs.merge_changed_content(lake, snapshot, ["email"]).read(),
        [*INITIAL_ROWS, make_customer_version(4, "Joined", 6)],
    )
    for _ in range(2):
        jobs.merge_changed_content(lake, snapshot)
    assert_rows(
        dimension.read().where("customer_id = 1"),
        [
            make_customer_version(1, "Old", 1, 5, False),
            make_customer_version(1, "New", 5),
        ],
    )


def test_late_arriving_change_splits_version_and_invalid_rows_are_rejected_once(
    spark, lake, dimension
):
    invalid_rows = [make_customer_version(None, "No id", 1)] * 2
    dimension.append(
        create_df(
            spark,
            DATASET_SCHEMAS["dim_customer"],
            [make_customer_version(1, "Newest", 9), *invalid_rows],
        )
    )
    changes = [
        (1, 1, None, "Late", at(4), False, at(20)),
        (2, 3, None, None, at(7), True, at(20)),
    ]
    for _ in range(2):
        jobs.fold_in_late_changes(
            lake, create_df(spark, DATASET_SCHEMAS["customer_changes"], changes)
        )
    split_versions = [
        make_customer_version(1, "Old", 1, 4, False),
        make_customer_version(1, "Late", 4, 9, False),
        make_customer_version(1, "Newest", 9),
    ]
    assert_rows(
        dimension.read().where("customer_id IN (1, 3)"),
        [*split_versions, make_customer_version(3, "Gone", 1, 7, False, False)],
    )
    assert_rows(jobs.repair_rejects_table(lake).read().drop("reason"), invalid_rows)


def test_incremental_replay_applies_each_date_once(spark, lake, awkward_data):
    table = jobs.dimension_table(lake).append(
        read_dataset(spark, awkward_data, "dim_customer")
    )
    changes_df = read_dataset(spark, awkward_data, "customer_changes")
    jobs.replay_changes(lake, changes_df, through=date(2026, 3, 4))
    assert jobs.get_watermark(lake) == date(2026, 3, 4)
    layout_after_replay = jobs.replay_changes(lake, changes_df).layout()
    assert jobs.replay_changes(lake, changes_df).layout() == layout_after_replay
    assert_matches_sql(
        table.read().toArrow(), equivalent_sql(customer_merge_replay), awkward_data
    )
