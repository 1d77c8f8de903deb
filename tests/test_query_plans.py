"""Physical plan tests that catch regressions that are cheap locally but expensive on a cluster."""

import re

import pytest

from tests.support import FIXED_SHUFFLE_CONF, get_physical_plan, settings
from varve.operators.full_extracts import merge_extract, materialize_extract
from varve.plans.customers.jobs import CUSTOMER
from varve.plans.responses import extracts
from varve.plans.responses.answers import get_distinct_records
from varve.queries import QUERIES
from varve.sources.datasets import read_dataset


def test_materialized_extract_merges_with_one_shuffle_join_and_no_reaggregation(
    spark, sample_data
):
    dim_df, snapshot_df = (
        read_dataset(spark, sample_data, name)
        for name in ("dim_customer", "customer_snapshot")
    )
    plan = get_physical_plan(
        merge_extract(dim_df, materialize_extract(snapshot_df, CUSTOMER)[0], CUSTOMER)
    )
    assert re.findall(r"\w+Join|SortAggregate", plan) == [
        "SortMergeJoin",
        "BroadcastHashJoin",
    ]


@pytest.mark.parametrize(
    "feed", [extracts.NASDAQ, extracts.SP500], ids=lambda feed: feed.name
)
def test_extract_scans_and_parses_payloads_once(spark, sample_data, feed):
    listings_df, responses_df = (
        read_dataset(spark, sample_data, name)
        for name in ("symbol_lists", "profile_responses")
    )
    with settings(spark, FIXED_SHUFFLE_CONF):
        plan = get_physical_plan(
            extracts.extract_profiles(feed, listings_df, responses_df)
        )
    assert (
        plan.count("parseJson")
        == len(re.findall(r"FileScan parquet \[[^\]]*payload", plan))
        == 1
    )
    # One shuffle each for listings and responses; retries add two more for the narrow response columns.
    assert plan.count("Exchange") == (2 if feed.tries == 1 else 4)


def test_only_duplicate_response_payloads_are_shuffled(spark, sample_data):
    plan = get_physical_plan(
        get_distinct_records(read_dataset(spark, sample_data, "profile_responses"))
    )
    assert re.search("LeftAnti.*Exchange hashpartitioning.*LeftSemi", plan, re.DOTALL)
    assert plan.count("Exchange hashpartitioning") == 1


def test_filters_are_pushed_down_to_file_scan(spark, sample_data):
    assert "Not(EqualTo(feed,sp500))" in get_physical_plan(
        QUERIES["screen_listings"](spark, sample_data)
    )


@pytest.mark.parametrize(
    "name", ["fetch_coverage_report", "approx_hot_keys", "profiles_point_in_time"]
)
def test_unused_large_text_columns_are_pruned(spark, sample_data, name):
    assert not re.search(
        "payload|business_", get_physical_plan(QUERIES[name](spark, sample_data))
    )
