"""Tests for queries with no single correct result, checked against exact counts or by holdout accuracy."""

import math
from collections import Counter, defaultdict
from datetime import timedelta
from statistics import fmean

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import lit

from tests.support import assert_rows, at, create_dataset_df
from varve.plans.layers.queries import table_preview
from varve.plans.listings.queries import (
    PERCENT_POINTS,
    approx_screen_quantiles,
    unique_row_ids,
)
from varve.plans.profiles import completion
from varve.plans.profiles.queries import (
    PROFILED_COLUMNS,
    approx_column_cardinality,
    fill_missing_market_caps,
    fill_missing_sectors,
)
from varve.plans.responses.queries import approx_hot_keys
from varve.sources.datasets import dataset_path, read_dataset


@pytest.fixture(scope="module")
def large_data(samples) -> str:
    return f"{samples}/sf0.1"


@pytest.fixture(params=["large_data", "awkward_data", "empty_data"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def read(data_dir: str, name: str, *columns: str) -> list[dict]:
    return pq.read_table(
        dataset_path(data_dir, name), columns=list(columns)
    ).to_pylist()


def get_latest_profiles(profiles: list[dict]) -> dict[str, dict]:
    return {
        row["symbol"]: row
        for row in sorted(
            profiles, key=lambda row: (row["ingested_time"], row["record_id"])
        )
    }


def assign_split(profile: dict, is_labelled: bool) -> str:
    return (
        "unlabelled"
        if not is_labelled
        else "train" if profile["record_id"] % 5 else "test"
    )


def test_cardinality_estimates_are_within_five_percent(spark, data_dir):
    values = defaultdict(list)
    for row in read(data_dir, "bronze_profiles", "ingested_time", *PROFILED_COLUMNS):
        for column in PROFILED_COLUMNS:
            values[(row["ingested_time"] + timedelta(hours=7)).date(), column].append(
                row[column]
            )

    estimates = sorted(approx_column_cardinality(spark, data_dir).collect())
    assert [row[:2] for row in estimates] == sorted(values)
    running_distinct = defaultdict(set)
    for day, column, row_count, null_count, daily, running in estimates:
        assert (row_count, null_count) == (
            len(values[day, column]),
            values[day, column].count(None),
        )
        daily_distinct = set(values[day, column]) - {None}
        running_distinct[column] |= daily_distinct
        assert (daily, running) == pytest.approx(
            (len(daily_distinct), len(running_distinct[column])), rel=0.05
        )


def test_quantile_rank_error_is_within_one_percent(spark, data_dir):
    values = defaultdict(list)
    for row in read(data_dir, "symbol_lists", "feed", "market_cap", "volume"):
        for measure in ("market_cap", "volume"):
            if row[measure] is not None and math.isfinite(row[measure]):
                values[row["feed"], measure].append(row[measure])

    estimates = sorted(approx_screen_quantiles(spark, data_dir).collect())
    assert [row[:3] for row in estimates] == [
        (*group, pct) for group in sorted(values) for pct in PERCENT_POINTS
    ]
    for feed, measure, pct, count, quantile in estimates:
        group_values = values[feed, measure]
        assert count == len(group_values) and quantile in group_values
        assert (
            sum(value < quantile for value in group_values)
            <= (pct + 1) / 100 * count + 1
        )
        assert (
            sum(value <= quantile for value in group_values)
            >= (pct - 1) / 100 * count - 1
        )


def test_detects_all_hot_keys_and_excludes_rare_keys(spark, data_dir):
    hot_keys = approx_hot_keys(spark, data_dir).collect()
    for source, key in [
        ("profile_responses", "symbol"),
        ("customer_changes", "customer_id"),
    ]:
        counts = Counter(str(row[key]) for row in read(data_dir, source, key))
        total, reported = counts.total(), [
            row for row in hot_keys if row.source_name == source
        ]
        assert {row.key_value for row in reported} >= {
            value for value, count in counts.items() if count >= total / 100
        }
        for row in reported:
            assert row.total_rows == total and counts[row.key_value] >= total / 200
            assert abs(row.estimated_rows - counts[row.key_value]) <= total / 200


def test_row_ids_are_unique_and_input_rows_are_unchanged(spark, data_dir):
    result_df = unique_row_ids(spark, data_dir)
    ids = [row.row_id for row in result_df.collect()]
    assert len(set(ids)) == len(ids) and all(row_id >= 1000 for row_id in ids)
    assert_rows(
        result_df.drop("row_id"),
        read_dataset(spark, data_dir, "symbol_lists").select(result_df.columns[:4]),
    )


def test_preview_returns_up_to_five_complete_rows(spark, data_dir):
    source_rows = Counter(read_dataset(spark, data_dir, "bronze_countries").collect())
    preview_rows = Counter(table_preview(spark, data_dir).collect())
    assert preview_rows <= source_rows and preview_rows.total() == min(
        5, source_rows.total()
    )


def test_sector_predictions_use_training_labels_and_depend_only_on_summary(
    spark, data_dir
):
    profiles = read(
        data_dir,
        "bronze_profiles",
        "symbol",
        "ingested_time",
        "record_id",
        "sector",
        "business_summary",
    )
    latest = get_latest_profiles(
        [row for row in profiles if row["business_summary"] is not None]
    )
    rows = fill_missing_sectors(spark, data_dir).collect()
    expected = [
        (symbol, assign_split(row, row["sector"] is not None), row["sector"])
        for symbol, row in latest.items()
    ]
    assert sorted(row[:3] for row in rows) == sorted(expected)
    assert {row.predicted_sector for row in rows} <= {
        row.sector for row in rows if row.data_role == "train"
    }
    predictions = {
        (latest[row.symbol]["business_summary"], row.predicted_sector) for row in rows
    }
    assert len(predictions) == len(dict(predictions))


def test_market_cap_predictions_are_positive_and_depend_only_on_features(
    spark, data_dir
):
    features = ["total_revenue", "employees", "sector"]
    profiles = read(
        data_dir,
        "bronze_profiles",
        "symbol",
        "ingested_time",
        "record_id",
        "market_cap",
        *features,
    )
    latest = get_latest_profiles(profiles)
    rows = fill_missing_market_caps(spark, data_dir).collect()
    expected = [
        (symbol, assign_split(row, (row["market_cap"] or 0) > 0), row["market_cap"])
        for symbol, row in latest.items()
    ]
    assert sorted(row[:3] for row in rows) == sorted(expected)
    assert all(0 < row.estimated_market_cap < math.inf for row in rows)
    predictions = {
        (tuple(latest[row.symbol][name] for name in features), row.estimated_market_cap)
        for row in rows
    }
    assert len(predictions) == len(dict(predictions))


@pytest.mark.parametrize("size", ["sf0.01", "sf0.1"])
def test_sector_model_beats_majority_class_baseline_on_holdout(spark, samples, size):
    rows = fill_missing_sectors(spark, f"{samples}/{size}").collect()
    [(majority_class, _)] = Counter(
        row.sector for row in rows if row.data_role == "train"
    ).most_common(1)
    test_rows = [row for row in rows if row.data_role == "test"]
    accuracy = fmean(row.predicted_sector == row.sector for row in test_rows)
    assert accuracy >= fmean(row.sector == majority_class for row in test_rows) + 0.3


@pytest.mark.parametrize("size", ["sf0.01", "sf0.1"])
def test_market_cap_model_beats_mean_baseline_on_holdout(spark, samples, size):
    rows = fill_missing_market_caps(spark, f"{samples}/{size}").collect()
    mean_log = fmean(
        math.log(row.market_cap) for row in rows if row.data_role == "train"
    )
    test_rows = [row for row in rows if row.data_role == "test"]
    log_mae = fmean(
        abs(math.log(row.estimated_market_cap / row.market_cap)) for row in test_rows
    )
    assert log_mae <= 0.7 * fmean(
        abs(mean_log - math.log(row.market_cap)) for row in test_rows
    )


def test_holdout_labels_do_not_leak_into_training(spark):
    test_row = {
        "symbol": "A",
        "record_id": 5,
        "sector": "Secret",
        "market_cap": 10**9,
        "business_summary": "oil",
    }
    train_row = {
        "symbol": "B",
        "record_id": 6,
        "sector": "Retail",
        "market_cap": 20,
        "business_summary": "",
    }
    for rows, sector, market_cap in [
        ([test_row], None, None),
        ([test_row, train_row], "Retail", pytest.approx(20)),
    ]:
        profiles_df = create_dataset_df(spark, "bronze_profiles", *rows).withColumn(
            "ingested_time", lit(at(1))
        )
        assert (
            completion.estimate_sectors(profiles_df).where("symbol = 'A'").first()[-1]
            == sector
        )
        assert (
            completion.estimate_market_caps(profiles_df)
            .where("symbol = 'A'")
            .first()[-1]
            == market_cap
        )
