from datetime import date

from tests.support import assert_rows, at, create_dataset_df
from varve.plans.profiles import jobs, quality
from varve.sources.datasets import read_dataset


def test_routes_each_profile_to_clean_or_quarantine_exactly_once(
    spark, lake, sample_data
):
    profiles_df, currencies_df = (
        read_dataset(spark, sample_data, name)
        for name in ("bronze_profiles", "dim_currency")
    )
    for _ in range(2):
        quality.quarantine_failures(lake, profiles_df, currencies_df)
    clean_df = quality.clean_table(lake).read()
    quarantined_df = quality.quarantine_table(lake).read()
    assert_rows(clean_df.union(quarantined_df.drop("failed_rules")), profiles_df)
    assert_rows(
        quarantined_df.selectExpr("size(failed_rules) > 0").distinct(), [(True,)]
    )
    assert_rows(
        quality.check_expectations(clean_df, currencies_df)
        .select("failed_rules")
        .distinct(),
        [([],)],
    )


def test_recomputing_date_overwrites_only_its_summary_rows(spark, lake):
    def publish(market_caps_by_day: dict[int, int]):
        rows = (
            {"symbol": "AB", "ingested_time": at(day), "market_cap": cap}
            for day, cap in market_caps_by_day.items()
        )
        return jobs.publish_market_caps(
            lake,
            create_dataset_df(spark, "bronze_profiles", *rows),
            create_dataset_df(spark, "dim_currency"),
        )

    publish({2: 20, 3: 30})
    summary_df = publish({3: 31}).read().select("ingest_date", "total_market_cap")
    assert_rows(summary_df, [(date(2026, 3, 2), 20), (date(2026, 3, 3), 31)])
    assert_rows(
        publish({3: 0}).read().select("ingest_date", "total_market_cap"),
        [(date(2026, 3, 2), 20)],
    )
