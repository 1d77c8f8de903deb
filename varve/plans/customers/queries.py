"""Query entry points for the customer jobs and reports."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from varve.operators import full_extracts, history, scd
from varve.plans import RUN_TIME
from varve.plans.customers import jobs
from varve.plans.customers.jobs import ATTRIBUTES, CUSTOMER
from varve.sources.datasets import read_dataset, register_dataset
from varve.storage.lakehouse import SILVER, Lakehouse

REPORTING_TIMESTAMPS = tuple(
    datetime(2026, month, 1, tzinfo=UTC) for month in (1, 2, 3)
)


def customer_scd2_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the full customer extract and return the updated dimension."""
    lake = Lakehouse.temporary(spark)
    jobs.dimension_table(lake).append(_read_dimension(spark, data_dir))
    return jobs.merge_extract(lake, _read_snapshot(spark, data_dir)).read()


def customer_scd2_close_deleted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dimension after a merge that also expires customers missing from the extract."""
    lake = _create_lake_with_dimension(spark, data_dir)
    return jobs.merge_extract(
        lake, _read_snapshot(spark, data_dir), close_deleted_at=RUN_TIME
    ).read()


def customer_scd2_content_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dimension after a merge that creates versions only when tracked columns change."""
    return jobs.merge_changed_content(
        _create_lake_with_dimension(spark, data_dir), _read_snapshot(spark, data_dir)
    ).read()


def merge_update_insert_delete(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the change feed into the customer table and return its rows with their merge actions."""
    table = register_dataset(
        Lakehouse.temporary(spark).table(SILVER, "customers"),
        data_dir,
        "customer_snapshot",
    )
    return jobs.apply_change_feed(table, _read_changes(spark, data_dir))


def customer_history_with_late_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the history rebuilt in event-time order, including late-arriving changes."""
    table = jobs.fold_in_late_changes(
        _create_lake_with_dimension(spark, data_dir), _read_changes(spark, data_dir)
    )
    return table.read().select(
        "customer_id", "valid_from", *ATTRIBUTES, "valid_to", "is_current", "is_active"
    )


def customer_merge_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the change feed by arrival date and return the updated dimension."""
    return jobs.replay_changes(
        _create_lake_with_dimension(spark, data_dir), _read_changes(spark, data_dir)
    ).read()


def changed_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return extract rows that are newer than a matching current row, along with the previous values."""
    previous_columns = {
        "previous_email": "email",
        "previous_updated": "datetime_updated",
    }
    return scd.filter_newer_than_current(
        _read_snapshot(spark, data_dir),
        _read_dimension(spark, data_dir),
        CUSTOMER,
        previous_columns,
    )


def customer_merge_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the merge action for each customer without writing anything."""
    return full_extracts.preview_merge(
        _read_dimension(spark, data_dir), _read_snapshot(spark, data_dir), CUSTOMER
    )


def customers_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the customer versions valid at each reporting timestamp."""
    return history.get_versions_as_of(
        _read_dimension(spark, data_dir), CUSTOMER, REPORTING_TIMESTAMPS, ATTRIBUTES
    )


def scd2_collapse_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collapse contiguous versions that have identical attributes."""
    return history.collapse_versions(
        _read_dimension(spark, data_dir), CUSTOMER, ATTRIBUTES
    )


def scd2_integrity_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the SCD2 integrity violations for each customer with an invalid history."""
    return history.audit_history(_read_dimension(spark, data_dir), CUSTOMER)


def _read_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_dataset(spark, data_dir, "dim_customer")


def _read_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_dataset(spark, data_dir, "customer_snapshot")


def _read_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_dataset(spark, data_dir, "customer_changes")


def _create_lake_with_dimension(spark: SparkSession, data_dir: str) -> Lakehouse:
    lake = Lakehouse.temporary(spark)
    register_dataset(jobs.dimension_table(lake), data_dir, "dim_customer")
    return lake
