"""Change detection across the dated snapshots of a series, such as a feed's daily lists.

``items_df`` must have at most one row per series, date and key. ``snapshots_df`` is any DataFrame
that lists the dates of each series, so that empty snapshots are included too. Every window partition
here has at most one row per date, regardless of snapshot size.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    count,
    inline,
    lag,
    lead,
    lit,
    max_by,
    struct,
    when,
)

from varve.operators.joins import lookup


def diff_snapshots(
    items_df: DataFrame,
    snapshots_df: DataFrame,
    series_col: str,
    date_col: str,
    key_col: str,
    value: str,
    changed: str,
) -> DataFrame:
    """Return one row per key that differs between a snapshot and the previous one.

    ``change`` is ``added``, ``removed`` or, when the value differs, the label passed as ``changed``.
    The output also includes ``old_value``, ``new_value`` and ``previous_date``.
    """
    key_window = Window.partitionBy(series_col, key_col).orderBy(date_col)
    history_df = items_df.withColumns(
        {
            "_seen_before": lag(date_col).over(key_window),
            "_value_before": lag(value).over(key_window),
            "_seen_next": lead(date_col).over(key_window),
        }
    )
    snapshot_date = col(date_col)
    previous_date = col("_previous_day")
    next_date = col("_next_day")
    current_value = col(value)
    previous_value = col("_value_before")
    null_value = lit(None)
    no_gap_before = previous_date.eqNullSafe(col("_seen_before"))
    no_gap_after = next_date.eqNullSafe(col("_seen_next"))

    def build_event(
        change_type: str,
        old_date: Column,
        new_date: Column,
        old_value: Column,
        new_value: Column,
    ) -> Column:
        return struct(
            new_date.alias(date_col),
            col(key_col),
            lit(change_type).alias("change"),
            old_value.alias("old_value"),
            new_value.alias("new_value"),
            old_date.alias("previous_date"),
        )

    events = array(
        when(
            ~no_gap_before,
            build_event(
                "added", previous_date, snapshot_date, null_value, current_value
            ),
        ),
        when(
            no_gap_before
            & previous_date.isNotNull()
            & ~current_value.eqNullSafe(previous_value),
            build_event(
                changed, previous_date, snapshot_date, previous_value, current_value
            ),
        ),
        when(
            ~no_gap_after,
            build_event("removed", snapshot_date, next_date, current_value, null_value),
        ),
    )
    joined_df = lookup(
        history_df,
        _build_snapshot_calendar(snapshots_df, series_col, date_col),
        [series_col, date_col],
    )
    return joined_df.select(series_col, inline(array_compact(events)))


def compute_membership_periods(
    items_df: DataFrame,
    snapshots_df: DataFrame,
    series_col: str,
    date_col: str,
    key_col: str,
) -> DataFrame:
    """Return one row per maximal run of consecutive snapshots that contain a key.

    The output includes ``first_date``, ``last_date``, ``snapshot_count``, ``left_on`` (the first
    snapshot after the run) and ``is_current``.
    """
    row_number = F.row_number().over(
        Window.partitionBy(series_col, key_col).orderBy(date_col)
    )
    joined_df = lookup(
        items_df.withColumn("_appearance_no", row_number),
        _build_snapshot_calendar(snapshots_df, series_col, date_col),
        [series_col, date_col],
    )
    # Gaps and islands: the number of snapshots a key has missed so far is constant within a run.
    island_id = (col("_snapshot_no") - col("_appearance_no")).alias("_missed")
    removal_date = max_by("_next_day", date_col)
    return (
        joined_df.groupBy(series_col, key_col, island_id)
        .agg(
            F.min(date_col).alias("first_date"),
            F.max(date_col).alias("last_date"),
            count("*").alias("snapshot_count"),
            removal_date.alias("left_on"),
            removal_date.isNull().alias("is_current"),
        )
        .drop("_missed")
    )


def _build_snapshot_calendar(
    snapshots_df: DataFrame, series_col: str, date_col: str
) -> DataFrame:
    """Return the distinct dates of each series, with a sequence number and the previous and next date."""
    series_window = Window.partitionBy(series_col).orderBy(date_col)
    return (
        snapshots_df.select(series_col, date_col)
        .distinct()
        .withColumns(
            {
                "_snapshot_no": F.row_number().over(series_window),
                "_previous_day": lag(date_col).over(series_window),
                "_next_day": lead(date_col).over(series_window),
            }
        )
    )
