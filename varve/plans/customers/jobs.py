"""Customer load jobs. Each rewrites its table, so a failed run leaves the existing data intact."""

from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, lit

from varve.functions.times import utc_date
from varve.operators import full_extracts
from varve.operators.catch_up import replay_batches
from varve.operators.checks import validate_rows
from varve.operators.dedupe import latest_per_key
from varve.operators.dimension import Dimension
from varve.operators.history import chain_events
from varve.operators.merge import Delete, Insert, Update, from_source
from varve.operators.scd import source_is_newer
from varve.plans.dimensions import add_versions, merge_into
from varve.storage import scratch
from varve.storage.lakehouse import SILVER, Lakehouse
from varve.storage.table import Table

CUSTOMER = Dimension(keys=("customer_id",), changed_at="datetime_updated")
ATTRIBUTES = ("email", "first_name")
# Orders a customer's changes by event time, regardless of arrival time.
CHANGE_ORDER = ("datetime_updated", "change_id")

_WATERMARK_PROPERTY = "varve.changes_applied_through"


def dimension_table(lake: Lakehouse) -> Table:
    return lake.table(SILVER, "dim_customer", ["is_current"])


def rejects_table(lake: Lakehouse) -> Table:
    """Return the table of rows rejected from the latest extract, with their rejection reasons."""
    return lake.table(SILVER, "customer_snapshot_rejects")


def repair_rejects_table(lake: Lakehouse) -> Table:
    """Return the table of invalid rows removed from the dimension during a history rebuild."""
    return lake.table(SILVER, "dim_customer_unplaced")


@scratch.scope()
def merge_extract(
    lake: Lakehouse, snapshot: DataFrame, close_deleted_at: datetime | None = None
) -> Table:
    """Merge a full extract: expire changed versions, insert new ones and deactivate missing customers.

    If ``close_deleted_at`` is set, the open versions of missing customers also expire at that time.
    IDs with conflicting source rows are left unchanged, and those rows go to the rejects table.
    """
    table = dimension_table(lake)
    dimension = table.read()
    CUSTOMER.check(dimension, snapshot)
    extract, conflicts = full_extracts.materialize_extract(snapshot, CUSTOMER)
    rejects_table(lake).replace(conflicts)
    table.rewrite(
        full_extracts.merge_extract(dimension, extract, CUSTOMER, close_deleted_at)
    )
    return table


@scratch.scope()
def merge_changed_content(
    lake: Lakehouse, snapshot: DataFrame, tracked: Sequence[str] = ATTRIBUTES
) -> Table:
    """Merge an extract, creating a new version only when a ``tracked`` column has changed.

    No customers are deactivated. Conflicting rows and rows with a null ID go to the rejects table.
    """
    table = dimension_table(lake)
    dimension = table.read()
    CUSTOMER.check(dimension, snapshot, *tracked)
    extract, conflicts = full_extracts.materialize_extract(snapshot, CUSTOMER)
    rejects_table(lake).replace(conflicts.union(extract.keyless_rows()))
    changes = full_extracts.detect_content_changes(
        extract.undisputed_rows(), dimension, CUSTOMER, tracked
    )
    add_versions(table, changes, CUSTOMER)
    return table


def apply_change_feed(table: Table, changes: DataFrame) -> DataFrame:
    """Merge each customer's latest change into a current-state table, deleting rows with a null ID."""
    is_newer = source_is_newer("datetime_updated")
    is_deletion = col("source.is_deleted")
    values = from_source("customer_id", *ATTRIBUTES, "datetime_updated")
    return merge_into(
        table,
        latest_per_key(changes, CUSTOMER.keys, CHANGE_ORDER),
        CUSTOMER.keys,
        matched=[Delete(is_newer & is_deletion), Update(values, is_newer)],
        source_only=[Insert(values, ~is_deletion)],
        target_only=[Delete(isnull("target.customer_id"))],
    )


@scratch.scope()
def fold_in_late_changes(lake: Lakehouse, changes: DataFrame) -> Table:
    """Rebuild the history in event-time order from existing version start times and the change feed.

    On a timestamp tie, a change takes precedence over an existing version. A deletion expires a
    version without leaving a tombstone, so ``changes`` must be the full feed, not an increment.
    Existing rows with a null ID or ``valid_from`` are moved to the repair rejects table.
    """
    table = dimension_table(lake)
    dimension = table.read()
    failure_conditions = {
        "missing_id": isnull("customer_id"),
        "missing_start": isnull("valid_from"),
    }
    valid_df, rejected_df = validate_rows(dimension, failure_conditions)
    common_columns = ["customer_id", *ATTRIBUTES, "datetime_updated"]
    events = valid_df.select(
        *common_columns, "valid_from", lit(False).alias("is_deleted")
    ).unionByName(
        changes.select(
            *common_columns,
            col("datetime_updated").alias("valid_from"),
            "is_deleted",
            "change_id",
        ),
        allowMissingColumns=True,
    )
    history = chain_events(
        events, CUSTOMER, ["change_id", *ATTRIBUTES, "datetime_updated"], "is_deleted"
    )

    repair_rejects = repair_rejects_table(lake).create(rejected_df.schema)
    repair_rejects.append(rejected_df.exceptAll(repair_rejects.read()))
    table.rewrite(history.where(~col("is_deleted")).select(*dimension.columns))
    return table


def get_watermark(lake: Lakehouse) -> date | None:
    """Return the last arrival date processed by ``replay_changes``, if any."""
    watermark = dimension_table(lake).layout().properties.get(_WATERMARK_PROPERTY)
    return None if watermark is None else date.fromisoformat(watermark)


@scratch.scope()
def replay_changes(
    lake: Lakehouse, changes: DataFrame, through: date | None = None
) -> Table:
    """Replay unprocessed changes as daily batches by UTC arrival date, up to and including ``through``.

    Each batch applies the latest change per customer. The watermark is committed atomically with
    the new table version, so a restart never applies a date twice. Because dates are never
    reprocessed, only apply a date after it has ended.
    """
    table = dimension_table(lake)
    arrival_date = col("arrival_date")
    pending_df = changes.withColumn("arrival_date", utc_date("arrived_at"))
    if (watermark := get_watermark(lake)) is not None:
        pending_df = pending_df.where(arrival_date > watermark)
    if through is not None:
        pending_df = pending_df.where(arrival_date <= through)
    new_watermark = pending_df.agg(F.max(arrival_date)).first()[0]
    if new_watermark is not None:
        daily_changes = latest_per_key(
            pending_df, [*CUSTOMER.keys, "arrival_date"], CHANGE_ORDER
        )
        replayed_df = replay_batches(
            table.read(), daily_changes, CUSTOMER, "arrival_date", "is_deleted"
        )
        table.rewrite(replayed_df, {_WATERMARK_PROPERTY: new_watermark.isoformat()})
    return table
