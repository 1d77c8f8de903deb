"""Build, query, compact and audit SCD Type 2 histories.

A version is valid from ``valid_from`` (inclusive) to ``valid_to`` (exclusive); a null ``valid_to`` is open-ended.
"""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_set,
    count_if,
    explode,
    inline,
    isnull,
    lit,
    max_by,
    struct,
    when,
)

from varve.operators.checks import all_not_null
from varve.operators.dedupe import latest_per_key
from varve.operators.dimension import Dimension
from varve.operators.joins import lookup, salted_lookup
from varve.operators.windows import Last, Lead, OrderedGroups, Lag, RunningCount


def is_valid_at(spec: Dimension, timestamp: Column) -> Column:
    """Return a condition that is true if the version is valid at ``timestamp``."""
    end = col(spec.valid_to)
    return (col(spec.valid_from) <= timestamp) & (end.isNull() | (end > timestamp))


def build_history_from_loads(
    loads: DataFrame, keys: Sequence[str], loaded_at: str, content: Sequence[str]
) -> DataFrame:
    """Build numbered versions from repeated full loads, starting a new one whenever ``content`` changes.

    Conflicts within a load resolve to the highest ``content`` value. A key missing from a load is not expired.
    """

    def deduplicate_per_load(df: DataFrame) -> DataFrame:
        return df.groupBy(*keys, loaded_at).agg(
            F.max(struct(*content)).alias("_content")
        )

    versions = (
        OrderedGroups.of(
            loads.where(all_not_null(keys)), keys, [loaded_at], deduplicate_per_load
        )
        .with_columns(_before=Lag(col("_content")))
        .where(~col("_content").eqNullSafe(col("_before")))
        .with_columns(version_no=RunningCount(), valid_to=Lead(col(loaded_at)))
        .rows()
    )
    return versions.select(
        *keys,
        "version_no",
        "_content.*",
        col(loaded_at).alias("valid_from"),
        "valid_to",
        col("valid_to").isNull().alias("is_current"),
    )


def chain_events(
    events: DataFrame,
    spec: Dimension,
    precedence: Sequence[str],
    is_deleted: str | None = None,
) -> DataFrame:
    """Set each event's ``valid_to`` to the next ``valid_from`` for its key, regardless of arrival order.

    Among events with the same timestamp, the one with the highest ``precedence`` is kept. If ``is_deleted``
    is given, all rows of a key whose last event is a delete are marked inactive.
    """

    def deduplicate_events(df: DataFrame) -> DataFrame:
        return latest_per_key(df, [*spec.keys, spec.valid_from], precedence)

    window_funcs = {spec.valid_to: Lead(col(spec.valid_from))}
    if is_deleted is not None:
        window_funcs[spec.is_active] = Last(~col(is_deleted))
    versions = (
        OrderedGroups.of(events, spec.keys, [spec.valid_from], deduplicate_events)
        .with_columns(**window_funcs)
        .rows()
    )
    return versions.withColumn(spec.is_current, col(spec.valid_to).isNull())


def collapse_versions(
    dimension: DataFrame, spec: Dimension, attributes: Sequence[str]
) -> DataFrame:
    """Merge contiguous versions with equal ``attributes``. Versions are not merged across gaps or overlaps.

    Returns one row per run of versions, with its ``version_no`` and its number of distinct ``merged_versions``.
    """
    valid_rows = dimension.where(all_not_null([*spec.keys, spec.valid_from]))
    versions = valid_rows.select(
        *spec.keys, *attributes, spec.valid_from, spec.valid_to
    )
    nulls_last = [
        expr
        for name in (spec.valid_to, *attributes)
        for expr in (isnull(name), col(name))
    ]
    order = [col(spec.valid_from), *nulls_last]

    def build_boundary(timestamp_column: str) -> Column:
        return struct(col(timestamp_column).alias("_time"), *attributes)

    is_run_start = ~build_boundary(spec.valid_from).eqNullSafe(col("_before"))
    return (
        OrderedGroups.of(versions, spec.keys, order)
        .with_columns(_before=Lag(build_boundary(spec.valid_to)))
        .with_columns(version_no=RunningCount(is_run_start), _position=RunningCount())
        .aggregate(
            ["version_no", *attributes],
            F.min(spec.valid_from).alias(spec.valid_from),
            max_by(spec.valid_to, "_position").alias(spec.valid_to),
            F.count("*").alias("merged_versions"),
        )
    )


def audit_history(dimension: DataFrame, spec: Dimension) -> DataFrame:
    """Return one row per non-null key and integrity ``problem``, with the affected ``row_count``.

    A key should have exactly one current row, and each of its versions should have a unique start
    time and end exactly where the next one starts.
    """
    start = col(spec.valid_from)
    end = col(spec.valid_to)
    is_current = col(spec.is_current)
    versions = dimension.where(spec.has_key()).select(
        *spec.keys, start, end, is_current
    )

    def count_per_start(df: DataFrame) -> DataFrame:
        return df.groupBy(*spec.keys, start).agg(F.count("*").alias("_rows_at_start"))

    starts = (
        OrderedGroups.of(
            versions.where(start.isNotNull()), spec.keys, [start], count_per_start
        )
        .with_columns(_next_start=Lead(start))
        .rows()
    )

    next_start = col("_next_start")
    current_count = count_if(is_current)
    problem_counts = {
        "no_current": when(current_count == 0, F.count("*")),
        "many_current": when(current_count > 1, current_count),
        "missing_start": count_if(start.isNull()),
        "repeated_start": count_if(col("_rows_at_start") > 1),
        "backward": count_if(end < start),
        "open_history": count_if(~is_current & end.isNull()),
        "overlap": count_if(
            next_start.isNotNull() & (end.isNull() | (end > next_start))
        ),
        "gap": count_if(end < next_start),
    }
    return (
        salted_lookup(versions, starts, [*spec.keys, spec.valid_from])
        .groupBy(*spec.keys)
        .agg(*(count.alias(name) for name, count in problem_counts.items()))
        .unpivot(list(spec.keys), list(problem_counts), "problem", "row_count")
        .where(col("row_count") > 0)
    )


def get_versions_as_of(
    dimension: DataFrame,
    spec: Dimension,
    timestamps: Sequence[datetime],
    columns: Sequence[str],
) -> DataFrame:
    """Return each key's version at each timestamp (``as_of``) in a single scan.

    ``match_count`` is the number of valid versions. If there are several, the one with the latest start
    is selected, with ties broken by the highest ``columns`` values.
    """
    as_of_times = array(*map(lit, sorted(set(timestamps))))
    valid_versions = dimension.where(spec.has_key()).withColumn(
        "as_of",
        explode(F.filter(as_of_times, lambda timestamp: is_valid_at(spec, timestamp))),
    )
    latest_versions = valid_versions.groupBy("as_of", *spec.keys).agg(
        F.max(struct(spec.valid_from, *columns)).alias("_version"),
        F.count("*").alias("match_count"),
    )
    output_columns = [f"_version.{name}" for name in (*columns, spec.valid_from)]
    return latest_versions.select("as_of", *spec.keys, *output_columns, "match_count")


def join_versions_as_of(
    facts: DataFrame, dimension: DataFrame, spec: Dimension, date_column: str
) -> DataFrame:
    """Add the surrogate key and start time of the version that was valid on each fact's ``date_column``.

    If several are valid, the latest start is selected, then the highest surrogate key; ``candidate_count``
    counts their distinct surrogate keys. To avoid join fan-out, facts are first reduced to their distinct
    dates per key, a naturally bounded set, and the version resolved for each date is joined back.
    """
    fact_dates = facts.groupBy(*spec.keys).agg(collect_set(date_column).alias("_days"))
    versions = dimension.select(
        *spec.keys, spec.surrogate_key, spec.valid_from, spec.valid_to
    )
    candidates = (
        salted_lookup(versions, fact_dates, spec.keys, "inner")
        .withColumn(
            date_column,
            explode(F.filter("_days", lambda fact_date: is_valid_at(spec, fact_date))),
        )
        .groupBy(*spec.keys, date_column, spec.surrogate_key)
        .agg(F.max(spec.valid_from).alias(spec.valid_from))
    )
    latest_version = F.max(struct(spec.valid_from, spec.surrogate_key))
    versions_by_date = candidates.groupBy(*spec.keys, date_column).agg(
        *(
            latest_version[name].alias(name)
            for name in (spec.surrogate_key, spec.valid_from)
        ),
        F.count("*").alias("candidate_count"),
    )
    return lookup(facts, versions_by_date, [*spec.keys, date_column]).fillna(
        0, "candidate_count"
    )


def detect_attribute_changes(
    records: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    attributes: Sequence[str],
) -> DataFrame:
    """Return one row per record and attribute that changed since the previous record in ``order``.

    Duplicate records count once. The result has the key and order columns, plus ``attribute_name``,
    ``old_value`` and ``new_value`` as strings.
    """
    states = records.select(*keys, *order, struct(*attributes).alias("_now"))
    with_previous = (
        OrderedGroups.of(states, keys, order)
        .with_columns(_before=Lag(col("_now")))
        .rows()
    )
    comparisons = [
        struct(
            lit(name).alias("attribute_name"),
            col("_before")[name].cast("string").alias("old_value"),
            col("_now")[name].cast("string").alias("new_value"),
        )
        for name in attributes
    ]
    return (
        with_previous.where(col("_before") != col("_now"))
        .select(*keys, *order, inline(array(*comparisons)))
        .where(~col("old_value").eqNullSafe(col("new_value")))
    )
