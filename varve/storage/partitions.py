"""Finding the partitions that some rows fall into. One entry per partition is collected."""

from collections.abc import Iterator, Sequence
from datetime import date
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit

from varve.functions.text import quoted


def iter_distinct_dates(rows: DataFrame, day: Column | str) -> Iterator[date]:
    """The rows' distinct days. No job runs unless they are read."""
    for (found,) in rows.select(day).distinct().collect():
        yield found


def build_partition_filter(
    rows: DataFrame, partition_by: Sequence[str]
) -> Column | None:
    """A condition on the partition columns, each by its own values, that holds for all the rows; None without rows."""
    columns = [col(quoted(name)) for name in partition_by]
    if not (found := rows.select(*columns).distinct().collect()):
        return None
    conditions = (
        coalesce(column.isin(sorted(set(values) - {None})), lit(False))
        | (column.isNull() & (None in values))
        for column, values in zip(columns, zip(*found))
    )
    return reduce(and_, conditions, lit(True))
