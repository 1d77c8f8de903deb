"""SQL MERGE as a function that takes two DataFrames and returns the merged rows.

Conditions and values reference the two sides as ``target.<column>`` and ``source.<column>``::

    merge(customers, changes, ["customer_id"],
          matched=[Delete(F.col("source.is_deleted")), Update(from_source("email"))],
          source_only=[Insert(from_source("customer_id", "email"))])
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    any_value,
    coalesce,
    col,
    concat,
    count,
    lit,
    raise_error,
    struct,
    to_json,
    when,
)
from pyspark.sql.types import StructField, StructType

from varve.errors import require_columns
from varve.operators.joins import lookup, salted_lookup

ACTION = "merge_action"
UNCHANGED = "kept"
UPDATED = "updated"
INSERTED = "inserted"


@dataclass(frozen=True)
class Update:
    """Update the given columns of the target row, leaving the others unchanged."""

    values: Mapping[str, Column]
    condition: Column | None = None
    action: str = UPDATED


@dataclass(frozen=True)
class Insert:
    """Insert a row with the given values; the other columns are null."""

    values: Mapping[str, Column]
    condition: Column | None = None
    action: str = INSERTED


@dataclass(frozen=True)
class Delete:
    """Delete the target row from the result."""

    condition: Column | None = None


def from_source(*columns: str) -> dict[str, Column]:
    """Build assignments that copy the given columns from the source row."""
    return {name: col(f"source.{name}") for name in columns}


def merge(
    target: DataFrame,
    source: DataFrame,
    keys: Sequence[str],
    matched: Sequence[Update | Delete] = (),
    source_only: Sequence[Insert] = (),
    target_only: Sequence[Update | Delete] = (),
) -> DataFrame:
    """Merge ``source`` into ``target`` and return the result with each row's ``merge_action``.

    Each row uses the first applicable clause whose condition is true; a target row with no such clause
    is unchanged. Null keys never match. As in SQL, evaluating the result fails if there are ``matched``
    clauses and multiple source rows match one target row.

    Implemented as a left join plus an anti join. Unlike a full outer join, this allows a small source
    to be broadcast, which avoids shuffling the target's rows.
    """
    clauses = (*matched, *source_only, *target_only)
    assigned_columns = [
        name
        for clause in clauses
        if not isinstance(clause, Delete)
        for name in clause.values
    ]
    require_columns(target.columns, [*keys, *assigned_columns], "the target")
    require_columns(source.columns, keys, "the source")

    source_rows = source.select(*keys, struct("*").alias("source"))
    source_agg = source_rows.groupBy(*keys).agg(
        any_value("source").alias("source"), count("*").alias("_partners")
    )
    joined = salted_lookup(
        target.select(*keys, struct("*").alias("target")), source_agg, keys
    )
    if matched:
        joined = joined.where(_assert_single_match(keys))

    is_matched = col("_partners").isNotNull()
    target_clauses = [
        *((is_matched, clause) for clause in matched),
        *((~is_matched, clause) for clause in target_only),
        (lit(True), Update({}, action=UNCHANGED)),
    ]
    target_values = {name: col(f"target.{name}") for name in target.columns}
    merged = _apply_first_matching_clause(
        joined, target_clauses, target.schema, target_values
    )
    if not source_only:
        return merged
    unmatched = lookup(source_rows, target.select(*keys).distinct(), keys, "left_anti")
    insert_clauses = [(lit(True), clause) for clause in source_only]
    return merged.unionByName(
        _apply_first_matching_clause(unmatched, insert_clauses, target.schema, {})
    )


def _assert_single_match(keys: Sequence[str]) -> Column:
    """Build a filter that fails the job on multiple source matches. As a filter, it is safe from column pruning."""
    message = concat(
        lit("several source rows match the target key "), to_json(struct(*keys))
    )
    return when(col("_partners") > 1, raise_error(message)).otherwise(True)


def _apply_first_matching_clause(
    df: DataFrame,
    clauses: Sequence[tuple[Column, Update | Insert | Delete]],
    schema: StructType,
    defaults: Mapping[str, Column],
) -> DataFrame:
    """Apply to each row the first clause that is in scope and whose condition is true."""
    conditions = (
        in_scope if clause.condition is None else in_scope & clause.condition
        for in_scope, clause in clauses
    )
    clause_index = coalesce(
        *(when(condition, index) for index, condition in enumerate(conditions))
    )
    upsert_clauses = {
        index: clause
        for index, (_, clause) in enumerate(clauses)
        if not isinstance(clause, Delete)
    }
    is_selected = {index: col("_clause") == index for index in upsert_clauses}

    def build_output_column(field: StructField) -> Column:
        value = defaults.get(field.name, lit(None))
        for index, clause in upsert_clauses.items():
            if field.name in clause.values:
                value = when(
                    is_selected[index], clause.values[field.name].cast(field.dataType)
                ).otherwise(value)
        return value.alias(field.name)

    action = coalesce(
        *(
            when(is_selected[index], clause.action)
            for index, clause in upsert_clauses.items()
        )
    )
    retained_rows = df.withColumn("_clause", clause_index).where(
        col("_clause").isin(list(upsert_clauses))
    )
    return retained_rows.select(*map(build_output_column, schema), action.alias(ACTION))
