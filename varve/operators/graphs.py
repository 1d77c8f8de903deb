"""Graph algorithms that handle any depth in a logarithmic number of iterations.

Each iteration is materialized to shared storage, which truncates the lineage and tolerates executor loss.
"""

from functools import reduce
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    inline,
    least,
    lit,
    struct,
    when,
    xxhash64,
)

from varve.operators.joins import lookup
from varve.storage.scratch import materialize, materialize_and_count


def resolve_pointer_chains(pointers: DataFrame) -> DataFrame:
    """Follow each ``node``'s single ``next`` pointer until a terminal node is reached.

    Adds the terminal node as ``end`` and the number of ``hops``; both are null if the chain enters a
    cycle. Uses pointer jumping, which doubles the distance covered in every iteration.
    If an iteration resolves no chain, all remaining chains lead to cycles.
    """
    is_unresolved = col("_unfinished")
    current, unresolved_count = materialize_and_count(
        pointers.withColumns(
            {
                "end": col("next"),
                "hops": lit(1).cast("bigint"),
                "_unfinished": lit(True),
            }
        )
    )
    resolved: list[DataFrame] = []
    while unresolved_count:
        jumps = reduce(DataFrame.unionByName, resolved, current).select(
            col("node").alias("end"),
            struct("end", "hops", "_unfinished").alias("_jump"),
        )
        advanced = lookup(current.where(is_unresolved), jumps, ["end"]).withColumns(
            {
                "end": coalesce("_jump.end", "end"),
                "hops": col("hops") + coalesce("_jump.hops", lit(0)),
                "_unfinished": coalesce("_jump._unfinished", lit(False)),
            }
        )
        resolved.append(current.where(~is_unresolved))
        previous_count = unresolved_count
        current, unresolved_count = materialize_and_count(
            advanced.drop("_jump"), is_unresolved
        )
        if unresolved_count == previous_count:
            break
    chains = reduce(DataFrame.unionByName, resolved, current)
    return chains.withColumns(
        {name: when(~is_unresolved, col(name)) for name in ("end", "hops")}
    ).drop("_unfinished")


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` of the undirected edges (``a``, ``b``) with a representative node of its ``component``.

    Uses randomised contraction (Boegeholz, Brand and Todor, "In-database connected component
    analysis", 2020). Each iteration relabels every node with the lowest of itself and its neighbours in a
    new pseudo-random order, which shrinks the graph by a constant factor in expectation regardless of its
    shape. The label mappings are then composed in reverse. Self-loops are ignored.
    """
    mappings = []
    active_edges = edges.where(col("a") != col("b"))
    for seed in count():
        active_edges, edge_count = materialize_and_count(
            _symmetrize_edges(active_edges).distinct()
        )
        if not edge_count:
            break
        min_node = F.min(least(_random_rank("a", seed), _random_rank("b", seed)))[
            "node"
        ]
        mapping = materialize(
            active_edges.groupBy(col("a").alias("node")).agg(
                min_node.alias("component")
            )
        )
        mappings.append(mapping)
        active_edges = _relabel_nodes(
            _relabel_nodes(active_edges, "a", mapping), "b", mapping
        ).where(col("a") < col("b"))

    if not mappings:
        return active_edges.select(col("a").alias("node"), col("b").alias("component"))
    return reduce(
        lambda acc, mapping: _relabel_nodes(mapping, "component", acc),
        reversed(mappings),
    )


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    reversed_edge = struct(col("b").alias("a"), col("a").alias("b"))
    return edges.select(inline(array(struct("a", "b"), reversed_edge)))


def _random_rank(node_column: str, seed: int) -> Column:
    return struct(
        xxhash64(lit(seed), node_column).alias("rank"), col(node_column).alias("node")
    )


def _relabel_nodes(df: DataFrame, column: str, mapping: DataFrame) -> DataFrame:
    new_labels = mapping.select(
        col("node").alias(column), col("component").alias("_new_name")
    )
    joined = lookup(df, new_labels, [column])
    return joined.withColumn(column, coalesce("_new_name", column)).drop("_new_name")
