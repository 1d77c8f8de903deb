"""Mix sources to target weights by upsampling or downsampling their documents.

Word counts are aggregated per source before any shuffle, and sources are never collected to the driver. This supports
millions of sources as well as heavy skew, where one source holds most of the corpus.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    coalesce,
    col,
    explode,
    floor,
    greatest,
    least,
    lit,
    min_by,
    posexplode,
    shiftrightunsigned,
    struct,
    when,
    xxhash64,
)

from varve.llm.corpus import document_struct
from varve.llm.words import words
from varve.operators.joins import lookup
from varve.operators.numbering import add_row_numbers
from varve.storage.scratch import materialize


def assign_cyclic_weights(documents: DataFrame, pattern: Sequence[float]) -> DataFrame:
    """Assign each ``source`` a ``weight`` by cycling through ``pattern``, in code point order with nulls last."""
    sources = documents.select(
        "source", col("source").isNull().alias("is_null")
    ).distinct()
    weight = lit([float(weight) for weight in pattern])[
        ((col("number") - 1) % len(pattern)).cast("int")
    ]
    return add_row_numbers(sources, ["is_null", "source"], "number").select(
        "source", weight.alias("weight")
    )


def plan_mix(
    documents: DataFrame,
    weights: DataFrame,
    budget_ratio: float = 1.0,
    max_rate: float = 3.0,
    seeds: Sequence[int] = range(32),
    tolerance: float = 0.03,
) -> DataFrame:
    """Return each ``source`` with its ``source_size`` and ``target`` in words, and its sampling ``rate`` and ``seed``.

    A budget of ``budget_ratio`` times the corpus word count is allocated in proportion to ``weight``. Each target is
    capped at ``max_rate`` times its source's size, and the excess is redistributed until no source exceeds its cap.
    If every source is capped, the mix is smaller than the budget.

    Each source uses the first of ``seeds`` that brings it within ``tolerance`` of its target, falling back to the
    closest. This only matters for sources with so few documents that sampling variance is significant.

    Null is treated as a regular source. A source with no words or no positive weight gets a target and rate of 0.
    Multiple weights for the same source are summed.
    """
    doc_sizes = materialize(
        _measure_documents(documents).select("key", "size", "identity")
    )
    source_sizes = doc_sizes.groupBy("key").agg(F.sum("size").alias("source_size"))
    weighted = source_sizes.join(
        weights.groupBy(_source_key()).agg(F.sum("weight").alias("weight")),
        "key",
        "left",
    )
    sources = materialize(weighted.withColumn("weight", greatest("weight", lit(0.0))))
    words_per_weight = _compute_water_fill_level(sources, budget_ratio, max_rate)
    target = least(
        col("weight") * words_per_weight, col("source_size") * float(max_rate)
    )
    rates = sources.withColumns(
        {"target": target, "rate": target / greatest("source_size", lit(1))}
    )

    trials = (
        lookup(doc_sizes, rates, ["key"])
        .select(
            "*",
            posexplode(lit(list(seeds)).cast("array<bigint>")).alias("turn", "seed"),
        )
        .groupBy(*rates.columns, "turn", "seed")
        .agg(F.sum(col("size") * _sample_copy_count()).alias("taken"))
    )
    clamped_error = greatest(
        F.abs(col("taken") - col("target")), col("target") * tolerance
    )
    plan = trials.groupBy(*rates.columns).agg(
        min_by("seed", struct(clamped_error, "turn")).alias("seed")
    )
    return materialize(plan.select("key.source", "*").drop("key"))


def _compute_water_fill_level(
    sources: DataFrame, budget_ratio: float, max_rate: float
) -> float:
    """Return the words per unit of weight for uncapped sources. Each iteration redistributes capped sources' excess."""
    level = 0.0
    cap = col("source_size") * float(max_rate)
    while True:
        is_capped = col("weight") * level >= cap
        remaining_words, remaining_weight = sources.agg(
            F.sum(
                col("source_size") * float(budget_ratio)
                - when(is_capped, cap).otherwise(0)
            ),
            F.sum(when(~is_capped, col("weight"))),
        ).first()
        if not remaining_weight or remaining_words / remaining_weight <= level:
            return level
        level = remaining_words / remaining_weight


def count_copies(documents: DataFrame, plan: DataFrame) -> DataFrame:
    """Return each input row's ``document``, ``doc_id``, ``size`` in words, source plan and number of ``copies``.

    A document gets floor(rate) copies, plus one more with probability equal to the rate's fractional part. Sampling
    uses a hash of seed, id and text, so it is deterministic across reruns, task retries and duplicate rows. A null text
    has size 0, and sources missing from the plan get no copies. Texts are never truncated, and empty input returns no
    rows.
    """
    joined = lookup(
        _measure_documents(documents),
        plan.select(_source_key(), "source_size", "target", "rate", "seed"),
        ["key"],
    )
    return joined.withColumn("copies", coalesce(_sample_copy_count(), lit(0))).drop(
        "key", "identity"
    )


def mix(documents: DataFrame, plan: DataFrame) -> DataFrame:
    """Return the mixed corpus, emitting each row unchanged as many times as ``count_copies`` specifies."""
    repeats = explode(array_repeat(lit(True), col("copies").cast("int")))
    return (
        count_copies(documents, plan).select("document", repeats).select("document.*")
    )


def _sample_copy_count() -> Column:
    uniform_draw = shiftrightunsigned(xxhash64("seed", "identity"), 11) / 2**53
    rate = col("rate")
    return floor(rate) + (uniform_draw < rate - floor(rate)).cast("int")


def _measure_documents(documents: DataFrame) -> DataFrame:
    size = F.size(words(col("text"))).cast("bigint")
    doc_hash = xxhash64("doc_id", "text")
    return documents.select(
        document_struct(),
        "doc_id",
        _source_key(),
        size.alias("size"),
        doc_hash.alias("identity"),
    )


def _source_key() -> Column:
    """Wrap ``source`` in a struct to build a null-safe join key."""
    return struct("source").alias("key")
