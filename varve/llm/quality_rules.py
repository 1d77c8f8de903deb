"""Quality rules with cutoffs calibrated on labelled holdout sets to bound the false rejection rate per stratum.

Implements "Learn then Test" (Angelopoulos et al., 2021) on a split of the documents labelled good:

1. A quarter form the *tuning set*: if a stratum's good texts score high on a rule, its cutoff is raised above them.
2. These base cutoffs are scaled by a series of increasing multipliers to form a grid of *candidates*.
3. The rest, the *holdout set*, test each candidate: an exact binomial test must rule out a false rejection rate above
   the limit. A stratum gets the strictest candidate that passes, or no cutoffs if it has too few labels to pass any.

Within a stratum the candidates are nested, so fixed-sequence testing needs no correction. Across strata the
significance level is Bonferroni-corrected, so the guarantee holds for all strata simultaneously. It applies to
documents that pass the fixed base checks, and assumes that labelled documents are sampled independently.

Uses only built-in Spark functions, and only counts per stratum and candidate are aggregated.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    ceil,
    col,
    count_if,
    exp,
    explode,
    floor,
    greatest,
    least,
    lit,
    log,
    pmod,
    posexplode,
    sequence,
    size,
    sqrt,
    stddev_pop,
    struct,
    when,
    xxhash64,
)

from varve.llm.corpus import build_id_set
from varve.llm.signals import compute_text_signals
from varve.operators.checks import all_matches
from varve.operators.joins import lookup
from varve.storage.scratch import materialize

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
CUTOFF_MULTIPLIERS = [1.25**step for step in range(32)]


class Rule(NamedTuple):
    """Rejects a text whose ``count`` per ``unit`` exceeds a cutoff, which is never set below ``strictest``."""

    name: str
    count: str
    unit: str
    strictest: float

    def value(self) -> Column:
        """Return the ratio of ``count`` to ``unit``, or 0 for an empty text."""
        return col(self.count) / greatest(self.unit, lit(1))


RULES = (
    Rule("symbols", "n_symbols", "n_words", 0.1),
    Rule("capitals", "n_capitals", "word_chars", 0.3),
    Rule("long_words", "word_chars", "n_words", 10.0),
    Rule("repeated_lines", "n_dup_lines", "n_lines", 0.3),
    Rule("repeated_phrases", "n_repeat_words", "n_words", 0.3),
)


def calibrate(
    signals: DataFrame,
    labels: DataFrame,
    max_false_rejection: float = 0.05,
    confidence: float = 0.9,
    rules: Sequence[Rule] = RULES,
) -> DataFrame:
    """Calibrate cutoffs per ``stratum`` from ``compute_text_signals`` rows and ``labels`` (``doc_id``, ``quality``).

    With the given ``confidence``, no stratum's cutoffs reject more than ``max_false_rejection`` of its good documents.
    Returns one row per stratum with ``n_holdout`` (good holdout documents), ``n_allowed`` (rejections the test allows),
    ``n_rejected`` (observed rejections), and ``cutoffs`` by rule name, which is null if no candidate passed.

    Only ``quality`` 1 counts as good. Rows and labels are deduplicated, and null is treated as a regular stratum.
    """
    if not (0 < max_false_rejection < 1 and 0 < confidence < 1):
        raise ValueError(
            "the false rejection rate and the confidence lie between 0 and 1"
        )
    positives = materialize(
        signals.join(_get_high_quality_ids(labels), "doc_id", "left_semi")
        .where(~_fails_base_checks())
        .select(
            "doc_id", _stratum_key(), *(rule.value().alias(rule.name) for rule in rules)
        )
        .distinct()
    )
    is_tuning = pmod(xxhash64("doc_id"), lit(4)) == 0

    def tune_cutoff(rule: Rule) -> Column:
        value = when(is_tuning, col(rule.name))
        return greatest(
            F.round(avg(value) + 3 * stddev_pop(value), 4), lit(rule.strictest)
        ).alias(rule.name)

    base_cutoffs = struct(*map(tune_cutoff, rules)).alias("lowest")
    strata = materialize(
        positives.groupBy("key").agg(
            base_cutoffs, count_if(~is_tuning).alias("n_holdout")
        )
    )
    alpha = (1 - confidence) / max(strata.count(), 1)
    grid = strata.join(
        compute_allowed_failures(strata, "n_holdout", max_false_rejection, alpha),
        "n_holdout",
        "left",
    ).select("*", posexplode(lit(CUTOFF_MULTIPLIERS)).alias("rung", "factor"))

    def is_rejected_at(factor: Column) -> Column:
        return greatest(
            lit(False),
            *(col(rule.name) > col("lowest")[rule.name] * factor for rule in rules),
        )

    rejection_counts = (
        lookup(positives.where(~is_tuning), strata, ["key"])
        .select(
            "key",
            posexplode(F.filter(lit(CUTOFF_MULTIPLIERS), is_rejected_at)).alias(
                "rung", "factor"
            ),
        )
        .groupBy("key", "rung")
        .agg(F.count("*").alias("n_rejected"))
    )
    candidates = grid.join(rejection_counts, ["key", "rung"], "left").fillna(
        {"n_rejected": 0}
    )
    cutoffs = struct(
        *((col("lowest")[rule.name] * col("factor")).alias(rule.name) for rule in rules)
    )
    passing = when(
        col("n_rejected") <= col("n_allowed"),
        struct("rung", "n_rejected", cutoffs.alias("cutoffs")),
    )
    strictest = candidates.groupBy("key", "n_holdout", "n_allowed").agg(
        F.min(passing).alias("chosen")
    )
    return materialize(
        strictest.select(
            "key.stratum",
            "n_holdout",
            "n_allowed",
            "chosen.n_rejected",
            "chosen.cutoffs",
        )
    )


def compute_allowed_failures(
    samples: DataFrame, size_col: str, rate: float, alpha: float
) -> DataFrame:
    """Compute ``n_allowed`` per distinct sample size n: the largest k with P(Binomial(n, rate) <= k) <= alpha, or null.

    Probabilities are accumulated in log space from the ratios of consecutive terms. By Hoeffding's inequality, terms
    more than 5 * sqrt(n) from the mean sum to less than 1e-21, which is negligible in double precision.
    """
    n, k = col(size_col), col("k")
    min_k = greatest(floor(n * rate - 5 * sqrt(n)), lit(0))
    max_k = least(ceil(n * rate + 5 * sqrt(n)), n)
    log_ratio = when(k > min_k, log((n - k + 1) / k * (rate / (1 - rate)))).otherwise(
        0.0
    )
    size_window = Window.partitionBy(size_col)
    cumulative_window = size_window.orderBy(k)
    return (
        samples.select(size_col)
        .distinct()
        .withColumn("k", explode(sequence(min_k, max_k)))
        .withColumn("log_weight", F.sum(log_ratio).over(cumulative_window))
        .withColumn(
            "weight", exp(col("log_weight") - F.max("log_weight").over(size_window))
        )
        .withColumn(
            "tail",
            F.sum("weight").over(cumulative_window) / F.sum("weight").over(size_window),
        )
        .groupBy(size_col)
        .agg(F.max(when(col("tail") <= alpha, k)).alias("n_allowed"))
    )


def apply_rules(
    signals: DataFrame, calibration: DataFrame, rules: Sequence[Rule] = RULES
) -> DataFrame:
    """Add ``base_failed``, ``broken_rules`` and ``kept`` to every ``compute_text_signals`` row.

    A text fails the base checks if it has fewer than 50 words (including null and empty texts) or if over half of its
    words are repeated. Other texts are kept unless they exceed a cutoff for their stratum; a value equal to the cutoff
    passes. Duplicate rows and rows with a null id are evaluated normally, and empty input gives an empty result.
    """
    cutoffs = calibration.select(_stratum_key(), "cutoffs")
    violations = all_matches(
        {rule.name: rule.value() > col("cutoffs")[rule.name] for rule in rules}
    )
    return lookup(signals.select("*", _stratum_key()), cutoffs, ["key"]).select(
        *signals.columns,
        _fails_base_checks().alias("base_failed"),
        (~_fails_base_checks() & (size(violations) == 0)).alias("kept"),
        violations.alias("broken_rules"),
    )


def filter_by_rules(
    documents: DataFrame, labels: DataFrame, stratum: str = "lang"
) -> DataFrame:
    """Calibrate the rules on the labelled documents and return all documents that pass, with their original columns."""
    labelled = documents.join(_get_high_quality_ids(labels), "doc_id", "left_semi")
    calibration = calibrate(compute_text_signals(labelled, stratum), labels)
    return (
        apply_rules(compute_text_signals(documents, stratum), calibration)
        .where("kept")
        .select("document.*")
    )


def _get_high_quality_ids(labels: DataFrame) -> DataFrame:
    return build_id_set(labels.where(col("quality") == 1))


def _fails_base_checks() -> Column:
    return (col("n_words") < MIN_WORDS) | (
        100 * col("n_repeat_words") > MAX_REPEAT_PERCENT * col("n_words")
    )


def _stratum_key() -> Column:
    """Wrap the stratum in a struct to make a null-safe join key."""
    return struct("stratum").alias("key")
