"""Impute missing attributes with simple models.

Both models are fitted by distributed aggregation. Per-word and per-category parameters stay in
DataFrames that are joined to the input, so there is no limit on vocabulary size or category cardinality.
"""

from collections.abc import Sequence
from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    col,
    collate,
    collect_list,
    count,
    desc,
    exp,
    explode,
    expr,
    greatest,
    inline,
    least,
    lit,
    log1p,
    lower,
    regexp_extract_all,
    sha2,
    struct,
    unhex,
)

from varve.operators.joins import lookup, salted_lookup
from varve.storage.scratch import materialize

# Weight of a word's corpus frequency in its per-category probability (Jelinek-Mercer smoothing).
_SMOOTHING = 0.5
# Logarithms are quantized to multiples of this unit, so that their sums don't depend on summation order.
_LOG_UNIT = 1e-6
_RIDGE_PENALTY = 1e-3
# Pseudo-count of zero-effect rows that shrinks each category's effect towards zero.
_EFFECT_PENALTY = 1.0
# Clipping bound for log predictions, which keeps their exponentials finite and positive.
_MAX_LOG = 700.0


def predict_category(
    df: DataFrame, train_df: DataFrame, text_col: str, label_col: str, output_col: str
) -> DataFrame:
    """Predict ``label_col`` from the words in ``text_col`` with naive Bayes. Ties resolve to the lowest label.

    A word counts once per document, so one long document can't outweigh many short ones. It is smoothed
    towards its corpus frequency, which gives it the same probability in every category where it is unseen. A
    document is therefore scored only against categories that share a word with it, and the majority class.

    The model is fitted on ``train_df`` only. If there are no labelled rows, the prediction is null.
    """
    normalized = lower(collate(coalesce(text_col, lit("")), "en")).cast("string")
    word = explode(
        array_distinct(regexp_extract_all(normalized, lit(r"[\p{L}\p{N}]+"), 0))
    ).alias("_word")
    labelled = train_df.where(col(label_col).isNotNull()).select(
        col(label_col).alias("_label"), text_col
    )
    priors = materialize(
        labelled.groupBy("_label").agg(_whole(F.log(count("*"))).alias("_prior"))
    )
    if (majority_class := priors.orderBy(desc("_prior"), "_label").first()) is None:
        return df.withColumn(
            output_col, lit(None).cast(train_df.schema[label_col].dataType)
        )

    hashed = df.withColumn("_text", unhex(sha2(normalized, 256)))
    tokens = materialize(hashed.select("_text", word).distinct())
    scores = (
        salted_lookup(
            tokens,
            _compute_word_log_ratios(labelled.select("_label", word)),
            ["_word"],
            "inner",
        )
        .select("_text", inline("_evidence"))
        .groupBy("_text", "_label")
        .agg(F.sum("_weight").alias("_weight"))
    )
    sort_key = struct((-col("_weight") - col("_prior")).alias("cost"), "_label")
    best = (
        lookup(scores, priors, ["_label"])
        .groupBy("_text")
        .agg(F.min(sort_key).alias("_best"))
    )
    fallback_cost = lit(-majority_class["_prior"]).cast("bigint")
    fallback = struct(
        fallback_cost.alias("cost"), lit(majority_class["_label"]).alias("_label")
    )
    return lookup(hashed, best, ["_text"]).select(
        *df.columns, least("_best", fallback)["_label"].alias(output_col)
    )


def _compute_word_log_ratios(tokens: DataFrame) -> DataFrame:
    """Compute each word's log-likelihood ratio in every category that contains it, relative to those that don't."""
    counts = materialize(
        tokens.groupBy("_word", "_label").agg(count("*").alias("_count"))
    )
    total = counts.agg(F.sum("_count")).first()[0] or 1
    for key in ("_word", "_label"):
        counts = lookup(
            counts,
            counts.groupBy(key).agg(F.sum("_count").alias(f"{key}_count")),
            [key],
        )
    lift = (col("_count") / col("_label_count")) / (col("_word_count") / total)
    weight = _whole(log1p(lift * (1 - _SMOOTHING) / _SMOOTHING)).alias("_weight")
    return materialize(
        counts.groupBy("_word").agg(
            collect_list(struct("_label", weight)).alias("_evidence")
        )
    )


def _whole(log_value: Column) -> Column:
    return F.round(log_value / _LOG_UNIT).cast("bigint")


def predict_amount(
    df: DataFrame,
    train_df: DataFrame,
    amount_cols: Sequence[str],
    category_col: str,
    label_col: str,
    output_col: str,
) -> DataFrame:
    """Predict the positive ``label_col`` from ``amount_cols`` and ``category_col``.

    Amounts span orders of magnitude, so the model is a log-log ridge regression with a per-category
    effect. Null and non-positive amounts are treated as missing, and interaction terms then give the
    remaining amounts separate slopes. The model is fitted on ``train_df`` only. If there are no
    labelled rows, the prediction is null.
    """
    logs = [F.log(name) for name in amount_cols]
    filled_logs = [coalesce(log, lit(0.0)) for log in logs]
    null_flags = [log.isNull().cast("double") for log in logs]
    interactions = [
        flag * log
        for i, flag in enumerate(null_flags)
        for j, log in enumerate(filled_logs)
        if i != j
    ]
    features = [lit(1.0), *filled_logs, *null_flags, *interactions]
    key = struct(category_col).alias("_category")

    labelled = train_df.where(col(label_col) > 0)
    if (slopes := _fit_slopes(labelled, key, [*features, F.log(label_col)])) is None:
        return df.withColumn(output_col, lit(None).cast("double"))
    linear_term = sum(
        slope * feature for slope, feature in zip(slopes.tolist(), features)
    )
    effect = F.sum(F.log(label_col) - linear_term) / (count("*") + _EFFECT_PENALTY)
    effects = materialize(labelled.groupBy(key).agg(effect.alias("_effect")))
    log_prediction = linear_term + coalesce("_effect", lit(0.0))
    prediction = exp(greatest(least(log_prediction, lit(_MAX_LOG)), lit(-_MAX_LOG)))
    return salted_lookup(df.select("*", key), effects, ["_category"]).select(
        *df.columns, prediction.alias(output_col)
    )


def _fit_slopes(
    df: DataFrame, key: Column, variables: Sequence[Column]
) -> np.ndarray | None:
    """Regress the last variable on the others, the first being the constant 1. Return None if ``df`` is empty.

    Given the slopes, each category's optimal effect has a closed form. Substituting it leaves one
    normal equation per slope, regardless of the number of categories.
    """
    pairs = list(combinations_with_replacement(range(len(variables)), 2))
    sums = [f"sum(x{i}) AS x{i}" for i in range(len(variables))] + [
        f"sum(x{i} * x{j}) AS x{i}_{j}" for i, j in pairs
    ]
    aliased = df.select(
        key, *(variable.alias(f"x{i}") for i, variable in enumerate(variables))
    )
    category_sums = aliased.groupBy("_category").agg(*map(expr, sums))
    row_count, *products = category_sums.selectExpr(
        "sum(x0)",
        *(f"sum(x{i}_{j} - x{i} * x{j} / (x0 + {_EFFECT_PENALTY}))" for i, j in pairs),
    ).first()
    if row_count is None:
        return None
    gram = np.zeros((len(variables), len(variables)))
    for (i, j), product in zip(pairs, products):
        gram[i, j] = gram[j, i] = product
    penalties = np.diag([0.0] + [_RIDGE_PENALTY * row_count] * (len(variables) - 2))
    return np.linalg.solve(gram[:-1, :-1] + penalties, gram[:-1, -1])
