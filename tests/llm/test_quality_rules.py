import math
import random
import re
from collections import Counter
from fractions import Fraction
from itertools import accumulate

import pytest
from pyspark.sql.functions import avg, col, lit

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    labels,
    generate_text,
    split_words,
)
from tests.support import assert_rows, create_df, get_physical_plan
from varve.llm import queries
from varve.llm.corpus import read_corpus
from varve.llm.quality_rules import (
    Rule,
    compute_allowed_failures,
    apply_rules,
    calibrate,
    filter_by_rules,
)
from varve.llm.signals import compute_text_signals

COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
SYMBOL_RULE = [Rule("symbols", "n_symbols", "n_words", 0.1)]


def brute_force_signals(text: str | None) -> tuple:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated_positions = {
        start + offset
        for start, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for offset in range(3)
    }
    n_symbols = len(re.findall("[#*$%&|<>]", text or ""))
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def create_symbol_signals_df(spark, rows):
    """Create signals for 1,000-word documents from (doc_id, stratum, n_symbols) rows."""
    signals_df = create_df(
        spark, "doc_id bigint, stratum string, n_symbols bigint", rows
    )
    return signals_df.withColumns({"n_words": lit(1000), "n_repeat_words": lit(0)})


def test_signals_match_brute_force(spark):
    rng = random.Random(0)
    texts = [
        "".join(rng.choices(["a ", "b ", "#", "\n", "\r", "A\t"], k=rng.randrange(40)))
        for _ in range(400)
    ]
    texts += [
        *EDGE_CASE_TEXTS,
        "a a a",
        "a a a a",
        "x\n\nx\n \nx\r\n",
        generate_text(0, 200_000),
        "again " * 200_000,
    ]
    signals_df = compute_text_signals(
        create_documents_df(spark, enumerate(texts)), "lang"
    ).select("doc_id", *COUNT_COLUMNS)
    assert_rows(
        signals_df,
        [(doc_id, *brute_force_signals(text)) for doc_id, text in enumerate(texts)],
    )


@pytest.mark.parametrize(("rate", "level"), [(0.05, 0.025), (0.3, 1e-9)])
def test_allowed_failures_match_exact_binomial_tail(spark, rate, level):
    def exact_allowed_failures(n: int) -> int | None:
        p = Fraction(str(rate))
        tails = accumulate(
            math.comb(n, k) * p**k * (1 - p) ** (n - k) for k in range(n // 3 + 1)
        )
        return max((k for k, tail in enumerate(tails) if tail <= level), default=None)

    sample_sizes = [0, 1, 58, 59, 71, 72, 500, 3000]
    assert_rows(
        compute_allowed_failures(
            create_df(spark, "n bigint", zip(sample_sizes)), "n", rate, level
        ),
        [(n, exact_allowed_failures(n)) for n in sample_sizes],
    )


def test_risk_bound_holds_across_all_strata_and_is_not_overly_conservative(spark):
    rng = random.Random(1)
    means = {f"stratum{i}": 40 + 10 * i for i in range(30)} | {None: 100}
    observations = [
        (stratum, int(rng.expovariate(1 / mean)))
        for stratum, mean in means.items()
        for _ in range(700)
    ]
    signals_df = create_symbol_signals_df(
        spark, [(doc_id, *row) for doc_id, row in enumerate(observations)]
    )
    calibration_df = calibrate(
        signals_df,
        signals_df.select("doc_id", lit(1).alias("quality")),
        0.02,
        0.9,
        SYMBOL_RULE,
    )
    rows = calibration_df.collect()
    true_rates = [
        math.exp(-1000 * row.cutoffs.symbols / means[row.stratum]) for row in rows
    ]
    assert len(rows) == len(means) and all(
        row.n_rejected <= row.n_allowed for row in rows
    )
    assert 0.004 < max(true_rates) <= 0.02


def test_rejects_only_above_cutoff_in_strata_with_enough_labels(spark):
    good_rows = [(doc_id, "many", 0) for doc_id in range(200)] + [
        (200 + i % 20, "few", 0) for i in range(400)
    ]
    test_rows = [
        (1001, "many", 100),
        (1002, "many", 101),
        (1003, "few", 900),
        (1004, "none", 900),
        (1005, None, 900),
    ]
    labels_df = labels(
        spark, [(row[0], 1) for row in good_rows] + [(1002, 0), (1003, None), (None, 1)]
    )
    calibration_df = calibrate(
        create_symbol_signals_df(spark, good_rows + test_rows),
        labels_df,
        rules=SYMBOL_RULE,
    )
    rejected_df = apply_rules(
        create_symbol_signals_df(spark, test_rows), calibration_df, SYMBOL_RULE
    ).where("NOT kept")
    assert_rows(rejected_df.select("doc_id", "broken_rules"), [(1002, ["symbols"])])


def test_filter_preserves_columns_and_applies_base_checks_without_labels(spark):
    unique_words = [f"w{i}" for i in range(60)]
    half_repeated = " ".join(unique_words[:25] + ["x"] * 25)
    over_half_repeated = " ".join(unique_words[:25] + ["x"] * 26)
    valid_rows = [
        (1, " ".join(unique_words[:50])),
        (2, half_repeated),
        (2, half_repeated),
        (None, half_repeated),
    ]
    docs_df = create_documents_df(
        spark,
        [
            *valid_rows,
            (3, " ".join(unique_words[:49])),
            (4, over_half_repeated),
            *enumerate(EDGE_CASE_TEXTS, 5),
        ],
    )
    filtered_df = filter_by_rules(docs_df, labels(spark, []))
    assert filtered_df.columns == docs_df.columns
    assert_rows(filtered_df, create_documents_df(spark, valid_rows))
    assert (
        filter_by_rules(create_documents_df(spark, []), labels(spark, [(1, 1)])).count()
        == 0
    )


def test_filter_avoids_python_udfs_and_splits_each_text_once(spark, sample_data):
    plan = get_physical_plan(
        filter_by_rules(
            *(read_corpus(spark, sample_data, name) for name in ("documents", "labels"))
        )
    )
    assert not re.search("Python|Arrow|Pandas|hashpartitioning", plan)
    assert plan.count("array_remove") == 1


def test_query_keeps_high_quality_and_rejects_low_quality_documents(spark, samples):
    data_dir = f"{samples}/sf0.1"
    labeled_df = queries.risk_controlled_rules(spark, data_dir).join(
        read_corpus(spark, data_dir, "labels"), "doc_id"
    )
    pass_rates = dict(
        labeled_df.where("NOT base_failed")
        .groupBy("quality")
        .agg(avg(col("kept").cast("int")))
        .collect()
    )
    assert pass_rates[1] > 0.98 and pass_rates[0] < 0.05
