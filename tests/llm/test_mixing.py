import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import avg

from tests.llm.corpus import create_documents_df
from tests.support import assert_rows, create_df
from varve.llm import queries
from varve.llm.mixing import count_copies, mix, plan_mix, assign_cyclic_weights


def create_sized_documents(spark, word_counts):
    """Create one document per source with the given word count."""
    return create_documents_df(
        spark,
        [
            (doc_id, "w " * num_words, None, source)
            for doc_id, (source, num_words) in enumerate(word_counts.items())
        ],
    )


def create_weights_df(spark, *rows):
    return create_df(spark, "source string, weight double", rows)


def test_weights_cycle_in_code_point_order_with_nulls_last(spark):
    sources = ["", "B", "a", "src10", "src2", "￮", "🙂", None]
    weights_df = assign_cyclic_weights(
        create_sized_documents(spark, dict.fromkeys(reversed(sources), 1)), [5, 2, 1]
    )
    assert_rows(weights_df, zip(sources, [5, 2, 1] * 3))


def test_excess_is_redistributed_until_no_source_exceeds_its_cap(spark):
    docs = create_sized_documents(
        spark, {"a": 10, "b": 100, "c": 800, "d": 0, None: 90}
    )
    plan_df = plan_mix(
        docs,
        create_weights_df(spark, ("a", 5), ("b", 2), ("c", 1), ("d", 5), (None, 1)),
    )
    assert dict(plan_df.select("source", "target").collect()) == pytest.approx(
        {"a": 30, "b": 300, "c": 400, "d": 0, None: 270}
    )


def test_excludes_sources_without_positive_weight(spark):
    docs = create_sized_documents(spark, {"a": 10, "b": 100, "c": 100, "d": 100})
    plan_df = plan_mix(
        docs, create_weights_df(spark, ("a", 1), ("b", None), ("c", -1), ("absent", 9))
    )
    assert_rows(mix(docs, plan_df).select("source"), [("a",)] * 3)


def test_copy_count_is_stochastically_rounded_sampling_rate(spark):
    docs = spark.range(30_000).selectExpr(
        "id AS doc_id", "'a b' AS text", "if(id % 3 = 0, 'small', 'hot') AS source"
    )
    plan_df = plan_mix(docs, create_weights_df(spark, ("small", 3), ("hot", 1)))
    copies_df = count_copies(docs, plan_df).select("doc_id", "rate", "copies")
    summary = sorted(
        copies_df.groupBy("rate")
        .agg(F.min("copies"), F.max("copies"), avg("copies"))
        .collect()
    )
    assert summary == [
        (0.375, 0, 1, pytest.approx(0.375, abs=0.015)),
        (2.25, 2, 3, pytest.approx(2.25, abs=0.015)),
    ]
    assert_rows(
        count_copies(docs.repartition(5), plan_df).select(copies_df.columns), copies_df
    )
    assert_rows(plan_df.select("seed"), [(0,), (0,)])
    reseeded_plan_df = plan_mix(docs, plan_df.select("source", "weight"), seeds=[1])
    assert (
        not count_copies(docs, reseeded_plan_df)
        .select(copies_df.columns)
        .exceptAll(copies_df)
        .isEmpty()
    )
    assert_rows(
        mix(docs, plan_df).groupBy("doc_id").count(),
        copies_df.where("copies > 0").drop("rate"),
    )


@pytest.mark.parametrize(
    "rows", [[], [(1, None), (1, None), (None, "a"), (2, ""), (3, "long " * 300_000)]]
)
def test_single_source_is_unchanged(spark, rows):
    docs = create_documents_df(spark, rows)
    mixed_df = mix(docs, plan_mix(docs, assign_cyclic_weights(docs, [49])))
    assert mixed_df.columns == docs.columns
    assert_rows(mixed_df, docs)


@pytest.mark.parametrize("size", ["sf0.01", "sf0.1"])
def test_query_meets_source_targets_within_tolerance(spark, samples, size):
    mix_pdf = queries.source_mix(spark, f"{samples}/{size}").toPandas()
    totals_pdf = mix_pdf.groupby(["source_size", "target"], as_index=False).taken.sum()
    assert totals_pdf.target.sum() == pytest.approx(mix_pdf["size"].sum())
    assert list(totals_pdf.taken) == pytest.approx(list(totals_pdf.target), rel=0.06)
    assert (mix_pdf.taken <= 3 * mix_pdf["size"]).all()
