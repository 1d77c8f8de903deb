import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col

from tests.llm.corpus import EDGE_CASE_TEXTS, create_documents_df, labels, generate_text
from tests.support import assert_rows, get_physical_plan
from varve.llm import queries
from varve.llm.corpus import read_corpus
from varve.llm.neighbour_votes import fit_knn_model, score_quality


def generate_low_quality_text(seed: int) -> str:
    # Synthetic spam: either all caps with exclamation marks or a single repeated phrase.
    return (
        generate_text(seed, 80).upper().replace(" ", "!! ")
        if seed % 2
        else f"{generate_text(seed, 6)} " * 15
    )


@pytest.fixture(scope="module")
def training(spark):
    doc_rows = [
        (
            doc_id,
            (
                generate_low_quality_text(doc_id)
                if doc_id < 20
                else generate_text(doc_id, 80)
            ),
        )
        for doc_id in range(80)
    ]
    label_rows = [(doc_id, int(doc_id >= 20)) for doc_id in range(80)] + [
        (1, 0),
        (2, None),
        (None, 1),
        (999, 1),
    ]
    return create_documents_df(
        spark, [*doc_rows, doc_rows[30], (None, "no id")]
    ), labels(spark, label_rows)


def test_scores_match_brute_force_knn(spark, training):
    model = fit_knn_model(*training)
    texts = [
        (
            generate_low_quality_text(seed)
            if seed % 3
            else generate_text(seed, 40 + seed % 90)
        )
        for seed in range(100, 700)
    ] + [generate_text(0, 200_000)]
    scored_df = score_quality(
        create_documents_df(spark, enumerate(texts)).coalesce(1), model
    ).select("doc_id", "score", "predicted")
    for (doc_id, score, predicted), vector in zip(
        sorted(scored_df.collect()), model.embed(pa.array(texts)), strict=True
    ):
        similarities = model.vectors.astype(float) @ vector
        nearest = np.argsort(-similarities)[: model.neighbours]
        assert score == pytest.approx(
            np.average(model.labels[nearest], weights=similarities[nearest]), abs=1e-4
        )
        assert predicted == int((doc_id + 100) % 3 == 0) or doc_id == 600


def test_scores_all_edge_case_rows_and_uses_mean_label_for_empty_text(spark, training):
    docs = create_documents_df(
        spark, [*enumerate(EDGE_CASE_TEXTS), (3, "one"), (None, "one")]
    )
    scored_df = score_quality(docs, fit_knn_model(*training))
    assert_rows(scored_df.select("document.*"), docs)
    text_scores = set(scored_df.select("document.text", F.round("score", 5)).collect())
    assert len(text_scores) == len(EDGE_CASE_TEXTS) and all(
        0 <= score <= 1 for _, score in text_scores
    )
    assert dict(text_scores)[None] == dict(text_scores)[""] == 0.75
    assert "Exchange" not in get_physical_plan(scored_df)


def test_score_includes_all_tied_neighbours(spark):
    docs = create_documents_df(
        spark, [(doc_id, "the same words") for doc_id in range(20)]
    )
    model = fit_knn_model(
        docs,
        labels(spark, [(doc_id, int(doc_id < 5)) for doc_id in range(20)]),
        neighbours=3,
    )
    assert model.score(pa.array(["the same words"])) == pytest.approx([0.25])


def test_training_sample_is_bounded_and_independent_of_partitioning(training):
    docs, labels_df = training
    model, repartitioned_model = (
        fit_knn_model(df, labels_df, max_labelled=25)
        for df in (docs, docs.repartition(3))
    )
    assert len(model.labels) == 25 and np.array_equal(
        model.vectors, repartitioned_model.vectors
    )


def test_scores_are_defined_without_training_labels_or_words(spark):
    docs = create_documents_df(spark, [(1, None), (2, "some text")])
    for label_rows, expected_score in [([], 0.5), ([(1, 0)], 0.0)]:
        model = fit_knn_model(docs, labels(spark, label_rows))
        assert_rows(score_quality(docs, model).select("score"), [(expected_score,)] * 2)
        assert score_quality(create_documents_df(spark, []), model).collect() == []


@pytest.mark.parametrize("size", ["sf0.01", "sf0.1"])
def test_held_out_recall_is_high_for_both_classes(spark, samples, size):
    data_dir = f"{samples}/{size}"
    held_out_df = queries.quality_votes(spark, data_dir).where("held_out")
    assert held_out_df.join(
        queries.read_training_labels(spark, data_dir), "doc_id"
    ).isEmpty()
    is_correct = (col("predicted") == col("quality")).cast("int")
    labelled_df = held_out_df.join(read_corpus(spark, data_dir, "labels"), "doc_id")
    recall = dict(labelled_df.groupBy("quality").agg(avg(is_correct)).collect())
    assert recall[1] > 0.99 and recall[0] > 0.9
