from collections import Counter

import pytest
from pyspark.sql.functions import col, length

import corpus_pipeline
from tests.llm.corpus import EDGE_CASE_TEXTS, create_documents_df, generate_text
from tests.support import assert_rows
from varve.llm.corpus import read_corpus
from varve.llm.jaccard_join import cluster_near_duplicates
from varve.storage.scratch import materialize

EDGE_CASE_ROWS = [
    *enumerate(EDGE_CASE_TEXTS),
    (20, generate_text(1, 90)),
    (20, generate_text(1, 90)),
    (None, generate_text(2, 90)),
    (21, generate_text(3, 100_000)),
]


def test_each_stage_transforms_its_input_and_run_chains_all_stages(spark, samples):
    data_dir = f"{samples}/sf0.01"
    stage_dfs = [read_corpus(spark, data_dir, "documents")]
    for _, stage in corpus_pipeline.STAGES:
        stage_dfs.append(materialize(stage(spark, stage_dfs[-1], data_dir)))
    raw, rule_filtered, knn_filtered, deduplicated, mixed = (
        Counter(df.collect()) for df in stage_dfs[:-1]
    )
    assert (
        raw > rule_filtered >= knn_filtered > deduplicated
        and set(deduplicated) > set(mixed)
        and max(mixed.values()) in (2, 3)
    )

    labels_df = read_corpus(spark, data_dir, "labels")
    counts_before, counts_after = (
        dict(labels_df.join(df, "doc_id").groupBy("quality").count().collect())
        for df in stage_dfs[0:3:2]
    )
    assert (
        counts_after[1] > 0.92 * counts_before[1]
        and counts_after.get(0, 0) < 0.05 * counts_before[0]
    )
    assert cluster_near_duplicates(stage_dfs[3]).where("n_links > 0").isEmpty()
    assert_rows(
        stage_dfs[5].where("piece = 0").select("doc_id"), stage_dfs[4].select("doc_id")
    )
    assert stage_dfs[5].where(length("ids") != 4 * col("length")).isEmpty()
    assert_rows(corpus_pipeline.run(spark, data_dir), stage_dfs[5])


@pytest.mark.parametrize("rows", [[], EDGE_CASE_ROWS], ids=["empty", "odd"])
@pytest.mark.parametrize("name", dict(corpus_pipeline.STAGES))
def test_each_stage_handles_edge_case_and_empty_input(spark, sample_data, name, rows):
    docs = create_documents_df(spark, rows)
    result_df = materialize(
        dict(corpus_pipeline.STAGES)[name](spark, docs, sample_data)
    )
    if name == "packing":
        assert_rows(
            result_df.where("piece = 0").select("doc_id"), docs.select("doc_id")
        )
    else:
        assert result_df.dtypes == docs.dtypes
        assert set(result_df.collect()) <= set(
            docs.collect()
        ) and result_df.isEmpty() == (not rows)
