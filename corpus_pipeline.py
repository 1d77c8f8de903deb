"""Five-stage pipeline that turns raw documents into packed training sequences, writing each stage's output to Parquet.

Each stage accepts the full output of the previous stage, and empty input produces empty output. All stages except the
last preserve the input columns.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, crc32

from varve.llm import jaccard_join, mixing, neighbour_votes, packing, quality_rules
from varve.llm.corpus import read_corpus
from varve.llm.queries import (
    PACKING_END_ID,
    PACKING_TOKENIZER,
    SEQUENCE_TOKENS,
    SOURCE_WEIGHTS,
    read_training_labels,
)
from varve.llm.tokens import get_tokenizer_path
from varve.storage import scratch


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the calibrated quality rules, including any with null, empty or very short text."""
    return quality_rules.filter_by_rules(docs, read_corpus(spark, sf_dir, "labels"))


def apply_quality_classifier(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that the k-NN classifier predicts are low quality. Documents with a tied vote are kept.

    The model is fitted on the unfiltered corpus because the rules have removed most negative examples from ``docs``.
    """
    model = neighbour_votes.fit_knn_model(
        read_corpus(spark, sf_dir, "documents"), read_training_labels(spark, sf_dir)
    )
    return (
        neighbour_votes.score_quality(docs, model)
        .where(col("predicted") == 1)
        .select("document.*")
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the smallest ID in each near-duplicate cluster. Rows with a null ID are dropped."""
    return jaccard_join.drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample each source to match its weight. Copies keep their ID; null counts as its own source."""
    return mixing.mix(
        docs, mixing.plan_mix(docs, mixing.assign_cyclic_weights(docs, SOURCE_WEIGHTS))
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per chunk of each input row, with its token ``ids``, ``sequence_id`` and sequence ``offset``."""
    chunks_df = packing.tokenize_and_chunk(
        docs, get_tokenizer_path(PACKING_TOKENIZER), SEQUENCE_TOKENS, PACKING_END_ID
    )
    return packing.pack_pieces(chunks_df, SEQUENCE_TOKENS).withColumn(
        "ids_crc32", crc32("ids")
    )


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("quality_classifier", apply_quality_classifier),
    ("near_duplicates", drop_near_duplicates),
    ("source_mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, deleting each stage's scratch files once its output is written."""
    docs = read_corpus(spark, sf_dir, "documents")
    output_dir = scratch.new_folder(spark)
    for name, stage in STAGES:
        with scratch.scope():
            result_df = stage(spark, docs, sf_dir)
            result_df.write.parquet(f"{output_dir}/{name}")
        docs = spark.read.schema(result_df.schema).parquet(f"{output_dir}/{name}")
    return docs
