"""Predefined queries that each run a corpus operator over a full table in a data directory."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_join, col, crc32

from varve.llm import (
    mixing,
    neighbour_votes,
    packing,
    pivot_search,
    quality_rules,
    token_files,
    url_filter,
    warc,
)
from varve.llm.corpus import is_held_out, read_corpus
from varve.llm.cross_entropy import cross_entropy_difference
from varve.llm.jaccard_join import cluster_near_duplicates
from varve.llm.signals import compute_text_signals
from varve.llm.tokens import get_tokenizer_path
from varve.storage import scratch

SEQUENCE_TOKENS = 2048
PACKING_TOKENIZER = "word_bpe_49k.json"
PACKING_END_ID = 0
FILE_TOKENIZER = "byte_bpe_50k.json"
FILE_END_ID = 2
SOURCE_WEIGHTS = (5, 2, 1)
URL_RULES = (
    ("com", "/", url_filter.ALLOW),
    ("example.com", "/en/", url_filter.BLOCK),
    ("www.example.com", "/en/", url_filter.ALLOW),
    ("net", "/es/", url_filter.BLOCK),
    ("net", "/fr/", url_filter.BLOCK),
)


def read_training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the training labels, excluding the held-out third."""
    return read_corpus(spark, data_dir, "labels").where(~is_held_out())


def quality_votes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document's quality by the votes of its nearest labelled neighbours."""
    documents = read_corpus(spark, data_dir, "documents")
    model = neighbour_votes.fit_knn_model(
        documents, read_training_labels(spark, data_dir)
    )
    scored = neighbour_votes.score_quality(documents, model)
    return scored.select(
        "doc_id", is_held_out().alias("held_out"), "score", "predicted"
    )


def risk_controlled_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate every document against quality rules calibrated to bound the false rejection rate per language."""
    signals = scratch.materialize(
        compute_text_signals(read_corpus(spark, data_dir, "documents"), "lang").drop(
            "document"
        )
    )
    calibration = quality_rules.calibrate(
        signals, read_corpus(spark, data_dir, "labels")
    )
    count_cols = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    violations = array_join("broken_rules", ",").alias("broken_rules")
    return quality_rules.apply_rules(signals, calibration).select(
        "doc_id", *count_cols, "base_failed", "kept", violations
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into sequences using best-fit bin packing, and return each chunk's placement."""
    documents = read_corpus(spark, data_dir, "documents")
    chunks = packing.tokenize_and_chunk(
        documents,
        get_tokenizer_path(PACKING_TOKENIZER),
        SEQUENCE_TOKENS,
        PACKING_END_ID,
    )
    return packing.pack_pieces(
        chunks.withColumn("ids_crc32", crc32("ids")).drop("ids"), SEQUENCE_TOKENS
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block every page by the rule matching its URL, falling back to the rules for its aliases."""
    return url_filter.classify_urls(
        read_corpus(spark, data_dir, "pages"),
        url_filter.create_rule_table(spark, URL_RULES),
    )


def archive_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all pages in whole-file gzip, normalize the archives, and read every record back by its offset."""
    pages = read_corpus(spark, data_dir, "pages")
    folder = scratch.new_folder(spark)
    with scratch.scope():
        archives = warc.write_archives(
            pages, scratch.new_folder(spark), datetime.now(UTC)
        )
        index = warc.normalize_archives(archives, folder)
    return warc.read_records(index, folder).select(
        warc.page_id(col("record_id")).alias("page_id"),
        "payload_bytes",
        "payload_digest",
        "record_type",
        warc.page_id(col("refers_to")).alias("refers_to"),
    )


def highest_inner_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the exact top 10 matches by inner product for each embedding whose id is divisible by 100."""
    vectors = pivot_search.quantize(read_corpus(spark, data_dir, "embeddings"))
    return pivot_search.search(
        pivot_search.build_pivot_table(vectors), vectors.where(col("vec_id") % 100 == 0)
    )


def token_file_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as token ids in seekable files, and read every document back from them."""
    folder = scratch.new_folder(spark)
    documents = read_corpus(spark, data_dir, "documents")
    token_files.write_token_files(
        documents, folder, get_tokenizer_path(FILE_TOKENIZER), FILE_END_ID
    )
    return (
        token_files.read_token_files(spark, folder)
        .withColumn("ids_crc32", crc32("ids"))
        .drop("ids")
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words each document contributes to a mixture whose source weights cycle through 5, 2, 1."""
    documents = read_corpus(spark, data_dir, "documents")
    plan = mixing.plan_mix(
        documents, mixing.assign_cyclic_weights(documents, SOURCE_WEIGHTS)
    )
    sampled_words = (col("size") * col("copies")).alias("taken")
    return mixing.count_copies(documents, plan).select(
        "doc_id", "size", "source_size", "target", sampled_words, "copies"
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign every document to a near-duplicate cluster, using five-word shingles and Jaccard similarity >= 0.8."""
    return cluster_near_duplicates(read_corpus(spark, data_dir, "documents"))


def likeness_to_good_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document by its cross-entropy under a model of good documents minus that under a full-corpus model."""
    target = read_training_labels(spark, data_dir).where(col("quality") == 1)
    return cross_entropy_difference(read_corpus(spark, data_dir, "documents"), target)
