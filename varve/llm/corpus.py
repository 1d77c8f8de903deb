"""Corpus dataset schemas, and helpers for filtering documents by id without shuffling their text."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    broadcast,
    col,
    crc32,
    max_by,
    shiftrightunsigned,
    struct,
    xxhash64,
)

from varve.functions.text import quoted
from varve.sources.datasets import dataset_path
from varve.storage.scratch import materialize_and_count

COLUMNS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    # Binary labels (0 or 1) for a subset of the documents.
    "labels": "doc_id bigint, quality int, toxic int",
    "pages": "page_id bigint, url string, html string",
    "embeddings": "vec_id bigint, embedding array<double>",
}

# Limits the broadcast size to tens of megabytes.
MAX_BROADCAST_IDS = 2_000_000


def read_corpus(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a corpus dataset from ``data_dir`` using its declared schema."""
    return spark.read.schema(COLUMNS[name]).parquet(dataset_path(data_dir, name))


def is_held_out() -> Column:
    """Return true for the third of documents whose labels are held out for model evaluation."""
    return crc32(col("doc_id").cast("string").cast("binary")) % 3 == 1


def document_struct() -> Column:
    """Nest all input columns in a ``document`` struct to avoid name collisions with an operator's columns."""
    return struct("*").alias("document")


def build_id_set(rows: DataFrame) -> DataFrame:
    """Materialize the distinct ``doc_id`` values for joining with documents.

    The result is broadcast if it has at most ``MAX_BROADCAST_IDS`` rows, which avoids shuffling document text.
    Larger sets fall back to a shuffle join.
    """
    ids, count = materialize_and_count(rows.select("doc_id").distinct())
    return broadcast(ids) if count <= MAX_BROADCAST_IDS else ids


def exclude_ids(documents: DataFrame, ids: DataFrame) -> DataFrame:
    """Anti-join documents against ids from ``build_id_set``, preserving column order."""
    return documents.join(ids, "doc_id", "left_anti").select(
        *map(quoted, documents.columns)
    )


def bounded_sample(rows: DataFrame, id_column: str, size: int) -> DataFrame:
    """Sample up to ``size`` rows with the lowest id hashes. A prefilter limits the sort to about twice that many."""
    normalized_hash = shiftrightunsigned(xxhash64(id_column), 11) / 2**53
    return (
        rows.where(normalized_hash * rows.count() < 2 * size + 100)
        .orderBy(normalized_hash)
        .limit(size)
    )


def deduplicate_by_id(documents: DataFrame) -> DataFrame:
    """Drop null ids and deduplicate by ``doc_id``, keeping one row with the maximum ``text`` value."""
    non_null_df = documents.where(col("doc_id").isNotNull())
    duplicate_ids = non_null_df.groupBy("doc_id").count().where(col("count") > 1)
    if duplicate_ids.isEmpty():
        return non_null_df
    duplicate_ids = build_id_set(duplicate_ids)
    deduplicated_df = (
        non_null_df.join(duplicate_ids, "doc_id", "left_semi")
        .select("doc_id", "text", document_struct())
        .groupBy("doc_id")
        .agg(max_by("document", struct("text")).alias("document"))
    )
    return exclude_ids(non_null_df, duplicate_ids).unionByName(
        deduplicated_df.select("document.*")
    )
