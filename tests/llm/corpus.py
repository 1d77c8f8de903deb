"""Helpers for building small test corpora. All text is synthetic."""

import random
import re
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.support import create_df
from varve.llm.corpus import COLUMNS

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "document stratum words lines counts signals key row size count score predicted kept copies draw rate target "
    "weight digest set_id group shared ids length start piece offset number payload host path rule verdict address "
    "vector rank n_tokens in_target label quality component"
).split() + ["odd.name"]

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\v\f\r ",
    "one",
    " Two\twords ",
    "no break and\x1cother\x85spaces stay inside",
    "ÉÀ İß 🙂🙂 é ́x 漢字 \x00",
    "a  b   c \n \n d\n e \nf  ",
    "it's <|endoftext|> 1,024 'll ΣΑΣ end ",
]


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_text(seed: int, num_words: int, vocab_size: int = 400) -> str:
    """Generate text from a small synthetic vocabulary with Zipf-like word frequencies."""
    rng = random.Random(seed)
    ranks = rng.choices(
        range(vocab_size), [1 / (rank + 3) for rank in range(vocab_size)], k=num_words
    )
    return " ".join(
        "".join("tenasolimr"[int(digit)] + "aeiou"[rank % 5] for digit in str(rank))
        for rank in ranks
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select(
        "*",
        *(
            lit("mine").alias(name)
            for name in CONFLICTING_COLUMNS
            if name not in df.columns
        )
    )


def create_documents_df(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Build a multi-partition DataFrame from (id, text, ...) rows, with null padding and extra conflicting columns."""
    padded_rows = [(*row, *[None] * (5 - len(row))) for row in rows]
    return with_conflicting_columns(create_df(spark, COLUMNS["documents"], padded_rows))


def labels(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    return with_conflicting_columns(
        create_df(spark, "doc_id bigint, quality int", rows)
    )
