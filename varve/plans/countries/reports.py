"""Reports on the country data and its loads."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    count_if,
    inline,
    isnull,
    lit,
    struct,
)
from pyspark.sql.types import StructType

from varve.functions.keys import KEY_WIDTH, fixed_width_key
from varve.functions.text import upper_case
from varve.functions.times import ingest_date
from varve.operators.joins import lookup
from varve.plans.countries import jobs
from varve.sources.csv_lines import MISPLACED_QUOTE, WRONG_FIELD_COUNT, parse_csv_lines
from varve.storage.lakehouse import Lakehouse


def audit_clean_up(countries: DataFrame) -> DataFrame:
    """Count rows, loads and nulls per ingestion date at three stages: raw, deduplicated, and with non-null ``iso3``.

    Each stage is expressed as an occurrence count per distinct row, so a single scan computes all three.
    """
    occurrences_by_stage = {
        "read": col("copies"),
        "deduplicated": lit(1),
        "with_iso3": col("iso3").isNotNull().cast("int"),
    }
    null_count = sum(isnull(name).cast("int") for name in countries.columns)
    stage_metrics = []
    previous_occurrences = occurrences_by_stage["read"]
    for stage, occurrences in occurrences_by_stage.items():
        stage_metrics.append(
            struct(
                lit(stage).alias("stage"),
                F.sum(occurrences).alias("rows"),
                F.sum(previous_occurrences - occurrences).alias("removed"),
                F.sum(occurrences * null_count).alias("nulls"),
            )
        )
        previous_occurrences = occurrences

    distinct_rows = countries.groupBy(*countries.columns).agg(
        count("*").alias("copies")
    )
    load_metrics = distinct_rows.groupBy("ingested_time").agg(
        array(*stage_metrics).alias("stages")
    )
    return (
        load_metrics.select(ingest_date(), inline("stages"))
        .groupBy("ingest_date", "stage")
        .agg(
            F.sum("rows").alias("row_count"),
            F.sum("removed").alias("removed_rows"),
            count_if(col("rows") > 0).alias("load_count"),
            F.sum("nulls").alias("null_cells"),
        )
    )


def summarize_delivery_rejects(lines: DataFrame) -> DataFrame:
    """Count accepted lines, and rejected lines by reason, for each source file that has data lines."""
    accepted, rejected = parse_csv_lines(lines, StructType.fromDDL(jobs.CSV_SCHEMA))
    reason_col = col("reason")
    return (
        accepted.unionByName(rejected, allowMissingColumns=True)
        .groupBy("file_id")
        .agg(
            F.min("received_at").alias("received_at"),
            count_if(reason_col.isNull()).alias("accepted_lines"),
            *(
                count_if(reason_col == reason).alias(f"{reason}_lines")
                for reason in (MISPLACED_QUOTE, WRONG_FIELD_COUNT)
            ),
        )
    )


def find_key_collisions(countries: DataFrame) -> DataFrame:
    """Report whether each numeric code fits the fixed-width key and how many codes share that key."""
    code = col("iso_num")
    keyed = countries.where(code.isNotNull()).withColumn(
        "country_key", fixed_width_key(code)
    )
    counts_by_code = keyed.groupBy("iso_num", "country_key").agg(
        count_distinct("iso2").alias("iso2_count"), count("*").alias("row_count")
    )
    counts_by_key = keyed.groupBy("country_key").agg(
        count_distinct(code).alias("codes_sharing_key")
    )
    fits_key_width = code.between(0, 10**KEY_WIDTH - 1).alias("fits")
    return lookup(counts_by_code, counts_by_key, ["country_key"]).select(
        "iso_num",
        "country_key",
        fits_key_width,
        "codes_sharing_key",
        "iso2_count",
        "row_count",
    )


def search_countries_by_name(countries: DataFrame, substring: str) -> DataFrame:
    """Return the countries with a non-null ``iso3`` whose uppercased name contains ``substring``."""
    return (
        countries.where(col("iso3").isNotNull())
        .select(
            "iso2",
            "iso3",
            "country",
            upper_case(col("country")).alias("country_uppercase"),
        )
        .where(col("country_uppercase").contains(substring))
    )


def count_rows_per_layer(lake: Lakehouse) -> DataFrame:
    """Count the rows in each layer and the distinct countries in gold, per ingestion date."""
    layers = {
        "landed": jobs.read_landed(lake).select("ingest_date"),
        "bronze": jobs.bronze_table(lake).read().select("ingest_date"),
        "silver": jobs.silver_table(lake).read().select("ingest_date"),
        "gold": jobs.gold_table(lake)
        .read()
        .select("ingest_date", "country_iso_code_2"),
    }
    tagged = (df.withColumn("layer", lit(layer)) for layer, df in layers.items())
    unioned = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), tagged)
    return unioned.groupBy("ingest_date").agg(
        *(count_if(col("layer") == layer).alias(f"{layer}_rows") for layer in layers),
        count_distinct("country_iso_code_2").alias("country_count"),
    )
