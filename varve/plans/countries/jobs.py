"""Country load jobs. Each overwrites entire ingestion date partitions, so reruns are idempotent."""

import logging
from collections.abc import Collection, Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from varve.functions.keys import fixed_width_key
from varve.functions.times import ingest_date
from varve.metrics import RowCounter
from varve.operators.history import build_history_from_loads
from varve.plans.layers.loading import BY_INGEST_DATE, add_ingestion_metadata
from varve.sources.csv_lines import parse_csv_lines
from varve.sources.deliveries import read_csv_deliveries
from varve.storage.lakehouse import BRONZE, GOLD, SILVER, Lakehouse
from varve.storage.landing import LandingFolder, parse_file_name
from varve.storage.partitions import iter_distinct_dates
from varve.storage.progress import Run
from varve.storage.table import Table

logger = logging.getLogger(__name__)

CSV_SCHEMA = (
    "iso2 string, iso3 string, iso_num int, country string, country_common string"
)
LANDING_SCHEMA = f"{CSV_SCHEMA}, ingested_time timestamp, ingest_date date"

# Maps bronze column names to silver column names, in silver schema order.
SILVER_COLUMN_MAPPING = {
    "country": "country_name",
    "country_common": "country_full_name",
    "iso2": "country_iso_code_2",
    "iso3": "country_iso_code_3",
    "iso_num": "country_num_code",
}

STAGES = ("landing", "bronze", "silver", "gold")


def landing_folder(lake: Lakehouse) -> LandingFolder:
    return lake.landing("iso_country_profiles")


def rejects_table(lake: Lakehouse) -> Table:
    return lake.table(BRONZE, "bronze_country_iso_rejects", BY_INGEST_DATE)


def bronze_table(lake: Lakehouse) -> Table:
    return lake.table(BRONZE, "bronze_country_iso_profiles", BY_INGEST_DATE)


def silver_table(lake: Lakehouse) -> Table:
    return lake.table(SILVER, "silver_country_iso_profiles", BY_INGEST_DATE)


def gold_table(lake: Lakehouse) -> Table:
    return lake.table(GOLD, "gold_country_iso_profiles", BY_INGEST_DATE)


def land_deliveries(lake: Lakehouse, source_path: str) -> list[str]:
    """Parse the CSV files at ``source_path``, write landing files by date, and return their names.

    Malformed lines go to the rejects table with their ``file_id`` and ``line_no``, overwriting all delivered dates.
    """
    lines = read_csv_deliveries(lake.spark, source_path)
    date_col = ingest_date("received_at")
    accepted, rejected = parse_csv_lines(lines, StructType.fromDDL(CSV_SCHEMA))
    rejects_table(lake).overwrite_partitions(
        rejected.withColumn("ingest_date", date_col),
        covering=iter_distinct_dates(lines, date_col),
    )
    landing_rows = add_ingestion_metadata(accepted, col("received_at")).to(
        StructType.fromDDL(LANDING_SCHEMA)
    )
    return landing_folder(lake).write(
        landing_rows, "country_iso_profiles", col("ingest_date")
    )


def read_landed(lake: Lakehouse, file_names: Sequence[str] | None = None) -> DataFrame:
    """Read the given landing files (all by default)."""
    return landing_folder(lake).read(file_names, StructType.fromDDL(LANDING_SCHEMA))


def load_bronze(lake: Lakehouse, file_names: Sequence[str]) -> Table:
    """Load the given landing files into bronze, overwriting their date partitions."""
    return bronze_table(lake).overwrite_partitions(
        read_landed(lake, file_names), grouped=True
    )


def ingest_countries(lake: Lakehouse, source_path: str) -> Table:
    """Land the CSV files at ``source_path`` and load bronze from the landing files."""
    return load_bronze(lake, land_deliveries(lake, source_path))


def to_silver_schema(countries: DataFrame) -> DataFrame:
    """Rename bronze columns to the silver schema and add the surrogate key and ingestion date."""
    return countries.select(
        fixed_width_key(col("iso_num")).alias("country_key"),
        *(
            col(bronze_name).alias(silver_name)
            for bronze_name, silver_name in SILVER_COLUMN_MAPPING.items()
        ),
        "ingested_time",
        ingest_date(),
    )


def promote_to_silver(lake: Lakehouse, days: Collection[date] | None = None) -> Table:
    """Deduplicate the bronze rows for the given dates (all by default) and load them into silver."""
    input_counter = RowCounter()
    output_counter = RowCounter()
    deduplicated = output_counter.watch(
        input_counter.watch(_read_days(bronze_table(lake), days)).distinct()
    )
    silver = silver_table(lake).overwrite_partitions(to_silver_schema(deduplicated))
    logger.info(
        "%s: %d bronze rows, %d after removing repeats",
        silver.name,
        input_counter.count,
        output_counter.count,
    )
    return silver


def publish_to_gold(lake: Lakehouse, days: Collection[date] | None = None) -> Table:
    """Copy the silver partitions for the given dates (all by default) to gold unchanged."""
    output_counter = RowCounter()
    df = output_counter.watch(_read_days(silver_table(lake), days))
    gold = gold_table(lake).overwrite_partitions(df, grouped=True)
    logger.info("%s: published %d silver rows", gold.name, output_counter.count)
    return gold


def run_country_pipeline(
    lake: Lakehouse, source_path: str, load_id: str, through: str = "gold"
) -> None:
    """Run the pipeline on the files at ``source_path``, up to and including the stage ``through``.

    Each stage reads the previous stage's persisted output. Rerunning with the same ``load_id`` after a
    stop or failure resumes after the last completed stage. Silver and gold load only the dates landed
    by this load, plus any partitions they are still missing.
    """
    if through not in STAGES:
        raise ValueError(f"the stages are {', '.join(STAGES)}, not {through!r}")
    run = Run(lake, f"country_chain/{load_id}")

    def get_landed_file_names() -> list[str]:
        return sorted(run.finished.difference(STAGES))

    def get_pending_dates(source_table: Table, target_table: Table) -> set[date]:
        landed_dates = {parse_file_name(name)[1] for name in get_landed_file_names()}
        return landed_dates | (source_table.days() - target_table.days())

    for stage in STAGES[: STAGES.index(through) + 1]:
        if stage in run.finished:
            continue
        landed_files = []
        match stage:
            case "landing":
                landed_files = land_deliveries(lake, source_path)
            case "bronze":
                load_bronze(lake, get_landed_file_names())
            case "silver":
                promote_to_silver(
                    lake, get_pending_dates(bronze_table(lake), silver_table(lake))
                )
            case "gold":
                publish_to_gold(
                    lake, get_pending_dates(silver_table(lake), gold_table(lake))
                )
        run.finish(stage, *landed_files)


def build_country_history(lake: Lakehouse) -> Table:
    """Rebuild the SCD Type 2 country dimension from all bronze loads."""
    versions = build_history_from_loads(
        bronze_table(lake).read(),
        ["iso2"],
        "ingested_time",
        content=["iso3", "iso_num", "country"],
    )
    return lake.table(SILVER, "dim_country").rebuild(versions)


def _read_days(table: Table, days: Collection[date] | None) -> DataFrame:
    df = table.read()
    return df if days is None else df.where(col("ingest_date").isin(sorted(days)))
