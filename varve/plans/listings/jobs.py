"""Write the daily symbol lists to the landing zone."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, concat, lit

from varve.storage.lakehouse import Lakehouse
from varve.storage.landing import LandingFolder


def landing_folder(lake: Lakehouse, file_format: str = "parquet") -> LandingFolder:
    return lake.landing(f"symbol_lists_{file_format}", file_format)


def land_lists(
    lake: Lakehouse, listings: DataFrame, file_format: str = "parquet"
) -> DataFrame:
    """Write or overwrite one landing file per feed and day, then read the written files back."""
    landing = landing_folder(lake, file_format)
    file_names = landing.write(
        listings, concat("feed", lit("_screener")), col("list_date")
    )
    return landing.read(file_names, listings.schema)
