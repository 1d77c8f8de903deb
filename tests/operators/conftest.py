import pytest
from pyspark.sql import DataFrame, SparkSession

from varve.storage.scratch import materialize


@pytest.fixture(scope="package")
def flooded(spark: SparkSession) -> DataFrame:
    """Return a materialized, skewed DataFrame: a third of the keys are 0, a sixth are null and the rest are rare."""
    return materialize(
        spark.range(60_000, numPartitions=8).selectExpr(
            "CASE WHEN id % 3 = 0 THEN 0 WHEN id % 6 != 1 THEN 1 + id % 5000 END AS key",
            "id AS position",
            "nullif(pmod(hash(id), 4), 0) AS value",
        )
    )
