"""Metrics collected during a write, so reporting them requires no extra scan."""

from py4j.protocol import Py4JJavaError
from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import count_if


def get_observed_metric[T](observation: Observation, name: str, default: T) -> T:
    """Return an observed metric, or ``default`` if missing. Blocks until an action on the observed DataFrame ends."""
    try:
        return observation.get.get(name, default)
    except Py4JJavaError as error:
        # Spark prunes empty subplans along with their observations, which surfaces in PySpark as a JVM AssertionError.
        if error.java_exception.getClass().getName() != "java.lang.AssertionError":
            raise
        return default


class RowCounter:
    """Counts the rows that pass through one point of a query plan."""

    def __init__(self) -> None:
        self._observation = Observation()

    def watch(self, df: DataFrame, condition: Column | None = None) -> DataFrame:
        """Return ``df`` with an observation that counts rows matching ``condition`` (all rows by default)."""
        count = F.count("*") if condition is None else count_if(condition)
        return df.observe(self._observation, count.alias("rows"))

    @property
    def count(self) -> int:
        """The row count, available once an action on the observed DataFrame has finished."""
        return get_observed_metric(self._observation, "rows", 0)
