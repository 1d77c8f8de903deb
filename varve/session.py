"""SparkSession configuration tuned for this project's jobs."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Adaptive query execution splits skewed join partitions and oversized output partitions.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Even a small load opens one file per day, so parallelize that work across tasks.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "32k",
    # Compressed JSON is expensive to read per byte, so even files of a few megabytes are worth splitting.
    "spark.sql.files.openCostInBytes": "256k",
    # Unlike the INT96 default, this type has statistics that support predicate pushdown.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # One load generates more classes than the default cache holds, and streams reuse them in every micro-batch.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # The JVM won't JIT-compile longer methods, and interpreting them is slower than skipping whole-stage codegen.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # Each stream runs in a cloned session, which would recompile all generated code if isolated.
    "spark.sql.artifact.isolation.enabled": "false",
    # Recording a Python call site costs several JVM calls for every column expression.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    app_name: str = "varve",
    master: str | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a SparkSession; ``settings`` override the defaults.

    Cluster size, catalog, credentials and ``spark.checkpoint.dir`` are deployment-specific and
    are left to ``spark-submit``. The jobs produce the same results in any other session.
    """
    builder = SparkSession.builder.appName(app_name)
    if master is not None:
        builder = builder.master(master)
    return builder.config(map={**DEFAULT_SETTINGS, **(settings or {})}).getOrCreate()
