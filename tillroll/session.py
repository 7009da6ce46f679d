"""SparkSession setup for the CLI. The library itself works with any session."""

from collections.abc import Mapping

from pyspark import SparkContext
from pyspark.sql import SparkSession

SESSION_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    # Unlike the default INT96, this type has statistics, so time filters skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Long-running streams checkpoint in every micro-batch; let Spark reclaim the space.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # A job's streaming queries generate more classes than the default codegen cache holds.
    "spark.sql.codegen.cache.maxEntries": "1000",
    # Recording the Python call site of every column costs more than planning most queries.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    app_name: str = "tillroll",
    master: str | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Create a session, or reuse the one configured by ``spark-submit``."""
    builder = SparkSession.builder.appName(app_name).config(
        map=SESSION_SETTINGS | dict(settings or {})
    )
    if master:
        builder = builder.master(master)
    return builder.getOrCreate()


def is_local(sc: SparkContext) -> bool:
    """Return whether Spark is running in local mode."""
    return sc.master.startswith("local")


def get_parallelism(spark: SparkSession) -> int:
    """Return the target task count, allowing for cluster executors that have not registered yet."""
    cores = spark.sparkContext.defaultParallelism
    if is_local(spark.sparkContext):
        return cores
    return max(cores, int(spark.conf.get("spark.sql.shuffle.partitions")))
