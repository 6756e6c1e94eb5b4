"""SparkSession setup, tuned for sheetfeed jobs."""

from pyspark.sql import SparkSession

# Static configuration that can only be set at application startup.
STARTUP_SETTINGS = {
    "spark.app.name": "sheetfeed",
    "spark.ui.enabled": "false",
    # Capturing the Python call site of every column expression slows down plan construction.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # One cycle over all feeds generates more classes than the default codegen cache holds.
    "spark.sql.codegen.cache.maxEntries": "2000",
}

# Defaults that apply unless the cluster or the caller overrides them.
DEFAULT_SETTINGS = {
    # Split skewed join partitions even if that adds a shuffle downstream.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Sheets compress about 20x, so the default split size is far too large for one task.
    "spark.sql.files.maxPartitionBytes": "32m",
    "spark.sql.files.openCostInBytes": "128k",
}


def build_session(
    master: str | None = None, settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a session. ``master`` falls back to ``spark-submit`` or Spark's default."""
    builder = SparkSession.builder.config(map=STARTUP_SETTINGS | (settings or {}))
    spark = (builder.master(master) if master else builder).getOrCreate()
    spark_conf = spark.sparkContext.getConf()
    for key, value in DEFAULT_SETTINGS.items():
        if not spark_conf.contains(key):
            spark.conf.set(key, value)
    return spark
