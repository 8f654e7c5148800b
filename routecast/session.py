"""Spark session configuration tuned for these jobs. Results do not depend on these settings."""

from pyspark.sql import SparkSession

SESSION_SETTINGS = {
    # Clean up unreferenced checkpoints, which would otherwise accumulate in streaming jobs.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Split skewed join partitions even if it requires an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # The default INT96 has no statistics, which prevents data skipping on timestamp filters.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Forecasts compress to about ten bytes per row, so even small files are worth splitting.
    "spark.sql.files.openCostInBytes": "1m",
    # A response body or road file can reach 1 MB, and the default batch size is 4,096 rows.
    "spark.sql.parquet.columnarReaderBatchSize": "256",
    # A build generates more classes than the default codegen cache holds. A larger cache lets later
    # micro-batches and queries reuse compiled code.
    "spark.sql.codegen.cache.maxEntries": "4000",
    "spark.sql.codegen.useIdInClassName": "false",
    # The jobs add no per-session JARs, and the lookup slows down every compilation.
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # The jobs run unattended and do not need the Spark UI.
    "spark.ui.enabled": "false",
}


def session_builder(app_name: str = "routecast") -> SparkSession.Builder:
    """Return a session builder with ``SESSION_SETTINGS``, which later ``config`` calls can override."""
    return SparkSession.builder.appName(app_name).config(map=SESSION_SETTINGS)
