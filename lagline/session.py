"""Build a SparkSession tuned for these jobs. The jobs also run on any other session."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

from lagline.operators.execution import is_local

_SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"

DEFAULT_SPARK_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Split skewed join partitions even if that adds a shuffle downstream.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Each row in the page and file tables is a whole document, so default batches are too large.
    "spark.sql.parquet.columnarReaderBatchSize": "512",
    "spark.sql.inMemoryColumnarStorage.batchSize": "512",
    # Text compresses about 10x, so even a small file can be worth splitting across tasks.
    "spark.sql.files.openCostInBytes": "1m",
    # A weekly run compiles more classes than the default codegen cache holds, many of them twice.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.codegen.useIdInClassName": "false",
    "spark.sql.artifact.isolation.enabled": "false",
    # Recording the Python call site of every column doubles the time it takes to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession, with `settings` overriding `DEFAULT_SPARK_CONF`.

    In local mode, use one shuffle partition per core unless the count is explicitly configured.
    """
    builder = SparkSession.builder.appName("lagline").config(
        map={**DEFAULT_SPARK_CONF, **(settings or {})}
    )
    spark = (builder.master(master) if master else builder).getOrCreate()
    if is_local(spark) and not spark.conf.get(_SHUFFLE_PARTITIONS_KEY, None):
        spark.conf.set(_SHUFFLE_PARTITIONS_KEY, spark.sparkContext.defaultParallelism)
    return spark
