"""Build a SparkSession tuned for these jobs. The jobs also work with any other session."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

# Static configs, read once at Spark startup.
STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    # Clean up checkpoint files once no DataFrame references them.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording the Python call site of every Column takes longer than building the plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # A job has more distinct stages than fit in the default codegen cache of 100 classes.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Share one class loader across sessions so a restarted stream can reuse its compiled code.
    "spark.sql.artifact.isolation.enabled": "false",
}

# Applied only when the config is not already set.
SQL_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    # Splitting partitions skewed by popular products is worth an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Baskets explode into hundreds of rows each, so even a small shuffle should use every core.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "64k",
    # Streaming state includes every like, which is too large for the JVM heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. Leave ``master`` unset under ``spark-submit``."""
    builder = SparkSession.builder.appName("recprep")
    if master:
        builder = builder.master(master)
    spark = builder.config(map={**STARTUP_SETTINGS, **(settings or {})}).getOrCreate()
    for key, value in SQL_DEFAULTS.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark
