"""SparkSession setup tuned for these jobs. The library itself works with any session."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession

# Must be set at startup. A load compiles more classes than the default codegen cache size of 100.
STARTUP_CONFIG = {
    "spark.ui.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# Applied only if not already set by the cluster or on the command line.
DEFAULT_CONFIG = {
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.codegen.useIdInClassName": "false",
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
    "spark.sql.parquet.compression.codec": "zstd",
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def get_session(
    app_name: str = "arrears", config: Mapping[str, str] | None = None
) -> SparkSession:
    """Return the active session unchanged, or create one with the defaults plus ``config``."""
    if spark := SparkSession.getActiveSession():
        return spark
    builder = SparkSession.builder.appName(app_name)
    spark = builder.config(map={**STARTUP_CONFIG, **(config or {})}).getOrCreate()
    spark_conf = spark.sparkContext.getConf()
    for key, value in DEFAULT_CONFIG.items():
        if not spark_conf.contains(key):
            spark.conf.set(key, value)
    return spark
