"""Spark session setup for the CLI. Library functions work with any session."""

import sys
from collections.abc import Mapping

from pyspark import SparkConf
from pyspark.sql import SparkSession

_ROCKSDB_STATE_STORE = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)
_VFORK_JVM_OPTION = "-Djdk.lang.Process.launchMechanism=VFORK"

DEFAULTS = {
    "spark.app.name": "lakeferry",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    # The writers and joins rely on adaptive query execution to split skewed slices and keys at runtime.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # The status streams keep per-file state indefinitely, which the default state store would hold on the heap.
    "spark.sql.streaming.stateStore.providerClass": _ROCKSDB_STATE_STORE,
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # A run executes many short queries, which would otherwise evict each other's codegen cache entries.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(overrides: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a session configured with `DEFAULTS` and any `overrides`."""
    conf = SparkConf().setAll(list({**DEFAULTS, **(overrides or {})}.items()))
    return SparkSession.builder.config(conf=conf).getOrCreate()


def get_local_settings(cores: int) -> dict[str, str]:
    """Return the Spark settings for local mode."""
    return {
        "spark.master": f"local[{cores}]",
        "spark.driver.host": "127.0.0.1",
        "spark.driver.bindAddress": "127.0.0.1",
        "spark.sql.shuffle.partitions": str(cores),
        # Listing local files on the driver is faster than launching a listing job.
        "spark.sql.sources.parallelPartitionDiscovery.threshold": "4096",
        # Hadoop spawns a process for each local file or directory it creates. Use vfork to make that cheap, and
        # parallelize even small partitioned writes across the cores.
        "spark.driver.defaultJavaOptions": (
            _VFORK_JVM_OPTION if sys.platform == "linux" else ""
        ),
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": "128k",
    }
