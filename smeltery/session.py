"""SparkSession builders with configuration tuned for the warehouse jobs.

These settings do not affect results, so the library also works with an externally created session.
"""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

# Keep streaming state on executor disks with RocksDB. The default state store keeps it all on heap.
LARGE_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.ui.explainMode": "simple",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    # Split skewed join partitions even if that requires an extra shuffle.
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Write a few output partitions concurrently to avoid sorting the rows first.
    "spark.sql.maxConcurrentOutputFileWriters": "3",
    # A refresh compiles several hundred code fragments; the default cache holds 100.
    "spark.sql.codegen.cache.maxEntries": "5000",
    # Recording Python call sites makes every Column operation about ten times slower.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# Favour GC throughput, and reserve enough space for generated code to avoid triggering full GCs.
_LOCAL_JVM_OPTIONS = (
    "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m -XX:MetaspaceSize=512m"
)


def build_session(
    app_name: str = "smeltery", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. The master and its resources come from ``spark-submit``."""
    builder = SparkSession.builder.appName(app_name)
    return builder.config(map={**SETTINGS, **(settings or {})}).getOrCreate()


def build_local_session(
    cores: int, driver_memory: str = "4g", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Build a local-mode session with shuffle partitions and file splits sized for ``cores``."""
    local_settings = {
        "spark.master": f"local[{cores}]",
        "spark.driver.memory": driver_memory,
        "spark.driver.extraJavaOptions": _LOCAL_JVM_OPTIONS,
        "spark.sql.shuffle.partitions": str(cores),
        "spark.sql.files.openCostInBytes": "512k",
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
    }
    return build_session(settings={**local_settings, **(settings or {})})


@contextmanager
def default_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply any ``settings`` that are not already set on the session."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
