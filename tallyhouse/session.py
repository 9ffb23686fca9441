"""SparkSession builder and default configuration for the jobs."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

SETTINGS = {
    # Checkpoint files are deleted once no DataFrame refers to them.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Checkpoints are written with this serializer.
    "spark.serializer": "org.apache.spark.serializer.KryoSerializer",
    # Prefer a shuffled hash join to a sort-merge join when no partition exceeds this size.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    # A job or batch generates more classes than the default 100-entry codegen cache holds.
    "spark.sql.codegen.cache.maxEntries": "1000",
    # Cap listing tasks instead of running one per directory, as tables may be partitioned by day.
    "spark.sql.sources.parallelPartitionDiscovery.parallelism": "64",
    # Recording the Python call site of each expression slows down plan construction.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Streams accept arbitrarily late data, so keep their state on disk.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def build_session(
    app_name: str = "tallyhouse", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. Master, memory and partition counts are left to the deployment."""
    config = {**SETTINGS, **(settings or {})}
    return SparkSession.builder.appName(app_name).config(map=config).getOrCreate()
