"""SparkSession setup and the configuration that the library relies on."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

# Always applied, because correct results or skew handling depend on them.
REQUIRED_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.icu.caseMappings.enabled": "true",
    "spark.sql.variant.allowDuplicateKeys": "true",
    "spark.sql.mapKeyDedupPolicy": "LAST_WIN",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
}

# Applied only if not already set on the session.
PREFERRED_SETTINGS = {
    # The JVM doesn't JIT-compile larger methods, and interpreting them is slower than no codegen.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # Avoid a sort when a task writes to only a few output partitions.
    "spark.sql.maxConcurrentOutputFileWriters": "16",
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64MB",
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

# Unlike Spark's default INT96 Parquet timestamps, this type supports predicate pushdown.
PARQUET_TIMESTAMP_SETTINGS = {
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS"
}


def is_local(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode."""
    master = spark.sparkContext.master
    return master == "local" or master.startswith("local[")


def task_count(spark: SparkSession) -> int:
    """Return the larger of the shuffle partition count and the default parallelism."""
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(shuffle_partitions, spark.sparkContext.defaultParallelism)


def _local_settings(spark: SparkSession) -> dict[str, str]:
    """Return overrides for cluster-oriented defaults that are slow in local mode."""
    return {
        "spark.sql.shuffle.partitions": str(spark.sparkContext.defaultParallelism),
        # Local files are cheap to list and open.
        "spark.sql.sources.parallelPartitionDiscovery.threshold": "10000",
        "spark.sql.files.openCostInBytes": "1MB",
        "spark.sql.streaming.checkpointFileManagerClass": (
            "org.apache.spark.sql.execution.streaming.checkpointing"
            ".FileSystemBasedCheckpointFileManager"
        ),
        # The local file system already maintains its own checksums.
        "spark.sql.streaming.checkpoint.fileChecksum.enabled": "false",
    }


def configure(spark: SparkSession) -> SparkSession:
    """Apply the library's settings to a running session. Every source calls this."""
    preferred = dict(PREFERRED_SETTINGS)
    if is_local(spark):
        preferred |= _local_settings(spark)
    for key, value in preferred.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    for key, value in REQUIRED_SETTINGS.items():
        spark.conf.set(key, value)
    return spark


def build_session(
    app_name: str = "latchlog",
    master: str | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a configured session. If ``master`` is omitted, spark-submit supplies it."""
    builder = SparkSession.builder.appName(app_name).config(
        map={
            "spark.ui.enabled": "false",
            # Recording the call site of every Column makes building plans several times slower.
            "spark.python.sql.dataFrameDebugging.enabled": "false",
            # Together, these allow compiled code to be reused across batches and iterations.
            "spark.sql.artifact.isolation.enabled": "false",
            "spark.sql.codegen.cache.maxEntries": "2000",
            **PARQUET_TIMESTAMP_SETTINGS,
            **(settings or {}),
        }
    )
    if master:
        builder = builder.master(master)
    return configure(builder.getOrCreate())


@contextmanager
def overridden(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override session settings, restoring the previous values on exit."""
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
