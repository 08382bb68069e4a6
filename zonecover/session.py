"""Spark session setup and recommended configuration for the jobs.

Results do not depend on these settings or on the session time zone.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

_RUNTIME_DEFAULTS = {
    # Split skewed join partitions even if that adds a shuffle after the join.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # JVM case mappings are sufficient, and ICU's stall every new executor for many seconds.
    "spark.sql.icu.caseMappings.enabled": "false",
}

# Streams retain state indefinitely, so store it on disk rather than on the heap.
_STATE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

# A Python worker holds several copies of a batch, which defaults to 10,000 rows of any size.
_BLOB_DEFAULTS = {"spark.sql.execution.arrow.maxBytesPerBatch": 2 << 20}

_STARTUP_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording the Python call site of every expression triples the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Reuse generated code across a job's many short stages and a stream's micro-batches.
    "spark.sql.codegen.cache.maxEntries": "4000",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.ui.enabled": "false",
    # Adaptive query execution regenerates the full plan description after every stage.
    "spark.sql.ui.explainMode": "simple",
}

_MIN_TASKS = 16


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. ``master`` defaults to the one passed to spark-submit."""
    builder = SparkSession.builder.appName("zonecover")
    if master:
        builder = builder.master(master)
    return apply_runtime_defaults(
        builder.config(map={**_STARTUP_DEFAULTS, **(settings or {})}).getOrCreate()
    )


def apply_runtime_defaults(spark: SparkSession) -> SparkSession:
    """Apply the recommended runtime settings without overriding those already configured."""
    # Listing a landing area would otherwise launch one task per vehicle folder.
    listing_conf = {
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": _get_target_partition_count(
            spark
        )
    }
    _set_conf_defaults(spark, _RUNTIME_DEFAULTS | _STATE_DEFAULTS | listing_conf)
    return spark


def enable_rocksdb_state_store(spark: SparkSession) -> None:
    """Use the RocksDB state store for new streams, unless configured otherwise."""
    _set_conf_defaults(spark, _STATE_DEFAULTS)


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches sent to Python to a few megabytes, unless configured otherwise."""
    _set_conf_defaults(spark, _BLOB_DEFAULTS)


def repartition_across_cluster(df: DataFrame, *keys: str) -> DataFrame:
    """Hash-partition across the whole cluster, regardless of data size.

    Adaptive query execution coalesces small partitions, which hurts when small rows are expensive
    to process, such as names of files to decode.
    """
    return df.repartition(_get_target_partition_count(df.sparkSession), *keys)


def ensure_min_partitions(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition a batch DataFrame that has fewer partitions than cores, before expensive work.

    Large inputs already have enough partitions and are not shuffled.
    """
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    needs_repartition = not df.isStreaming and df.rdd.getNumPartitions() < n_cores
    return repartition_across_cluster(df, *keys) if needs_repartition else df


def _set_conf_defaults(spark: SparkSession, defaults: Mapping[str, str | int]) -> None:
    for key, value in defaults.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)


def _get_target_partition_count(spark: SparkSession) -> int:
    """Return the shuffle partition count if set, else the core count (at least ``_MIN_TASKS``)."""
    configured_partitions = spark.conf.get("spark.sql.shuffle.partitions", None)
    return int(
        configured_partitions or max(spark.sparkContext.defaultParallelism, _MIN_TASKS)
    )
