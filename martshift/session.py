"""Spark settings that the query plans are tuned for. They affect performance only, never results."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from threading import Lock

from pyspark.sql import SparkSession

BATCH_SETTINGS = {
    # Most joins here feed an aggregation on the join key. Without this, AQE does not split their skewed partitions.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    # Prefer runtime statistics: static estimates use compressed file sizes and miss that rows are repeated per cutoff.
    "spark.sql.autoBroadcastJoinThreshold": "1m",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "10m",
    # Use a shuffled hash join instead of a sort-merge join when every partition of one side is this small at runtime.
    # Keep it low: a task holds one hash table per event table, and these cannot spill.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "8m",
    # A scan that feeds several hundred tasks buffers its entire input, at over ten times its size in Parquet.
    "spark.sql.files.maxPartitionBytes": "32m",
}

STREAM_DEFAULTS = {
    # Late events are never dropped, so state is never evicted and must be stored off-heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

_SETTINGS_LOCK = Lock()


@contextmanager
def temporary_defaults(
    spark: SparkSession, defaults: Mapping[str, str]
) -> Iterator[None]:
    """Apply ``defaults`` for the duration of the block, without overriding keys already set on the session."""
    with _SETTINGS_LOCK:
        unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
        for key in unset_keys:
            spark.conf.set(key, defaults[key])
        try:
            yield
        finally:
            for key in unset_keys:
                spark.conf.unset(key)


def session_builder(app_name: str = "martshift") -> SparkSession.Builder:
    """Return a builder with the recommended settings; master, memory and parallelism come from ``spark-submit``."""
    return (
        SparkSession.builder.appName(app_name)
        .config(map=BATCH_SETTINGS)
        .config("spark.sql.ansi.enabled", "true")
        .config("spark.sql.codegen.cache.maxEntries", "2000")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
    )
