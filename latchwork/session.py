"""Create and configure Spark sessions with the settings that the library's results and query plans depend on."""

import threading
from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from latchwork.sources.files import Location

T = TypeVar("T")

REQUIRED_SETTINGS = {
    # All day, week and month boundaries are in UTC.
    "spark.sql.session.timeZone": "UTC",
    # Let AQE split joins skewed by a fleet account or a very large campaign, even at the cost of an extra shuffle.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # The default, INT96, has no statistics, which prevents row group pruning on timestamp filters.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # JSON objects may contain duplicate keys; the last value is kept.
    "spark.sql.variant.allowDuplicateKeys": "true",
}

# Local mode needs small partitions to use all cores. A cluster needs large files, and may start with few cores.
LOCAL_PARTITION_SIZE = "8m"
CLUSTER_PARTITION_SIZE = "128m"
# Map-side aggregation keeps every distinct key of an input split in memory.
LOCAL_SPLIT_SIZE = "16m"
# AQE coalesces small partitions, but never splits those of an aggregation.
CLUSTER_SHUFFLE_PARTITIONS = 8192
# Sorted or hashed rows take roughly 30 times their Parquet size in memory.
TABLE_BYTES_PER_PARTITION = 4 << 20
# This many narrow rows produce a hash table of about 50 MB if all keys are distinct.
ROWS_PER_PARTITION = 400_000

INITIAL_PARTITIONS_SETTING = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
# Distinguishes a value set by `tune_shuffle_partitions` from one that it must not override.
_TUNED_PARTITIONS_SETTING = "spark.latchwork.fittedPartitions"
_shuffle_tuning_lock = threading.Lock()

LAUNCH_SETTINGS = {
    "spark.ui.enabled": "false",
    # Speculative execution of a send task would deliver duplicate messages.
    "spark.speculation": "false",
    # Recording the Python call site of every column expression makes building a plan several times slower.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Dispatch waves, micro-batches and iterations repeat their plans. These two settings let them reuse compiled code.
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
}


def is_local(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode."""
    return spark.sparkContext.master.startswith("local")


def apply_default_settings(spark: SparkSession, settings: Mapping[str, str]) -> None:
    """Apply `settings` without overriding values already set on the session."""
    for key, value in settings.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)


def _get_tuned_settings(spark: SparkSession) -> dict[str, str]:
    cores = spark.sparkContext.defaultParallelism
    partition_size = LOCAL_PARTITION_SIZE if is_local(spark) else CLUSTER_PARTITION_SIZE
    settings = {
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": partition_size,
        # A hot key's rows compress to a few bytes each, so tens of millions would stay below the default skew thresholds.
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": partition_size,
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        # Listing a few dozen campaign directories on the driver is faster than starting a Spark job to list them.
        "spark.sql.sources.parallelPartitionDiscovery.threshold": "64",
    }
    if is_local(spark):
        # A streaming query opens one state store per partition, and Spark's default of 200 is meant for a cluster.
        settings["spark.sql.shuffle.partitions"] = str(cores)
        settings["spark.sql.files.maxPartitionBytes"] = LOCAL_SPLIT_SIZE
    elif spark.conf.get("spark.sql.shuffle.partitions", None) is None:
        settings[INITIAL_PARTITIONS_SETTING] = str(
            max(CLUSTER_SHUFFLE_PARTITIONS, 4 * cores)
        )
    return settings


def configure(spark: SparkSession) -> SparkSession:
    """Apply the library's settings to an existing session. Called automatically when tables are opened."""
    for key, value in REQUIRED_SETTINGS.items():
        spark.conf.set(key, value)
    apply_default_settings(spark, _get_tuned_settings(spark))
    return spark


def tune_shuffle_partitions(spark: SparkSession, *paths: str) -> None:
    """Scale the initial shuffle partition count to the table at `paths`, so that task size does not grow with the table.

    The count only increases, and AQE coalesces small partitions. An initial count configured elsewhere is preserved.
    """
    with _shuffle_tuning_lock:
        initial_partitions = spark.conf.get(INITIAL_PARTITIONS_SETTING, None)
        if initial_partitions not in (
            None,
            spark.conf.get(_TUNED_PARTITIONS_SETTING, None),
        ):
            return
        total_bytes = sum(
            location.size()
            for path in paths
            for location in Location(spark, path).matches()
        )
        required_partitions = min(
            total_bytes // TABLE_BYTES_PER_PARTITION, CLUSTER_SHUFFLE_PARTITIONS
        )
        if required_partitions > int(
            initial_partitions or spark.conf.get("spark.sql.shuffle.partitions")
        ):
            for key in (INITIAL_PARTITIONS_SETTING, _TUNED_PARTITIONS_SETTING):
                spark.conf.set(key, str(required_partitions))


def estimate_partition_count(rows: DataFrame, copies: int = 1) -> int:
    """Estimate the partitions needed for each to fit in task memory. Counts `rows`, which should be a table scan.

    Spark sizes input splits and coalesces partitions by compressed bytes, but honors an explicit `repartition` count.
    `copies` is the number of copies of each row that a task holds in memory at once.
    """
    spark = rows.sparkSession
    tuned_partitions = int(spark.conf.get(_TUNED_PARTITIONS_SETTING, "1"))
    return max(
        rows.count() * copies // ROWS_PER_PARTITION + 1,
        tuned_partitions,
        spark.sparkContext.defaultParallelism,
    )


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a configured session. `master` defaults to the one passed to `spark-submit`."""
    builder = SparkSession.builder.appName("latchwork").config(
        map={**LAUNCH_SETTINGS, **(settings or {})}
    )
    if master:
        builder = builder.master(master)
    return configure(builder.getOrCreate())


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], T]]
) -> list[T]:
    """Run independent Spark actions concurrently, so that straggler tasks do not leave the cluster idle.

    If an action raises, the others run to completion before the exception is re-raised.
    """
    with ThreadPoolExecutor(max_workers=8) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
        return [future.result() for future in futures]
