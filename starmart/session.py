"""Tuned Spark session settings and helpers for running independent jobs concurrently."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from functools import partial
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

_STATE_STORE_PREFIX = "spark.sql.streaming.stateStore"
# Streaming state grows with the data, so keep it off the JVM heap.
ROCKSDB_SETTINGS = {
    f"{_STATE_STORE_PREFIX}.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    f"{_STATE_STORE_PREFIX}.rocksdb.changelogCheckpointing.enabled": "true",
    # Share one memory limit across an executor's state stores, and avoid preallocating disk space that may go unused.
    f"{_STATE_STORE_PREFIX}.rocksdb.boundedMemoryUsage": "true",
    f"{_STATE_STORE_PREFIX}.rocksdb.allowFAllocate": "false",
}

# Performance and resource tuning only; none of these settings affect results.
DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.autoBroadcastJoinThreshold": "64m",
    # The fact table is partitioned by year. One concurrent writer per partition avoids a sort on write.
    "spark.sql.maxConcurrentOutputFileWriters": "12",
    # By default, sketch aggregation falls back to sorting at 128 groups per task, only ten years of monthly groups.
    "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": "1024",
    # A refresh or micro-batch generates more classes than the default codegen cache size of 100.
    "spark.sql.codegen.cache.maxEntries": "2000",
    **ROCKSDB_SETTINGS,
    "spark.checkpoint.compress": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording the Python call site of each column expression triples the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with `DEFAULT_SETTINGS`, overridden by `settings`. Omit `master` under spark-submit."""
    builder = SparkSession.builder.appName("starmart").config(
        map={**DEFAULT_SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


@contextmanager
def configured(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily apply session settings, restoring the previous values on exit."""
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


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def run_concurrently(spark: SparkSession, *jobs: Callable[[], Result]) -> list[Result]:
    """Run independent Spark jobs concurrently, so that small jobs use the cores that large ones leave idle.

    Results are returned in the order of `jobs`. If a job fails, the others finish before its error is raised.
    """
    with ThreadPoolExecutor(max_workers=12) as pool:
        futures = [pool.submit(inheritable_thread_target(spark)(job)) for job in jobs]
    return [future.result() for future in futures]


def map_concurrently(
    spark: SparkSession, job: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Apply `job` to each item using `run_concurrently`."""
    return run_concurrently(spark, *(partial(job, item) for item in items))
