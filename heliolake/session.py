"""Spark session creation, scoped configuration and concurrent execution of steps."""

import threading
from collections import Counter
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

# Choose join strategies from AQE runtime statistics, never from size estimates, and
# split skewed partitions even if that adds a shuffle downstream.
RUNTIME_JOINS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "10m",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
}
# Cluster and command-line settings take precedence over these defaults.
_DEFAULT_SETTINGS = {
    **RUNTIME_JOINS,
    "spark.sql.session.timeZone": "UTC",
    # A megabyte of shuffled JSON or time series takes seconds, so keep it spread across cores.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "4k",
}
_STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    # Recording the Python call site of every column expression slows down plan construction.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Jobs and streaming micro-batches repeat the same steps, so they can share generated code.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
}

# Number of active scopes, across all threads, for each (session, setting) pair.
_ref_counts: Counter[tuple[SparkSession, str]] = Counter()
_ref_counts_lock = threading.Lock()


def build_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a session tuned for these jobs. The tuning does not affect results."""
    builder = SparkSession.builder.appName("heliolake")
    spark = builder.config(map={**_STARTUP_SETTINGS, **(settings or {})}).getOrCreate()
    for name, value in _DEFAULT_SETTINGS.items():
        if spark.conf.get(name, None) is None:
            spark.conf.set(name, value)
    return spark


@contextmanager
def scoped_settings(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily apply SQL settings, without overriding those of the user or an active scope."""
    with _ref_counts_lock:
        managed_names = [
            name
            for name in settings
            if _ref_counts[spark, name] or not spark.conf.get(name, None)
        ]
        for name in managed_names:
            if not _ref_counts[spark, name]:
                spark.conf.set(name, settings[name])
            _ref_counts[spark, name] += 1
    try:
        yield
    finally:
        with _ref_counts_lock:
            for name in managed_names:
                _ref_counts[spark, name] -= 1
                if not _ref_counts[spark, name]:
                    del _ref_counts[spark, name]
                    spark.conf.unset(name)


def shuffle_partition_settings(
    spark: SparkSession, min_partitions: int
) -> dict[str, str]:
    """Return config for at least ``min_partitions`` shuffle partitions. AQE coalesces small ones."""
    default_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return {
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum": str(
            max(default_partitions, min_partitions)
        )
    }


def run_concurrently(spark: SparkSession, *steps: Callable[[], Any]) -> list[Any]:
    """Run independent steps concurrently, so executors can work on one while another commits.

    Returns their results. If a step fails, the others finish before its exception is raised.
    """
    with ThreadPoolExecutor(len(steps)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
    return [future.result() for future in futures]
