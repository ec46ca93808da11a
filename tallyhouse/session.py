"""Spark session setup, concurrent job execution and configuration helpers."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

T = TypeVar("T")

_CONCURRENT_JOBS = 8
_SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"
_ARROW_BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"

DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    # Unlike the default INT96, this type has row-group statistics, enabling predicate pushdown.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # A multi-job pipeline compiles more plans than the default 100-entry cache holds.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording the Python call site of every column expression takes longer than building it.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    app_name: str = "tallyhouse",
    master: str | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a session with the recommended settings. The library does not require them."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    spark = builder.config(map={**DEFAULT_SETTINGS, **(settings or {})}).getOrCreate()
    apply_default_settings(spark, {})
    return spark


def apply_default_settings(
    spark: SparkSession, defaults: Mapping[str, str]
) -> list[str]:
    """Apply defaults for config keys the user has not set, and return those keys.

    A local session also defaults to one shuffle partition per core instead of Spark's 200.
    """
    if is_local(spark):
        defaults = {
            _SHUFFLE_PARTITIONS: str(spark.sparkContext.defaultParallelism),
            **defaults,
        }
    unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, defaults[key])
    return unset_keys


@contextmanager
def small_arrow_batches(spark: SparkSession) -> Iterator[None]:
    """Temporarily limit Arrow batches to 4 MB, unless the user has configured a size.

    By default a batch of strings can reach 64 MB, and every task holds several off-heap copies:
    in the growing Arrow vector, in the serialized message, and in the Python worker.
    """
    should_override = spark.conf.get(_ARROW_BATCH_BYTES, None) is None
    if should_override:
        spark.conf.set(_ARROW_BATCH_BYTES, "4m")
    try:
        yield
    finally:
        if should_override:
            spark.conf.unset(_ARROW_BATCH_BYTES)


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in single-process local mode."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def run_concurrently(spark: SparkSession, jobs: Iterable[Callable[[], T]]) -> list[T]:
    """Run independent jobs concurrently to make use of idle cores.

    Returns their results in order, or raises the first failure after all jobs have finished.
    """
    with ThreadPoolExecutor(_CONCURRENT_JOBS) as pool:
        futures = [pool.submit(inheritable_thread_target(spark)(job)) for job in jobs]
    return [future.result() for future in futures]


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get(_SHUFFLE_PARTITIONS))


def get_broadcast_threshold(spark: SparkSession) -> int:
    """Return the auto-broadcast join threshold in bytes, which is negative when disabled."""
    setting = spark.conf.get("spark.sql.autoBroadcastJoinThreshold").strip().lower()
    number, unit = re.fullmatch(r"(-?\d+)([kmgtp]?)b?", setting).groups()
    return int(number) * 1024 ** ["", "k", "m", "g", "t", "p"].index(unit)
