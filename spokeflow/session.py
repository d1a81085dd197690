"""Spark session defaults and helpers for running independent Spark jobs concurrently."""

from __future__ import annotations

import threading
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

T = TypeVar("T")

# Spark's default INT96 timestamps have no min/max statistics, which prevents data skipping on time filters.
PARQUET_TIMESTAMPS = ("spark.sql.parquet.outputTimestampType", "TIMESTAMP_MICROS")

DEFAULT_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.sql.codegen.cache.maxEntries": "1000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings. None affects results, including the time zone."""
    builder = SparkSession.builder.appName("spokeflow").config(
        map={**DEFAULT_SETTINGS, **(settings or {})}
    )
    if master:
        builder = builder.master(master)
    return builder.getOrCreate()


_overrides: dict[tuple[int, str], tuple[int, str | None]] = {}
_overrides_lock = threading.Lock()


@contextmanager
def overriding(spark: SparkSession, setting: str, value: str) -> Iterator[None]:
    """Temporarily override a Spark setting, restoring the original value when its last active override exits."""
    key = spark._jsparkSession.hashCode(), setting
    with _overrides_lock:
        ref_count, original_value = _overrides.get(key) or (
            0,
            spark.conf.get(setting, None),
        )
        _overrides[key] = ref_count + 1, original_value
        spark.conf.set(setting, value)
    try:
        yield
    finally:
        with _overrides_lock:
            ref_count, original_value = _overrides.pop(key)
            if ref_count > 1:
                _overrides[key] = ref_count - 1, original_value
            elif original_value is None:
                spark.conf.unset(setting)
            else:
                spark.conf.set(setting, original_value)


def create_single_row_df(spark: SparkSession) -> DataFrame:
    """Return a one-row DataFrame for selecting literals. Unlike ``createDataFrame``, this starts no Python worker."""
    return spark.range(1, numPartitions=1).drop("id")


def run_concurrently(spark: SparkSession, steps: Iterable[Callable[[], T]]) -> list[T]:
    """Run the steps in parallel threads, wait for all of them, and return their results in input order."""
    steps = list(steps)
    with ThreadPoolExecutor(max_workers=max(len(steps), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
        return [future.result() for future in futures]
