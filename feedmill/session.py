"""Spark session configuration and helpers for running independent jobs concurrently."""

import threading
from collections import Counter
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

# The JVM does not JIT-compile methods over 8000 bytes. Whole-stage codegen exceeds that limit for
# rows as wide as the edges table's, and runs five times slower than the operators it replaces.
WIDE_ROW_SETTINGS = {"spark.sql.codegen.hugeMethodLimit": "8000"}

SETTINGS = {
    **WIDE_ROW_SETTINGS,
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # One collection run generates several times the 100 classes that Spark caches by default.
    "spark.sql.codegen.cache.maxEntries": "4000",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording a Python call site for every Column makes wide projections slow to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

_settings_ref_counts: Counter = Counter()
_settings_lock = threading.Lock()


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session tuned for these jobs. The tuning does not affect their results."""
    builder = SparkSession.builder.appName("feedmill").config(
        map={**SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


@contextmanager
def defaults(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily apply the settings that are not already set on the session.

    Each setting is reference counted and is unset when the last thread using it exits the context.
    """
    with _settings_lock:
        applied_keys = [
            key
            for key in settings
            if _settings_ref_counts[spark, key] or not spark.conf.get(key, None)
        ]
        for key in applied_keys:
            _settings_ref_counts[spark, key] += 1
            spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        with _settings_lock:
            for key in applied_keys:
                _settings_ref_counts[spark, key] -= 1
                if not _settings_ref_counts[spark, key]:
                    del _settings_ref_counts[spark, key]
                    spark.conf.unset(key)


def run_concurrently(spark: SparkSession, *jobs: Callable) -> list:
    """Run independent jobs concurrently and return their results in submission order.

    Waits for every job to finish before returning or raising.
    """
    with ThreadPoolExecutor(max_workers=max(len(jobs), 1)) as pool:
        futures = [pool.submit(_inherit_job_context(spark, job)) for job in jobs]
    return [future.result() for future in futures]


def run_with_ordered_completion(spark: SparkSession, *jobs: Callable) -> list:
    """Like ``run_concurrently``, but for jobs whose final steps must run in order.

    Each job receives a callable that blocks until the previous job ends, and raises if it failed.
    """
    with ThreadPoolExecutor(max_workers=max(len(jobs), 1)) as pool:
        futures = [pool.submit(lambda: None)]
        for job in jobs:
            futures.append(
                pool.submit(_inherit_job_context(spark, job), futures[-1].result)
            )
    return [future.result() for future in futures[1:]]


def _inherit_job_context(spark: SparkSession, job: Callable) -> Callable:
    """Propagate the caller's job group and tags to the worker thread so cancellation works."""
    return inheritable_thread_target(spark)(job)
