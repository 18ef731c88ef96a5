"""Helpers for Spark session creation, configuration, caching and concurrent actions."""

from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import copy_context
from threading import RLock
from typing import Any

from pyspark import StorageLevel, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

DEFAULT_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    # A full run generates several hundred classes; the default cache size of 100 would force many to be recompiled.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording the Python call site of every column expression makes building plans five times slower.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

_SETTINGS_LOCK = RLock()


def build_session(
    master: str | None = None, settings: Mapping[str, Any] | None = None
) -> SparkSession:
    """Get or create a session for the jobs. Job results don't depend on using this session."""
    builder = SparkSession.builder.appName("farewright").config(
        map={**DEFAULT_SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


@contextmanager
def settings_applied(
    spark: SparkSession, settings: Mapping[str, Any]
) -> Iterator[None]:
    """Temporarily override session settings. A lock ensures that each thread restores the original values."""
    with _SETTINGS_LOCK:
        original_settings = {name: spark.conf.get(name, None) for name in settings}
        try:
            for name, value in settings.items():
                spark.conf.set(name, value)
            yield
        finally:
            for name, value in original_settings.items():
                if value is None:
                    spark.conf.unset(name)
                else:
                    spark.conf.set(name, value)


def clone_session(spark: SparkSession, settings: Mapping[str, Any]) -> SparkSession:
    """Create an isolated session for long-running work, with `settings` overriding the given session's config."""
    new_session = spark.newSession()
    for name, value in [
        *spark.conf.getAll.items() - new_session.conf.getAll.items(),
        *settings.items(),
    ]:
        new_session.conf.set(name, value)
    return new_session


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Cache a DataFrame for reuse within the block. Lineage is preserved, so lost partitions are recomputed."""
    if df.storageLevel != StorageLevel.NONE:
        yield df
        return
    try:
        yield df.persist()
    finally:
        df.unpersist()


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently, so that straggler tasks don't leave the cluster idle.

    Returns their results in order. Waits for all actions to finish before raising the first failure.
    """
    inherit_job_group = inheritable_thread_target(spark)
    with ThreadPoolExecutor(max(len(actions), 1)) as pool:
        futures = [
            pool.submit(copy_context().run, inherit_job_group(action))
            for action in actions
        ]
    return [future.result() for future in futures]
