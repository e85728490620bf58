"""Spark session defaults, and helpers for temporary configuration and concurrent actions."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark import SparkConf, inheritable_thread_target
from pyspark.sql import SparkSession

T = TypeVar("T")

DEFAULT_SETTINGS = {
    # Joins on a hot key rely on adaptive query execution to split the skewed partition.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Beyond 2,000 partitions, tasks report only average block sizes unless this is set.
    "spark.shuffle.accurateBlockSkewedFactor": "5",
    # Every micro-batch replans the same queries, so keep their generated code cached.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.session.timeZone": "UTC",
    # Recording a Python call site for every column slows down the building of wide plans.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}


def build_session(
    app_name: str = "tillbook", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Start a session with the library's defaults; master and resources come from spark-submit."""
    conf = SparkConf().setAll(list({**DEFAULT_SETTINGS, **(settings or {})}.items()))
    return SparkSession.builder.appName(app_name).config(conf=conf).getOrCreate()


def is_local_mode(spark: SparkSession) -> bool:
    """Return whether the session runs locally rather than on a cluster."""
    return spark.sparkContext.master.startswith("local")


@contextmanager
def preferring(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily apply the `settings` that are not already set on the session.

    They are visible to other threads using the session, so they must never affect query results.
    """
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], T]]
) -> list[T]:
    """Run a few independent Spark actions concurrently and return their results in order."""
    inherit_context = inheritable_thread_target(spark)
    with ThreadPoolExecutor() as pool:
        futures = [pool.submit(inherit_context(action)) for action in actions]
        return [future.result() for future in futures]
