"""Spark session setup with tuned defaults, and helpers for running jobs concurrently."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import copy_context
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

# These settings don't affect results, and cluster configuration always takes precedence.
SQL_DEFAULTS = {
    # Split skewed join partitions even if that adds a shuffle downstream.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Use a shuffled hash join (no sort) when every partition of one side is this small at runtime.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. ``master`` defaults to the value passed to spark-submit."""
    builder = SparkSession.builder.appName("lapsewatch").config(
        map=dict(settings or {})
    )
    if master:
        builder = builder.master(master)
    spark = builder.getOrCreate()
    for name, value in SQL_DEFAULTS.items():
        if spark.conf.get(name, None) is None:
            spark.conf.set(name, value)
    return spark


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in local mode, with all tasks in a single JVM."""
    master = spark.sparkContext.master
    return master == "local" or master.startswith("local[")


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


@contextmanager
def background(
    spark: SparkSession, at_once: int = 10
) -> Iterator[Callable[..., Future]]:
    """Yield a function that submits a Spark job to a thread pool under the caller's job group."""
    with ThreadPoolExecutor(at_once) as pool:

        def submit(func: Callable, *args) -> Future:
            return pool.submit(
                copy_context().run, inheritable_thread_target(spark)(func), *args
            )

        yield submit


def run_concurrently(
    spark: SparkSession,
    func: Callable[[Item], Result],
    items: Iterable[Item],
    at_once: int = 10,
) -> list[Result]:
    """Run independent Spark jobs concurrently and return their results in input order.

    This lets jobs on small tables use the task slots that larger jobs leave idle.
    """
    with background(spark, at_once) as submit:
        futures = [submit(func, item) for item in items]
        return [future.result() for future in futures]
