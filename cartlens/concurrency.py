"""Helpers for running independent Spark actions concurrently, so that short jobs do not leave the cluster idle."""

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from threading import Lock
from typing import Any, TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

DEFAULT_PARALLELISM = 8


def map_concurrently(
    spark: SparkSession,
    action: Callable[[Item], Result],
    items: Iterable[Item],
    parallelism: int = DEFAULT_PARALLELISM,
) -> list[Result]:
    """Apply ``action`` to every item on a thread pool and return the results in input order.

    The threads inherit the caller's context, job group and tags, so cancelling the caller cancels their jobs too.
    If an action raises, pending actions are cancelled and the exception propagates to the caller.
    """
    pool = ThreadPoolExecutor(parallelism)
    try:
        futures = [
            pool.submit(
                copy_context().run, inheritable_thread_target(spark)(action), item
            )
            for item in items
        ]
        return [future.result() for future in futures]
    finally:
        pool.shutdown(cancel_futures=True)


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run the actions concurrently and return their results in order; see :func:`map_concurrently`."""
    return map_concurrently(spark, lambda action: action(), actions)


def computed_once(compute: Callable[[], Result]) -> Callable[[], Result]:
    """Return a thread-safe, memoized ``compute``. The first caller computes the result while the others block."""
    lock, cache = Lock(), []

    def get_result() -> Result:
        with lock:
            if not cache:
                cache.append(compute())
        return cache[0]

    return get_result
