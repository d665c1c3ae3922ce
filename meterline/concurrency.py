"""Run independent Spark actions and file system calls concurrently."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

T = TypeVar("T")

_MAX_THREADS = 8


def run_concurrently(spark: SparkSession, *actions: Callable[[], T]) -> list[T]:
    """Run the actions concurrently and return their results in order.

    If one fails, the others still run to completion. The actions inherit the caller's job group,
    so stopping a stream cancels them too.
    """
    with ThreadPoolExecutor(_MAX_THREADS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]


def parallel_for_each(func: Callable[[T], object], items: Iterable[T]) -> None:
    """Apply a file system operation to each item using a thread pool."""
    with ThreadPoolExecutor(_MAX_THREADS) as pool:
        list(pool.map(func, items))
