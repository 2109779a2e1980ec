"""Submit independent Spark jobs concurrently, so the cluster stays busy while any one of them is waiting."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

MAX_CONCURRENT_JOBS = 8


def run_in_parallel(
    spark: SparkSession,
    funcs: Iterable[Callable[[], Any]],
    max_workers: int = MAX_CONCURRENT_JOBS,
) -> list:
    """Run ``funcs`` in a thread pool and return their results in input order.

    Each call inherits the caller's job group, tags and scheduler pool.
    """
    pool = ThreadPoolExecutor(max_workers)
    try:
        futures = [
            pool.submit(inheritable_thread_target(spark)(func)) for func in funcs
        ]
        return [future.result() for future in futures]
    finally:
        # On failure, let running calls finish but cancel pending ones.
        pool.shutdown(cancel_futures=True)
