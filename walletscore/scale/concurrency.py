"""Concurrent submission of independent Spark jobs, so that short stages do not leave the cluster idle."""

from __future__ import annotations

import operator
from collections.abc import Callable, Hashable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import copy_context
from threading import Condition
from typing import Any, TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

PARALLEL_JOBS_SETTING = "spark.walletscore.parallelJobs"
DEFAULT_PARALLEL_JOBS = 8

Key = TypeVar("Key", bound=Hashable)
Result = TypeVar("Result")


class ResourceBudget:
    """A weighted semaphore for a shared resource such as memory. A request that exceeds capacity runs exclusively."""

    def __init__(self) -> None:
        self._taken = 0
        self._returned = Condition()

    @contextmanager
    def taking(self, amount: int, capacity: int) -> Iterator[None]:
        """Block until ``amount`` of the ``capacity`` is available, then acquire it and release it on exit."""
        with self._returned:
            self._returned.wait_for(
                lambda: not self._taken or self._taken + amount <= capacity
            )
            self._taken += amount
        try:
            yield
        finally:
            with self._returned:
                self._taken -= amount
                self._returned.notify_all()


def map_in_parallel(
    spark: SparkSession, func: Callable[[Key], Result], keys: Iterable[Key]
) -> dict[Key, Result]:
    """Apply ``func`` to each key in threads that inherit the caller's job group and scratch directory.

    Pending calls are cancelled after a failure or an interrupt.
    """
    pool = ThreadPoolExecutor(
        int(spark.conf.get(PARALLEL_JOBS_SETTING, str(DEFAULT_PARALLEL_JOBS)))
    )
    try:
        futures = {
            key: pool.submit(
                copy_context().run, inheritable_thread_target(spark)(func), key
            )
            for key in keys
        }
        return {key: future.result() for key, future in futures.items()}
    finally:
        pool.shutdown(cancel_futures=True)


def run_in_parallel(spark: SparkSession, *steps: Callable[[], Any]) -> list[Any]:
    """Run independent steps with ``map_in_parallel`` and return their results in order."""
    return list(map_in_parallel(spark, operator.call, steps).values())
