"""Helpers for running independent Spark jobs concurrently."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from concurrent.futures import Future, ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Result = TypeVar("Result")


def run_concurrently(
    spark: SparkSession, steps: Mapping[str, Callable[[], Result]]
) -> dict[str, Future[Result]]:
    """Run the steps in a thread pool and wait for all to finish, even if some fail.

    Calling ``result()`` on a returned future returns the step's value or raises its exception.
    """
    with ThreadPoolExecutor(max_workers=max(len(steps), 1)) as pool:
        return {
            name: pool.submit(inheritable_thread_target(spark)(step))
            for name, step in steps.items()
        }


def run_concurrently_or_raise(
    spark: SparkSession, steps: Mapping[str, Callable[[], Result]]
) -> dict[str, Result]:
    """Like :func:`run_concurrently`, but return results or raise the first failed step's error."""
    return {
        name: future.result() for name, future in run_concurrently(spark, steps).items()
    }
