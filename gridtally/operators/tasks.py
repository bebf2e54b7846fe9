"""Helpers that scale the number of shuffle and scan tasks with a table's row count.

Spark sizes a task by its compressed bytes. Readings compress so well that a single task can receive
many millions of rows, which a sort or an aggregation then holds in memory.
"""

from __future__ import annotations

import math
import threading
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

# Approximate maximum number of readings that one task should sort or aggregate.
TASK_ROWS = 1_000_000

_MIN_SPLITS = "spark.sql.files.minPartitionNum"
_MIN_SPLITS_LOCK = threading.RLock()


def task_count(spark: SparkSession, size: int) -> int:
    """Return the task count for ``size`` readings, as a positive multiple of the core count."""
    cores = spark.sparkContext.defaultParallelism
    return cores * max(math.ceil(size / (cores * TASK_ROWS)), 1)


def fits_one_task(size: int) -> bool:
    """Return whether ``size`` readings are within the row limit of a single task."""
    return size <= TASK_ROWS


def repartition_by_size(df: DataFrame, size: int, *keys: str) -> DataFrame:
    """Repartition by ``keys``, with a partition count suited to about ``size`` readings.

    The keys must not be skewed. If the data fits in a single task, adaptive query execution
    chooses the partition count.
    """
    if fits_one_task(size):
        return df.repartition(*keys)
    return df.repartition(task_count(df.sparkSession, size), *keys)


@contextmanager
def bounded_scans(spark: SparkSession, size: int) -> Iterator[None]:
    """Limit the scan task size for enclosed actions that read a table of ``size`` readings.

    This avoids a shuffle by overriding a session config, which is restored on exit. A lock
    serializes the threads that need the override. The config is left unchanged if one task per
    core is enough, since that is Spark's default.
    """
    num_tasks = task_count(spark, size)
    if num_tasks <= spark.sparkContext.defaultParallelism:
        yield
        return
    with _MIN_SPLITS_LOCK:
        previous_min_splits = spark.conf.get(_MIN_SPLITS, None)
        spark.conf.set(_MIN_SPLITS, max(num_tasks, int(previous_min_splits or 0)))
        try:
            yield
        finally:
            if previous_min_splits is None:
                spark.conf.unset(_MIN_SPLITS)
            else:
                spark.conf.set(_MIN_SPLITS, previous_min_splits)
