"""Concurrency and partitioning helpers that keep all cores busy and limit task size."""

import math
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

# Target number of rows per task for in-memory sorting or grouping.
TASK_ROWS = 1 << 20


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list:
    """Run actions concurrently and return their results.

    Intended for actions that would each leave most of the cluster idle. All actions finish before
    the first exception, if any, is raised.
    """
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]


def repartition_if_small(df: DataFrame) -> DataFrame:
    """Repartition `df` to the default parallelism if it has fewer partitions.

    Intended for a stored table or checkpoint ahead of an expensive transformation.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism) if df.rdd.getNumPartitions() < parallelism else df
    )


def compute_num_partitions(spark: SparkSession, rows: int) -> int:
    """Return a partition count that uses every core and allows at most `TASK_ROWS` rows per task.

    Spark sizes tasks by compressed bytes, so one task can otherwise get many millions of narrow
    rows.
    """
    return max(spark.sparkContext.defaultParallelism, math.ceil(rows / TASK_ROWS))
