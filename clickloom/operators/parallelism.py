"""Helpers for controlling partitioning and job concurrency."""

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

T = TypeVar("T")
R = TypeVar("R")

_MAX_CONCURRENT_JOBS = 4


def get_shuffle_parallelism(spark: SparkSession) -> int:
    """Return the target number of tasks for a large shuffle."""
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(shuffle_partitions, spark.sparkContext.defaultParallelism)


def ensure_min_partitions(df: DataFrame, *unique_key: str) -> DataFrame:
    """Repartition a scan with too few partitions for the cluster, before expensive per-row work.

    A large table already has a partition per core and is returned unchanged. Passing a unique
    key avoids the sort that round-robin repartitioning requires.
    """
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    needs_repartition = 2 * df.rdd.getNumPartitions() <= n_cores
    return df.repartition(n_cores, *unique_key) if needs_repartition else df


def run_concurrently(
    spark: SparkSession, job: Callable[[T], R], items: Iterable[T]
) -> list[R]:
    """Run a job for each item in a bounded thread pool to reduce cluster idle time."""
    with ThreadPoolExecutor(_MAX_CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(job), item) for item in items
        ]
        return [future.result() for future in futures]
