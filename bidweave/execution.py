"""Helpers for running multiple Spark actions on the same data with the library's tuning settings applied."""

from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

from pyspark import StorageLevel, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from bidweave.session import tuned

MAX_CONCURRENT_ACTIONS = 8


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` until the context exits. Lineage is preserved, so lost blocks are recomputed."""
    with tuned(rows.sparkSession):
        rows.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            yield rows
        finally:
            rows.unpersist()


def run_concurrently(
    spark: SparkSession, *actions: Callable, at_once: int = MAX_CONCURRENT_ACTIONS
) -> list:
    """Run independent actions concurrently so that straggler tasks do not leave the cluster idle.

    Returns results in input order. If an action fails, its exception is raised after all actions have finished.
    """
    with tuned(spark), ThreadPoolExecutor(at_once) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
