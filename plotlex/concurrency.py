"""Run independent Spark actions concurrently to use cores that would otherwise be idle."""

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession


def run_concurrently(spark: SparkSession, *actions: Callable[[], object]) -> list:
    """Run all actions concurrently and return their results in order.

    If any action fails, the others still finish before the first failure is raised. The actions
    inherit the caller's job group and scheduler pool.
    """
    with ThreadPoolExecutor(max(len(actions), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]
