"""Concurrent execution of independent Spark actions."""

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession


def run_concurrently(spark: SparkSession, *actions: Callable[[], object]) -> list:
    """Run `actions` concurrently. Once all finish, return their results or raise the first error.

    A micro-batch's writes are too small to saturate a cluster, so together they take about as long
    as the slowest. They inherit the caller's job group, so stopping a query cancels them too.
    """
    inherit_context = inheritable_thread_target(spark)
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [pool.submit(inherit_context(action)) for action in actions]
    return [future.result() for future in futures]
