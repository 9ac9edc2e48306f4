"""Run independent Spark jobs concurrently so that straggler tasks do not leave cores idle."""

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Result = TypeVar("Result")

MAX_CONCURRENT_STEPS = 8


def run_concurrently(
    spark: SparkSession, steps: Iterable[Callable[[], Result]]
) -> list[Result]:
    """Run all steps concurrently and return their results in input order.

    Steps inherit the caller's job group and staging area. An exception is raised only after every
    step has finished, so that nothing is still writing while the caller cleans up.
    """
    with ThreadPoolExecutor(MAX_CONCURRENT_STEPS) as pool:
        # Spark mutates thread-local job properties, so each step needs its own copy.
        futures = [
            pool.submit(inheritable_thread_target(spark)(copy_context().run), step)
            for step in steps
        ]
    return [future.result() for future in futures]
