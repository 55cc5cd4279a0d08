"""Run writes concurrently when they have no data dependencies on each other."""

from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import copy_context

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

from ledgerspark.sources.folders import revealing_after


def run_together(spark: SparkSession, *actions: Callable[[], object]) -> None:
    """Run Spark actions concurrently, so that a small one does not leave the cluster idle.

    Blocks until all have finished, and raises the exception of the first failed action, if any.
    """
    with committing_after(spark, *actions):
        pass


@contextmanager
def committing_after(
    spark: SparkSession, *actions: Callable[[], object]
) -> Iterator[None]:
    """Run Spark actions concurrently with a ``with`` block, whose writes commit only after all actions succeed."""
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]

        def wait_for_actions() -> None:
            for future in futures:
                future.result()

        with revealing_after(wait_for_actions):
            yield
    wait_for_actions()
