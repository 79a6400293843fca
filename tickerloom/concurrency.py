"""Submit independent Spark jobs concurrently."""

from collections.abc import Callable, Iterable
from concurrent.futures import Future, ThreadPoolExecutor
from contextvars import copy_context
from threading import Lock
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Result = TypeVar("Result")

MAX_CONCURRENT_ACTIONS = 12


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], Result]]
) -> list[Result]:
    """Run the actions concurrently and return their results in order.

    Fitting a tree ensemble runs many short jobs in sequence, so it takes several concurrent fits
    to saturate a cluster. The actions inherit the caller's job group, tags and scratch scope.
    Pending actions are cancelled once a failure propagates.
    """
    inherit = inheritable_thread_target(spark)
    pool = ThreadPoolExecutor(MAX_CONCURRENT_ACTIONS)
    try:
        futures = [
            pool.submit(copy_context().run, inherit(action)) for action in actions
        ]
        return [future.result() for future in futures]
    finally:
        pool.shutdown(cancel_futures=True)


def run_once(action: Callable[[], Result]) -> Callable[[], Result]:
    """Wrap the action to run only once. Other callers block and share its result or exception."""
    lock, future = Lock(), Future()

    def get_result() -> Result:
        with lock:
            if not future.done():
                try:
                    future.set_result(action())
                except Exception as exc:
                    future.set_exception(exc)
        return future.result()

    return get_result
