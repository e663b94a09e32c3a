"""Concurrent execution of a job's independent Spark actions, so that small actions do not leave cores idle."""

from collections.abc import Callable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import copy_context

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession


@contextmanager
def in_background(spark: SparkSession) -> Iterator[Callable[..., Future]]:
    """Yield ``submit(func, *args, **kwargs)``, which runs a call in a thread pool.

    On exit, wait for all calls to finish and re-raise the first failure. Calls inherit the caller's
    job group and scratch scope.
    """
    futures: list[Future] = []
    with ThreadPoolExecutor() as pool:

        def submit(func: Callable, *args, **kwargs) -> Future:
            thread_target = inheritable_thread_target(spark)(func)
            futures.append(
                pool.submit(copy_context().run, thread_target, *args, **kwargs)
            )
            return futures[-1]

        yield submit
    for future in futures:
        future.result()
