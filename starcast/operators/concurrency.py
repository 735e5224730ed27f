"""Concurrent submission of independent Spark jobs, so straggler tasks overlap with other work."""

from collections.abc import Callable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import copy_context

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession


@contextmanager
def spark_jobs(spark: SparkSession, threads: int) -> Iterator[Callable[..., Future]]:
    """Yield `submit(function, *args)`, which runs the function in a thread pool.

    Threads inherit the caller's job group, tags and scratch scope. On exit, wait for all jobs to
    finish, then re-raise the first failure in submission order.
    """
    futures: list[Future] = []
    with ThreadPoolExecutor(max(threads, 1)) as pool:

        def submit(function: Callable, *args) -> Future:
            target = inheritable_thread_target(spark)(function)
            futures.append(pool.submit(copy_context().run, target, *args))
            return futures[-1]

        yield submit
    for future in futures:
        future.result()
