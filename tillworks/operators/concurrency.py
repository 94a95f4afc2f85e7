"""Concurrent submission of independent Spark jobs, so that small jobs do not leave the cluster idle."""

from collections.abc import Callable
from concurrent.futures import FIRST_EXCEPTION, ThreadPoolExecutor, wait
from contextvars import copy_context
from functools import cache
from threading import Lock
from uuid import uuid4

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

_CANCEL_INTERVAL_SECONDS = 0.1


def run_concurrently(spark: SparkSession, *steps: Callable[[], object]) -> list:
    """Run the steps concurrently and return their results in order.

    On the first failure, cancel the other steps' Spark jobs and re-raise the error.
    """
    job_tag = uuid4().hex

    def run_with_tag(step: Callable[[], object]) -> object:
        spark.sparkContext.addJobTag(job_tag)
        return step()

    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(
                copy_context().run, inheritable_thread_target(spark)(run_with_tag), step
            )
            for step in steps
        ]
        for completed in wait(futures, return_when=FIRST_EXCEPTION).done:
            if error := completed.exception():
                while wait(futures, _CANCEL_INTERVAL_SECONDS).not_done:
                    spark.sparkContext.cancelJobsWithTag(job_tag)
                raise error
    return [future.result() for future in futures]


def compute_once[R](compute: Callable[[], R]) -> Callable[[], R]:
    """Return a thread-safe wrapper that calls `compute` on first use and caches the result."""
    lock, cached = Lock(), cache(compute)

    def get_or_compute() -> R:
        with lock:
            return cached()

    return get_or_compute
