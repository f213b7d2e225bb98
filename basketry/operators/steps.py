"""Concurrent execution and retries for job steps."""

import logging
import time
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Result = TypeVar("Result")

MAX_CONCURRENT_STEPS = 8
MAX_RETRIES = 2

# Not retried: invalid arguments and bad input fail the same way on every attempt.
PERMANENT_ERRORS = (ValueError, LookupError, FileNotFoundError)

log = logging.getLogger(__name__)


def iter_concurrent_results(
    spark: SparkSession, steps: Iterable[Callable[[], Result]]
) -> Iterator[Result]:
    """Run independent Spark actions concurrently, so that small ones do not leave the cluster idle.

    Results are yielded in submission order while later steps are still running. If a step fails, the others
    finish before its error is raised.
    """
    with ThreadPoolExecutor(MAX_CONCURRENT_STEPS) as pool:
        for future in [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]:
            yield future.result()


def run_concurrently(
    spark: SparkSession, steps: Iterable[Callable[[], Result]]
) -> list[Result]:
    """Run the steps concurrently, wait for all of them and return their results in order."""
    return list(iter_concurrent_results(spark, steps))


def run_with_retries(
    step: Callable[[], Result], retries: int = MAX_RETRIES, pause_seconds: float = 0
) -> Result:
    """Run an idempotent step, retrying up to `retries` times unless the error is permanent."""
    for attempt in range(1, retries + 1):
        try:
            return step()
        except PERMANENT_ERRORS:
            raise
        except Exception as error:
            log.warning("attempt %d of %d failed: %s", attempt, retries + 1, error)
            time.sleep(pause_seconds)
    return step()
