"""Submit independent Spark jobs concurrently, so that small jobs do not leave the cluster idle."""

from collections.abc import Callable, Hashable, Iterable
from concurrent.futures import Future, ThreadPoolExecutor
from typing import Any, TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

from martshift.errors import BuildError, MartshiftError

T = TypeVar("T")

MAX_CONCURRENT_JOBS = 16


def run_concurrently(
    spark: SparkSession, names: Iterable[str], task: Callable[[str], T]
) -> dict[str, T]:
    """Run ``task(name)`` for all names concurrently. Unexpected errors become a ``BuildError`` naming the task."""

    def run_task(name: str) -> T:
        try:
            return task(name)
        except MartshiftError:
            raise
        except Exception as error:
            raise BuildError(f"{name} failed: {error}") from error

    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = {
            name: pool.submit(inheritable_thread_target(spark)(run_task), name)
            for name in names
        }
        return {name: future.result() for name, future in futures.items()}


def compute_once(
    cache: dict[Any, Future], key: Hashable, compute: Callable[[], T]
) -> T:
    """Call ``compute`` once per key. Other callers block until it finishes and get the same result or exception."""
    new_future = Future()
    cached_future = cache.setdefault(key, new_future)
    if cached_future is new_future:
        try:
            new_future.set_result(compute())
        except BaseException as error:
            new_future.set_exception(error)
    return cached_future.result()


def shared(method: Callable[[Any], Any]) -> property:
    """Turn a method into a thread-safe cached property that is computed once per instance."""

    def getter(self: Any) -> Any:
        return compute_once(
            vars(self).setdefault("_shared", {}), method, lambda: method(self)
        )

    return property(getter, doc=method.__doc__)
