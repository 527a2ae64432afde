"""Submitting independent Spark actions side by side, to keep the cluster busy."""

import functools
import threading
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

MAX_THREADS = 16


def run_concurrently[T](
    spark: SparkSession, actions: Iterable[Callable[[], T]]
) -> list[T]:
    """Run the actions in the caller's job group and return their results in order.

    If one fails, its error is raised once all the others have ended.
    """
    with ThreadPoolExecutor(MAX_THREADS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]


def map_storage_calls[T](call: Callable[..., T], *arguments: Iterable) -> list[T]:
    """``map(call, *arguments)`` side by side, for file-system calls, which start no Spark job."""
    with ThreadPoolExecutor(MAX_THREADS) as pool:
        return list(pool.map(call, *arguments))


class ResourceQuota:
    """An amount, such as bytes of memory, that threads take turns with."""

    def __init__(self, total: int):
        self._total = self._free = total
        self._returned = threading.Condition()

    @contextmanager
    def claim(self, amount: int) -> Iterator[None]:
        """Wait until so much is free, and hold it for a block. More than the total is all of it."""
        amount = min(amount, self._total)
        with self._returned:
            self._returned.wait_for(lambda: self._free >= amount)
            self._free -= amount
        try:
            yield
        finally:
            with self._returned:
                self._free += amount
                self._returned.notify_all()


def computed_once[T](method: Callable[..., T]) -> property:
    """A cached property that other threads wait for instead of computing it again."""
    value_name = f"_{method.__name__}_value"
    lock_name = f"_{method.__name__}_lock"

    @functools.wraps(method)
    def get(self) -> T:
        state = vars(self)
        with state.setdefault(lock_name, threading.Lock()):
            if value_name not in state:
                state[value_name] = method(self)
        return state[value_name]

    return property(get)
