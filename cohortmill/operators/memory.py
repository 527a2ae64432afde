"""Memory cleanup for Python workers. Spark keeps idle workers alive at their peak memory usage."""

import ctypes
import sys
from collections.abc import Iterable, Iterator

import pyarrow as pa


def release_memory_after(items: Iterable) -> Iterator:
    """Yield all items, then release unused memory to the operating system."""
    yield from items
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and (
        trim := getattr(ctypes.CDLL(None), "malloc_trim", None)
    ):
        trim(0)
