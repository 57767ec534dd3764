"""Limit the memory that a Python worker retains between tasks.

Spark reuses workers across jobs and keeps idle ones alive. Without cleanup, each would retain the
lookup tables of every operator it has run, plus the peak memory of its largest task.
"""

from collections.abc import Callable, Iterable, Iterator
from functools import wraps

import pyarrow as pa

_worker_cache: dict[tuple, object] = {}


def resident(load: Callable) -> Callable:
    """Cache the result of ``load`` in a single-entry, per-process cache shared by all loaders."""

    @wraps(load)
    def wrapper(*args):
        key = load, args
        if (value := _worker_cache.get(key)) is None:
            _worker_cache.clear()
            value = _worker_cache[key] = load(*args)
            _release_freed_memory()
        return value

    return wrapper


def release_memory_after(batches: Iterable) -> Iterator:
    """Yield a task's batches, then release freed memory to the operating system."""
    yield from batches
    _release_freed_memory()


def _release_freed_memory() -> None:
    # The system pool is the C allocator, which NumPy and the tokenizers use too.
    for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
        pool.release_unused()
