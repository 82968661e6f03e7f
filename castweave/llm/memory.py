"""Helpers for releasing a Python worker's unused memory to the operating system.

Spark reuses idle workers for later tasks, and their allocators retain freed memory. Without an explicit
release, an executor would hold the peak memory of every worker it has started, not just the active ones.
"""

from __future__ import annotations

import ctypes
from collections.abc import Callable, Iterator

import pyarrow as pa

# Smaller groups free too little memory to justify the overhead of releasing it.
_LARGE_GROUP_BYTES = 1 << 18


def release_memory() -> None:
    pa.default_memory_pool().release_unused()
    try:
        ctypes.CDLL("libc.so.6").malloc_trim(0)
    except (OSError, AttributeError):
        # malloc_trim is only available in glibc.
        return


def release_memory_after_task(
    func: Callable[[Iterator], Iterator],
) -> Callable[[Iterator], Iterator]:
    """Wrap a batch iterator function to release memory after its last batch."""

    def wrapper(batches: Iterator) -> Iterator:
        yield from func(batches)
        release_memory()

    return wrapper


def release_memory_after_group(
    func: Callable[[pa.Table], pa.Table],
) -> Callable[[pa.Table], pa.Table]:
    """Wrap a grouped map function to release memory after each large group."""

    def wrapper(group: pa.Table) -> pa.Table:
        result = func(group)
        if group.nbytes >= _LARGE_GROUP_BYTES:
            release_memory()
        return result

    return wrapper
