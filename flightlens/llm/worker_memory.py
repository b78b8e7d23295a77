"""Release a Python worker's unused memory to the operating system.

Spark reuses Python workers, and their allocators retain memory that a task has freed. Without an
explicit release, a worker holds its peak memory through all later stages, when the JVM needs it.
"""

import ctypes
import sys
from collections.abc import Callable, Iterator
from functools import wraps

import pyarrow as pa


def releasing_memory[In, Out](
    task: Callable[[Iterator[In]], Iterator[Out]],
) -> Callable[[Iterator[In]], Iterator[Out]]:
    """Decorate a batch iterator function to release unused memory on exit, even after an error."""

    @wraps(task)
    def wrapper(batches: Iterator[In]) -> Iterator[Out]:
        try:
            yield from task(batches)
        finally:
            release_free_memory()

    return wrapper


def release_free_memory() -> None:
    """Release unused Arrow memory, and NumPy's too where libc provides ``malloc_trim``."""
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and hasattr(libc := ctypes.CDLL(None), "malloc_trim"):
        libc.malloc_trim(ctypes.c_size_t(0))
