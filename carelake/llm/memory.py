"""Memory of Python workers, which Spark keeps for later tasks."""

from __future__ import annotations

import ctypes
import functools

import pyarrow as pa


def frees_memory(function):
    """A task's generator function that hands memory back to the system at its end.

    Allocators keep what a program has freed. A worker that has run a few large
    steps would hold the most that any of them took, beside the worker of the next.
    """

    @functools.wraps(function)
    def run(*args, **options):
        try:
            yield from function(*args, **options)
        finally:
            pa.default_memory_pool().release_unused()
            trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # the GNU library's
            if trim:
                trim(0)

    return run
