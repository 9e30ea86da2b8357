"""Array alignment and memory allocator tuning for Python workers."""

import ctypes
import math
import platform

import numpy as np
import pyarrow as pa

RETAINED_BYTES = 16 * 1024**2
CACHE_LINE_BYTES = 64


def aligned_empty(shape: tuple[int, ...], dtype: np.dtype) -> np.ndarray:
    """Allocate an uninitialized array aligned to a cache line.

    NumPy does not guarantee this. Unaligned vector loads span two lines and take twice as long.
    """
    buffer = np.empty(math.prod(shape) * dtype.itemsize + CACHE_LINE_BYTES, np.uint8)
    return np.ndarray(shape, dtype, buffer, -buffer.ctypes.data % CACHE_LINE_BYTES)


def retain_freed_memory() -> None:
    """Make the allocator reuse freed memory instead of requesting new pages for each array.

    glibc returns freed memory to the OS immediately until a larger block has been freed. The
    resulting page faults can take as long as the computation itself.
    """
    np.empty(RETAINED_BYTES, np.uint8)


def release_freed_memory() -> None:
    """Return freed memory to the OS so a worker does not hold its peak usage across later tasks."""
    pa.default_memory_pool().release_unused()
    if platform.libc_ver()[0] == "glibc":
        ctypes.CDLL(None).malloc_trim(0)
