"""Python worker initialization that reduces the overhead of many short tasks."""

from __future__ import annotations

import gc
import os

import numpy as np

# Each task deserializes its own copy of this module, so the flag must live in the process environment.
_WORKER_INITIALIZED_ENV = "FLOWSIFT_WORKER_SETTLED"


def init_worker() -> None:
    """Reduce per-task garbage collection and allocation overhead. Takes effect once per worker process.

    Spark runs garbage collection after each task, and freezing stops it from traversing the imported modules.
    Allocating and freeing one large block makes glibc reuse such blocks instead of requesting new pages from the OS.
    """
    if _WORKER_INITIALIZED_ENV not in os.environ:
        os.environ[_WORKER_INITIALIZED_ENV] = "1"
        gc.freeze()
        np.empty(31 * 2**20, np.uint8)
