"""Memory management for Python workers, which Spark reuses across tasks and which share the executor's memory."""

from __future__ import annotations

import ctypes
import os
import time
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from functools import wraps
from typing import TypeVar

import pyarrow as pa
from pyspark.sql import SparkSession

BATCH_BYTES = 8 << 20
# Shorter tasks use little memory and are usually followed by similar tasks, so releasing memory gains little.
LONG_TASK_SECONDS = 0.3

Value = TypeVar("Value")

_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_worker_cache: dict[Callable, tuple[tuple, object]] = {}
_used_cache_keys: set[Callable] = set()


def kept_between_tasks(build: Callable[..., Value]) -> Callable[..., Value]:
    """Cache the latest result of ``build`` in this worker until a task finishes without using it."""

    @wraps(build)
    def wrapper(*args) -> Value:
        _used_cache_keys.add(build)
        if build not in _worker_cache or _worker_cache[build][0] != args:
            _worker_cache[build] = args, build(*args)
        return _worker_cache[build][1]

    return wrapper


@contextmanager
def tidy_task() -> Iterator[None]:
    """Evict cache entries the wrapped task did not use, and release freed memory after an eviction or a long task."""
    _used_cache_keys.clear()
    start_time = time.process_time()
    yield
    unused_keys = _worker_cache.keys() - _used_cache_keys
    for build in unused_keys:
        del _worker_cache[build]
    if unused_keys or time.process_time() - start_time > LONG_TASK_SECONDS:
        pa.default_memory_pool().release_unused()
        if os.name == "posix" and (
            malloc_trim := getattr(ctypes.CDLL(None), "malloc_trim", None)
        ):
            malloc_trim(0)


@contextmanager
def small_batches(spark: SparkSession) -> Iterator[None]:
    """Temporarily limit Arrow batches sent to Python to ``BATCH_BYTES``, unless the session already sets a limit."""
    if spark.conf.get(_BATCH_SETTING, None) is not None:
        yield
        return
    spark.conf.set(_BATCH_SETTING, BATCH_BYTES)
    try:
        yield
    finally:
        spark.conf.unset(_BATCH_SETTING)
