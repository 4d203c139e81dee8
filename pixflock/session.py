"""SparkSession setup, package distribution to executors, and concurrent job submission."""

from __future__ import annotations

import io
import threading
import weakref
import zipfile
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from pathlib import Path

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

from pixflock.storage import scratch_folder, write_bytes

SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}
CONCURRENT_JOBS = 8

_shipped_contexts = weakref.WeakSet()
_ship_lock = threading.Lock()


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings. The library also works with any other session."""
    builder = SparkSession.builder.appName("pixflock").config(
        map={**SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in the executors' Python workers, once per application."""
    sc = spark.sparkContext
    with _ship_lock:
        if sc in _shipped_contexts:
            return
        package_dir = Path(__file__).parent
        sources = {
            file.relative_to(package_dir.parent).as_posix(): file.read_bytes()
            for file in package_dir.rglob("*.py")
        }
        # No source files are found when the package was imported from a --py-files archive.
        if sources:
            sc.addPyFile(publish_archive(spark, "zip", sources))
        _shipped_contexts.add(sc)


def publish_archive(
    spark: SparkSession, extension: str, files: Mapping[str, bytes]
) -> str:
    """Zip ``files`` into the shared scratch folder and return the archive's path."""
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for name, data in files.items():
            archive.writestr(name, data)
    path = f"{scratch_folder(spark, 'code')}.{extension}"
    write_bytes(spark, path, buffer.getvalue())
    return path


@contextmanager
def concurrent_jobs(spark: SparkSession) -> Iterator[Callable[..., Future]]:
    """Yield ``submit(func, *args)``, which runs Spark jobs in a thread pool.

    Iterative fits leave the cluster idle between iterations, so independent fits benefit from running concurrently.
    On exit, waits for all jobs before raising the first failure, so a failed job never interrupts the others.
    """
    futures = []
    with ThreadPoolExecutor(CONCURRENT_JOBS) as pool:

        def submit(func: Callable, *args) -> Future:
            futures.append(pool.submit(inheritable_thread_target(spark)(func), *args))
            return futures[-1]

        yield submit
    for future in futures:
        future.result()
