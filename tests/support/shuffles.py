"""Measure shuffle write size in the local test session."""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from contextlib import suppress
from pathlib import Path
from threading import Event

from pyspark.sql import SparkSession


def measure_shuffle_bytes[T](
    spark: SparkSession, action: Callable[[], T]
) -> tuple[T, int]:
    """Run ``action`` and return its result and the total size in bytes of new shuffle files observed while it ran."""
    initial_sizes = _get_shuffle_file_sizes(spark)
    done = Event()

    def poll_shuffle_files() -> dict[Path, int]:
        observed_sizes = {}
        while not done.wait(0.02):
            observed_sizes |= _get_shuffle_file_sizes(spark)
        return observed_sizes | _get_shuffle_file_sizes(spark)

    with ThreadPoolExecutor(1) as pool:
        sizes_future = pool.submit(poll_shuffle_files)
        try:
            result = action()
        finally:
            done.set()
    return result, sum(
        size
        for path, size in sizes_future.result().items()
        if path not in initial_sizes
    )


def _get_shuffle_file_sizes(spark: SparkSession) -> dict[Path, int]:
    sizes = {}
    for local_dir in (
        spark._jsc.sc().env().blockManager().diskBlockManager().localDirsString()
    ):
        for path in Path(local_dir).glob("*/shuffle_*.data"):
            # Spark may clean up shuffle files from completed jobs at any time.
            with suppress(FileNotFoundError):
                sizes[path] = path.stat().st_size
    return sizes
