"""Compute a module's test cases concurrently. Small Spark jobs spend most of their time waiting, so this saves minutes."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any

import pytest
from pyspark.sql import SparkSession

THREADS = min(6, os.cpu_count() or 1)


@contextmanager
def computed_ahead(
    request: pytest.FixtureRequest,
    spark: SparkSession,
    compute: Callable[..., Any],
    *parameters: str,
) -> Iterator[dict[tuple, Future]]:
    """Submit ``compute(session, *values)`` for each distinct parameter set of the selected tests using the calling fixture."""
    module_tests = (
        item for item in request.session.items if item.module is request.module
    )
    dependent_tests = (
        item for item in module_tests if request.fixturename in item.fixturenames
    )
    cases = dict.fromkeys(
        tuple(item.callspec.params[name] for name in parameters)
        for item in dependent_tests
    )
    pool = ThreadPoolExecutor(THREADS)
    try:
        yield {case: pool.submit(compute, spark.newSession(), *case) for case in cases}
    finally:
        pool.shutdown(cancel_futures=True)
