"""Measure how many times a job scans its input."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

import pytest
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from foliowatch.session import settings
from foliowatch.streaming.runner import StreamRunner


def count_streamed_rows(runner: StreamRunner) -> int:
    """Count the input rows across a runner's queries. Rows in a micro-batch are counted once per scan."""
    return sum(
        progress.numInputRows
        for query in runner.queries.values()
        for progress in query.recentProgress
    )


def count_file_scans(df: DataFrame) -> int:
    """Count the file scans in the final plan of an already collected DataFrame. Reused exchanges add no scans."""
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("== Initial Plan ==")[0]
        .count("FileScan")
    )


@contextmanager
def scans_of_writes(spark: SparkSession) -> Iterator[list[str]]:
    """Capture the ``FileScan`` lines from the physical plans of DataFrames written within the context."""
    scans = []

    def with_scan_recording(write_method):
        def record_and_write(writer, *args, **options):
            plan = writer._df._jdf.queryExecution().sparkPlan().toString()
            scans.extend(line for line in plan.splitlines() if "FileScan" in line)
            return write_method(writer, *args, **options)

        return record_and_write

    with pytest.MonkeyPatch.context() as patch, settings(
        spark, {"spark.sql.maxMetadataStringLength": "10000"}
    ):
        for method in ("save", "parquet"):
            patch.setattr(
                DataFrameWriter,
                method,
                with_scan_recording(getattr(DataFrameWriter, method)),
            )
        yield scans
