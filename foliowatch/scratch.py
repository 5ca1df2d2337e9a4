"""Intermediate tables in the folder that the cluster shares. They outlive any executor."""

from __future__ import annotations

import functools
import tempfile
import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from foliowatch.session import is_local_mode, settings, get_shuffle_partitions
from foliowatch.sinks.folder import Folder

SHUFFLE_CLEANUP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}

_block_root: ContextVar[str | None] = ContextVar("block_root", default=None)


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Name a new folder under ``spark.checkpoint.dir``, which every executor can reach."""
    return f"{_root(spark)}/{label}-{uuid.uuid4().hex}"


@contextmanager
def temporary_scratch(spark: SparkSession) -> Iterator[None]:
    """Remove the scratch folders that a block makes when it ends. Their scans can't be used after that."""
    with Folder(spark, _root(spark)).temporary_child("block") as path:
        token = _block_root.set(path)
        try:
            yield
        finally:
            _block_root.reset(token)


def materialize(rows: DataFrame, label: str) -> DataFrame:
    """Write rows to shared scratch space and return a scan of them.

    This cuts their lineage. It also gives the optimizer their true size, so it broadcasts them in
    a join only if they are small.
    """
    return _write_and_scan(rows, new_scratch_path(rows.sparkSession, label))


def materialize_partitioned(
    rows: DataFrame, columns: str | list[str], label: str
) -> DataFrame:
    """Materialize rows in a folder for each of some columns' few values, so that a filter on them skips the others."""
    path = new_scratch_path(rows.sparkSession, label)
    rows.write.partitionBy(columns).parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path).select(rows.columns)


def materialize_bucketed(rows: DataFrame, keys: Sequence[str], label: str) -> DataFrame:
    """Materialize rows in buckets, so that no later join on ``keys`` shuffles them. Split hot keys first.

    Spark knows buckets only of the tables in its catalog. The entry is dropped at once; the scan outlives it.
    """
    spark = rows.sparkSession
    table = f"foliowatch_{uuid.uuid4().hex}"
    buckets = min(
        get_shuffle_partitions(spark),
        int(spark.conf.get("spark.sql.sources.bucketing.maxBuckets")),
    )
    with settings(spark, SHUFFLE_CLEANUP_SETTINGS):
        writer = rows.repartition(buckets, *keys).write.bucketBy(buckets, *keys)
        writer.saveAsTable(table, format="parquet", path=new_scratch_path(spark, label))
    try:
        return spark.table(table)
    finally:
        spark.sql(f"DROP TABLE {table}")


def self_contained[**P](step: Callable[P, DataFrame]) -> Callable[P, DataFrame]:
    """Make a function of a DataFrame materialize its result, and leave nothing else on disk.

    Its shuffle files go as each of its jobs ends, and its scratch tables when it returns. A job made
    of such steps needs the disk of its largest step rather than that of all together.
    """

    @functools.wraps(step)
    def run(*args: P.args, **kwargs: P.kwargs) -> DataFrame:
        spark = next(
            value for value in (*args, *kwargs.values()) if isinstance(value, DataFrame)
        ).sparkSession
        path = new_scratch_path(spark, step.__name__.strip("_"))
        with settings(spark, SHUFFLE_CLEANUP_SETTINGS), temporary_scratch(spark):
            return _write_and_scan(step(*args, **kwargs), path)

    return run


class IterationCheckpointer:
    """The successive states of an iteration, of which only the newest takes up space."""

    def __init__(self, spark: SparkSession, label: str) -> None:
        self._spark = spark
        self._folder = Folder(spark, new_scratch_path(spark, label))
        self._count = 0

    def advance(self, rows: DataFrame) -> DataFrame:
        """Write the next state and return a scan of it. The state before can't be read any more."""
        self._count += 1
        self._folder.publish(f"step-{self._count}", rows.write.format("parquet"))
        self._folder.retire(f"step-{self._count - 1}")
        return self._spark.read.schema(rows.schema).parquet(
            self._folder.child(f"step-{self._count}")
        )


def _write_and_scan(rows: DataFrame, path: str) -> DataFrame:
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def _root(spark: SparkSession) -> str:
    """Only a single-machine session may leave the setting out; it then gets a temporary folder."""
    if block_root := _block_root.get():
        return block_root
    shared = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if not shared and not is_local_mode(spark):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    return f"{(shared or tempfile.gettempdir()).rstrip('/')}/foliowatch"
