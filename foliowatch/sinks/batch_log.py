"""Output and state storage with one subdirectory per micro-batch, making replays idempotent."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from foliowatch.session import empty_dataframe
from foliowatch.sinks.folder import Folder


def _batch_name(batch_id: int) -> str:
    return f"batch={batch_id:012d}"


class BatchLog:
    """An append-only sink for a single streaming query that stores each batch exactly once."""

    def __init__(
        self, spark: SparkSession, path: str, schema: str, file_format: str = "parquet"
    ) -> None:
        self._spark = spark
        self._folder = Folder(spark, path)
        self._schema = schema
        self._format = file_format

    def append(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write a batch unless a previous attempt already committed it."""
        if self._folder.has(_batch_name(batch_id)):
            # A stateful query only commits state when its output is evaluated, so evaluate replays too.
            batch_df.write.format("noop").mode("append").save()
        else:
            self._folder.publish(
                _batch_name(batch_id), batch_df.write.format(self._format)
            )

    def read(self) -> DataFrame:
        """Return the rows of all batches."""
        if not self._folder.exists():
            return empty_dataframe(self._spark, self._schema)
        return self._spark.read.load(
            self._folder.path, self._format, self._schema, recursiveFileLookup=True
        )


class BatchStateStore:
    """Persists state snapshots between micro-batches.

    A replayed batch loads the previous batch's snapshot, never one from its own earlier attempt.
    """

    def __init__(self, spark: SparkSession, path: str, schema: str) -> None:
        self._spark = spark
        self._folder = Folder(spark, path)
        self._schema = schema

    def load(self, before_batch: int | None = None) -> DataFrame:
        """Return the latest snapshot (prior to ``before_batch``, if given), or an empty DataFrame if none exists."""
        batch_dirs = self._folder.names()
        if before_batch is not None:
            batch_dirs = [
                name for name in batch_dirs if name < _batch_name(before_batch)
            ]
        if not batch_dirs:
            return empty_dataframe(self._spark, self._schema)
        return self._spark.read.schema(self._schema).parquet(
            self._folder.child(batch_dirs[-1])
        )

    def save(self, state_df: DataFrame, batch_id: int) -> None:
        """Save a batch's state and delete snapshots written by this instance that replays no longer need."""
        if not self._folder.has(_batch_name(batch_id)):
            self._folder.publish(
                _batch_name(batch_id), state_df.write.format("parquet")
            )
        for name in self._folder.names()[:-2]:
            self._folder.retire(name)
