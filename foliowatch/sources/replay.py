"""Replay of a captured stream in its original arrival batches."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame

from foliowatch.scratch import new_scratch_path
from foliowatch.sinks.folder import Folder


class Replay:
    """Replays captured rows, unchanged, to streaming queries one batch at a time.

    ``batch_id_col`` assigns each row an integer batch ID. A single Spark job partitions the rows into
    one directory per batch. ``deliver`` then moves a whole partition into the stream's source
    directory, so each batch becomes exactly one micro-batch regardless of its file count.
    """

    def __init__(self, captured_df: DataFrame, batch_id_col: Column) -> None:
        self._spark = captured_df.sparkSession
        self._schema = captured_df.schema
        root = new_scratch_path(self._spark, "replay")
        self._waiting = Folder(self._spark, f"{root}/waiting")
        self._delivered = Folder(self._spark, f"{root}/delivered")
        self._delivered.create()
        captured_df.withColumn("portion", batch_id_col).write.partitionBy(
            "portion"
        ).parquet(self._waiting.path)

    def stream(self) -> DataFrame:
        """Return the stream of delivered rows."""
        reader = self._spark.readStream.schema(self._schema).option(
            "recursiveFileLookup", "true"
        )
        return reader.parquet(self._delivered.path)

    def portions(self) -> list[int]:
        """List the IDs of pending, non-empty batches in ascending order."""
        return sorted(
            int(name.removeprefix("portion=")) for name in self._waiting.names()
        )

    def deliver(self, batch_id: int) -> None:
        """Make a batch visible to the stream. No-op if it is empty or already delivered."""
        if batch_id in self.portions():
            partition_dir = f"portion={batch_id}"
            self._delivered.move_in(self._waiting.child(partition_dir), partition_dir)
