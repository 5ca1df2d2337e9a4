"""The root directory that holds a deployment's tables, topics and streaming checkpoints."""

from __future__ import annotations

from pyspark.sql import SparkSession

from foliowatch.schemas import SERVED_TABLES, TableLayout
from foliowatch.scratch import new_scratch_path
from foliowatch.sinks.batch_log import BatchLog
from foliowatch.sinks.folder import Folder
from foliowatch.sinks.keyed_table import KeyedTable
from foliowatch.sinks.store import TableStore
from foliowatch.sinks.topics import FolderTopics


class Workspace:
    """Resolves tables, topics and checkpoints under one root. Jobs with the same root resume each other's work.

    If ``mirror`` is set, upserts into the served tables are also replicated to that external store.
    """

    def __init__(
        self, spark: SparkSession, root: str, mirror: TableStore | None = None
    ) -> None:
        self.spark = spark
        self.root = root.rstrip("/")
        self.mirror = mirror
        self.topics = FolderTopics(spark, f"{self.root}/topics")

    @classmethod
    def scratch(cls, spark: SparkSession) -> Workspace:
        """Return a new, empty workspace in the cluster's shared scratch space."""
        return cls(spark, new_scratch_path(spark, "workspace"))

    def table(self, layout: TableLayout) -> KeyedTable:
        """Return the keyed table with the given layout; it is empty until the first write."""
        mirror = self.mirror if layout in SERVED_TABLES else None
        return KeyedTable(self.spark, self.table_path(layout.name), layout, mirror)

    def log(self, name: str, schema: str) -> BatchLog:
        """Return an append-only table written by a single stream."""
        return BatchLog(self.spark, self.table_path(name), schema)

    def table_path(self, name: str) -> str:
        """Return a table's directory."""
        return f"{self.root}/tables/{name}"

    def progress_path(self, name: str) -> str:
        """Return the directory for the checkpoint or other state that a stream needs to resume."""
        return f"{self.root}/progress/{name}"

    def has_progress(self, name: str) -> bool:
        """Return whether a stream has a checkpoint directory, meaning it has been started in this workspace."""
        return Folder(self.spark, self.progress_path(name)).exists()
