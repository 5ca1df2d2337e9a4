"""Atomic file and directory writes through the Hadoop FileSystem API."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import closing, contextmanager

from pyspark.sql import DataFrameWriter, SparkSession


class Folder:
    """A single-writer directory. Like streaming checkpoints, it requires a file system with atomic renames.

    Names starting with an underscore or a dot are treated as hidden, matching Spark's readers.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.path = path.rstrip("/")
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._files = self._hadoop_path(path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )
        self._published: set[str] = set()

    @property
    def on_local_disk(self) -> bool:
        """Whether the directory is on the local file system."""
        return self._files.getUri().getScheme() == "file"

    def child(self, name: str) -> str:
        """Return the path of the entry ``name``."""
        return f"{self.path}/{name}"

    def exists(self) -> bool:
        """Return whether the directory exists."""
        return self._files.exists(self._hadoop_path(self.path))

    def has(self, name: str) -> bool:
        """Return whether the entry ``name`` exists."""
        return self._files.exists(self._hadoop_path(self.child(name)))

    def names(self, subdir: str = "") -> list[str]:
        """List the non-hidden entries of this directory, or of ``subdir``, in ascending order."""
        if not self.has(subdir):
            return []
        entries = self._files.listStatus(self._hadoop_path(self.child(subdir)))
        names = (entry.getPath().getName() for entry in entries)
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def create(self) -> None:
        """Create the directory if it does not exist."""
        self._files.mkdirs(self._hadoop_path(self.path))

    def publish(self, name: str, writer: DataFrameWriter) -> bool:
        """Write to a hidden staging directory, then atomically rename it to ``name``.

        Return False without publishing if the write produces zero bytes.
        """
        with self.temporary_child("_writing") as staging_path:
            writer.save(staging_path)
            if (
                self._files.getContentSummary(
                    self._hadoop_path(staging_path)
                ).getLength()
                == 0
            ):
                return False
            self.move_in(staging_path, name)
        self._published.add(name)
        return True

    def publish_note(self, name: str, line: str) -> None:
        """Atomically write a file containing a single line of text."""
        with self.temporary_child("_writing") as staging_path:
            with closing(
                self._files.create(self._hadoop_path(staging_path))
            ) as output_stream:
                output_stream.write(f"{line}\n".encode())
            self.move_in(staging_path, name)

    def move_in(self, source: str, name: str) -> None:
        """Move ``source`` into this directory as ``name``. An existing entry is never overwritten."""
        if self.has(name):
            raise FileExistsError(
                f"{self.child(name)} exists already; is another job writing here?"
            )
        if not self._files.rename(
            self._hadoop_path(source), self._hadoop_path(self.child(name))
        ):
            raise OSError(f"could not rename {source} to {self.child(name)}")

    def retire(self, name: str) -> None:
        """Delete the entry ``name`` only if this instance wrote it with ``publish``."""
        if name in self._published:
            self._files.delete(self._hadoop_path(self.child(name)), True)
            self._published.remove(name)

    @contextmanager
    def temporary_child(self, prefix: str) -> Iterator[str]:
        """Yield a unique temporary path in this directory and delete it recursively on exit."""
        path = self.child(f"{prefix}-{uuid.uuid4().hex}")
        try:
            yield path
        finally:
            self._files.delete(self._hadoop_path(path), True)
