"""Starts streaming queries in a workspace, resumes them from their checkpoints and monitors them."""

from __future__ import annotations

import uuid
import zlib
from collections.abc import Callable
from enum import Enum
from types import TracebackType

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_if, isnull, lit, timestamp_seconds
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from foliowatch.functions.clock import DAY, shift_time
from foliowatch.scratch import materialize, temporary_scratch
from foliowatch.session import is_local_mode, settings
from foliowatch.sinks.folder import Folder
from foliowatch.sinks.topics import Topics
from foliowatch.sources.replay import Replay
from foliowatch.workspace import Workspace

BatchWriter = Callable[[DataFrame, int], None]

# Windows must close without waiting for new data, and only once every input's watermark has passed them.
REQUIRED_SETTINGS = {
    "spark.sql.streaming.noDataMicroBatches.enabled": "true",
    "spark.sql.streaming.multipleWatermarkPolicy": "min",
}
# Applied to every query unless already set on the session.
STREAM_DEFAULTS = {
    # Keep state on local disk instead of the heap, and checkpoint only its changelog.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    # RocksDB would otherwise preallocate megabytes of disk for each of the many state stores, even empty ones.
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
    # Each task merges an account's rows into sessions before the shuffle.
    "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
}
# On a local disk, renames are atomic and Hadoop already writes checksums. Spark's default checkpoint
# file manager would spawn several shell processes there for every file.
LOCAL_DISK_DEFAULTS = {
    "spark.sql.streaming.checkpointFileManagerClass": (
        "org.apache.spark.sql.execution.streaming.checkpointing.FileSystemBasedCheckpointFileManager"
    ),
    "spark.sql.streaming.checkpoint.fileChecksum.enabled": "false",
}

# With a watermark delay of 11,000 years no row is late; an event time in the year 33658 still closes every window.
_UNLIMITED_LATENESS = "4000000 days"
_MAX_EVENT_TIME_SECONDS = 10**12
# Spark's watermarks start at the Unix epoch, so watermarked event times are shifted forward by a million days.
_CLOCK_LEAD_SECONDS = 1_000_000 * DAY
_POLL_SECONDS = 0.5


class RunMode(Enum):
    """How a run processes its input.

    LIVE runs until stopped. Rows beyond a query's allowed lateness are dropped and old state is
    evicted. CATCH_UP does the same but stops at the current end of the input. BACKLOG_PART also
    stops there, but treats no row as late and leaves all windows open for a later run. BACKLOG
    processes the remaining input in one micro-batch, so its sources must not be rate-limited. It also
    treats no row as late, and then closes all windows permanently.
    """

    LIVE = "live"
    CATCH_UP = "catch-up"
    BACKLOG_PART = "backlog-part"
    BACKLOG = "backlog"

    @property
    def drops_late_rows(self) -> bool:
        """Whether rows beyond the allowed lateness are dropped."""
        return self in (RunMode.LIVE, RunMode.CATCH_UP)


def restore_event_times(df: DataFrame, *columns: str) -> DataFrame:
    """Undo the forward shift on columns derived from a watermarked event time, before they are written."""
    return df.withColumns(
        {name: shift_time(name, -_CLOCK_LEAD_SECONDS) for name in columns}
    )


class StreamRunner:
    """Manages the streaming queries of one run. As a context manager, it awaits their termination on exit.

    If one query fails, the others are stopped and its error is raised.
    """

    def __init__(
        self,
        workspace: Workspace,
        mode: RunMode,
        interval: str = "0 seconds",
        topics: Topics | None = None,
    ) -> None:
        self.workspace = workspace
        self.mode = mode
        self.topics = topics or workspace.topics
        self.queries: dict[str, StreamingQuery] = {}
        self._trigger = (
            {"processingTime": interval}
            if mode is RunMode.LIVE
            else {"availableNow": True}
        )
        self._end_signals: list[Folder] = []

    def __enter__(self) -> StreamRunner:
        return self

    def __exit__(
        self,
        exc_type: type[BaseException] | None,
        exc_value: BaseException | None,
        traceback: TracebackType | None,
    ) -> None:
        try:
            if exc_value is None:
                self.wait()
        finally:
            self.stop()

    def is_new_backlog(self, *names: str) -> bool:
        """Return whether this is a BACKLOG run and none of the queries has a checkpoint, so all their windows close at once."""
        return self.mode is RunMode.BACKLOG and not any(
            map(self.workspace.has_progress, names)
        )

    def with_lateness(
        self, stream: DataFrame, lateness: str, time_col: str = "dt"
    ) -> DataFrame:
        """Add a watermark to a stream whose aggregates are written in update mode.

        ``time_col`` is shifted forward by whole days so that pre-1970 events aren't dropped. See ``restore_event_times``.
        """
        shifted = stream.withColumn(time_col, shift_time(time_col, _CLOCK_LEAD_SECONDS))
        return shifted.withWatermark(
            time_col, lateness if self.mode.drops_late_rows else _UNLIMITED_LATENESS
        )

    def with_end_marker(self, name: str, stream: DataFrame) -> DataFrame:
        """Add an ``ended`` column that is true in one sentinel row, emitted when end of input is signaled."""
        signal = self.workspace.spark.readStream.text(self._end_signal(name).path)
        return stream.unionByName(
            signal.select(lit(True).alias("ended")), allowMissingColumns=True
        )

    def with_closing_windows(
        self, name: str, stream: DataFrame, lateness: str, time_col: str = "dt"
    ) -> DataFrame:
        """Add a watermark to an input of the query ``name``, whose windows are written once, when they close.

        Signaling end of input advances the watermark past every window. Rows with a null event time
        are dropped, and ``time_col`` is shifted forward as in ``with_lateness``.
        """
        sentinel_time = timestamp_seconds(lit(_MAX_EVENT_TIME_SECONDS))
        signal = self.workspace.spark.readStream.text(
            self._end_signal(name).path
        ).select(sentinel_time.alias(time_col))
        watermarked = self.with_lateness(
            stream.unionByName(signal, allowMissingColumns=True), lateness, time_col
        )
        # observe() blocks predicate pushdown, so every row advances the watermark, even those filtered out later.
        observed = watermarked.observe(
            f"input-{uuid.uuid4().hex[:8]}",
            count_if(isnull(time_col)).alias("untimed_rows"),
        )
        return observed.filter(col(time_col) < sentinel_time)

    def to_folder(
        self, name: str, stream: DataFrame, path: str, partition_by: str | None = None
    ) -> None:
        """Start a query that appends a stream to a Parquet directory with exactly-once semantics."""
        writer = stream.writeStream.format("parquet").option("path", path)
        self._start(name, writer.partitionBy(partition_by) if partition_by else writer)

    def to_writer(
        self,
        name: str,
        stream: DataFrame,
        write_batch: BatchWriter,
        output_mode: str = "append",
    ) -> None:
        """Start a ``foreachBatch`` query. ``write_batch`` must evaluate all rows of each micro-batch exactly once."""

        def write_with_aqe(batch_df: DataFrame, batch_id: int) -> None:
            # Stateful queries disable adaptive query execution (AQE), but work on their output batches can use it.
            with settings(
                batch_df.sparkSession, {"spark.sql.adaptive.enabled": "true"}
            ):
                write_batch(batch_df, batch_id)

        self._start(
            name,
            stream.writeStream.outputMode(output_mode).foreachBatch(write_with_aqe),
        )

    def to_merger(
        self,
        name: str,
        stream: DataFrame,
        merge_batch: BatchWriter,
        output_mode: str = "append",
    ) -> None:
        """Like ``to_writer``, but for a function that reads its batch more than once. Empty batches are skipped.

        The batch is materialized to scratch space first. Caching isn't enough: self-joins miss the
        cache and would re-execute the stateful operators.
        """

        def materialize_and_merge(batch_df: DataFrame, batch_id: int) -> None:
            with temporary_scratch(batch_df.sparkSession):
                materialized_df = materialize(batch_df, "batch")
                if not materialized_df.isEmpty():
                    merge_batch(materialized_df, batch_id)

        self.to_writer(name, stream, materialize_and_merge, output_mode)

    def end_input(self) -> None:
        """Signal end of input, which closes all windows of the started queries."""
        # Every run writes its own marker file. Without new input, Spark wouldn't trigger the batch
        # that an earlier run may have missed.
        while self._end_signals:
            self._end_signals.pop().publish_note(
                f"ended-{uuid.uuid4().hex}", "The input has ended."
            )

    def settle(self) -> None:
        """Block until every query has processed all available input."""
        for query in self.queries.values():
            query.processAllAvailable()

    def play(self, replay: Replay) -> None:
        """Feed a replay to live queries, one micro-batch per chunk, then signal end of input and stop."""
        for chunk in replay.portions():
            replay.deliver(chunk)
            self.settle()
        self.end_input()
        self.settle()
        self.stop()

    def wait(self) -> None:
        """Block until all queries have terminated, raising the error of the first one that fails."""
        active_queries = list(self.queries.values())
        while active_queries:
            active_queries = [
                query
                for query in active_queries
                if not query.awaitTermination(_POLL_SECONDS)
            ]
        if not self.mode.drops_late_rows:
            self._require_nothing_late()

    def stop(self) -> None:
        """Stop all queries. A later run in the same workspace resumes from their checkpoints."""
        for query in self.queries.values():
            query.stop()

    def _end_signal(self, name: str) -> Folder:
        """Create the directory that a query reads alongside its input. A marker file in it signals end of input."""
        signal_dir = Folder(
            self.workspace.spark, self.workspace.progress_path(f"{name}-end")
        )
        if signal_dir.names() and self.mode is not RunMode.BACKLOG:
            raise ValueError(
                f"the input of {name} has ended; its windows can't be opened again"
            )
        signal_dir.create()
        self._end_signals.append(signal_dir)
        if self.mode is RunMode.BACKLOG:
            self.end_input()
        return signal_dir

    def _start(self, name: str, writer: DataStreamWriter) -> None:
        spark = self.workspace.spark
        checkpoint_path = self.workspace.progress_path(name)
        defaults = dict(STREAM_DEFAULTS)
        if Folder(spark, checkpoint_path).on_local_disk:
            defaults |= LOCAL_DISK_DEFAULTS
        if is_local_mode(spark):
            # Every shuffle partition has its own state store, and AQE can't coalesce them.
            defaults["spark.sql.shuffle.partitions"] = str(
                spark.sparkContext.defaultParallelism
            )
        unset_defaults = {
            key: value
            for key, value in defaults.items()
            if spark.conf.get(key, None) is None
        }
        # Active queries need unique names, even when the same query runs in two workspaces.
        named_writer = writer.queryName(
            f"{name}_{zlib.crc32(checkpoint_path.encode()):08x}"
        )
        with settings(spark, unset_defaults | REQUIRED_SETTINGS):
            self.queries[name] = named_writer.trigger(**self._trigger).start(
                checkpointLocation=checkpoint_path
            )

    def _require_nothing_late(self) -> None:
        for name, query in self.queries.items():
            operators = (
                operator
                for progress in query.recentProgress
                for operator in progress.stateOperators
            )
            if any(operator.numRowsDroppedByWatermark for operator in operators):
                raise RuntimeError(
                    f"{name} dropped rows from windows that an earlier run closed"
                )


# Starts a streaming job on an input stream.
Job = Callable[[StreamRunner, DataFrame], object]
