"""Upserts on plain Parquet using merge-on-read: each write adds a layer, and reads return the latest row per key."""

from __future__ import annotations

from collections import Counter
from datetime import datetime, timedelta
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import asc, col, desc, desc_nulls_last, lit

from foliowatch.functions.clock import as_utc, utc_date, in_time_range
from foliowatch.operators.joins import narrow_to, split_by_candidate_keys
from foliowatch.operators.ranking import first_per_key
from foliowatch.schemas import TableLayout
from foliowatch.session import empty_dataframe
from foliowatch.sinks.folder import Folder
from foliowatch.sinks.store import TableStore

# Number of layers in the same compaction tier that triggers a merge into one layer.
MERGE_FAN_IN = 8
# Spark's partition value for rows with a null timestamp.
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


class _Layer(NamedTuple):
    """A directory holding the merged result of writes ``first`` through ``last``."""

    first: int
    last: int

    @classmethod
    def named(cls, name: str) -> _Layer:
        return cls(*map(int, name.removeprefix("layer=").split("-")))

    @property
    def name(self) -> str:
        return f"layer={self.first:010d}-{self.last:010d}"


class KeyedTable:
    """A single-writer, multi-reader table with one row per key.

    Writes are atomic, and their cost scales with the batch size rather than the table size. They
    are also idempotent, so replays are safe. Reads shuffle only the day partitions or keys that
    overlap between layers and scan the rest directly. If ``mirror`` is set, the resulting state
    of each written key is also replicated to it.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        layout: TableLayout,
        mirror: TableStore | None = None,
    ) -> None:
        self.layout = layout
        self._spark = spark
        self._folder = Folder(spark, path)
        self._mirror = mirror
        self._versions = layout.versions
        self._days = {"day": utc_date(layout.time_column)} if layout.time_column else {}
        self._key_order = [
            desc(key) if key == layout.time_column else asc(key) for key in layout.keys
        ]

    def read(
        self,
        start: datetime | None = None,
        end: datetime | None = None,
        versions: bool = False,
    ) -> DataFrame:
        """Return a snapshot of the table that is unaffected by later writes.

        ``start <= time < end`` filters on the layout's time column and prunes day partitions.
        Set ``versions`` to include the layout's version columns.
        """
        df = self._newest_rows(self._live_layers()).filter(~col("removed"))
        if start is not None:
            df = df.filter(col("day") >= as_utc(start).date().isoformat())
        if end is not None:
            df = df.filter(col("day") <= as_utc(end).date().isoformat())
        version_cols = self._versions if versions else ()
        return df.filter(in_time_range(self.layout.time_column, start, end)).select(
            *self.layout.names, *version_cols
        )

    def read_last_day(self) -> DataFrame:
        """Return the non-deleted rows of the latest day partition, without scanning other partitions."""
        layers = self._live_layers()
        days = {
            name.removeprefix("day=")
            for layer in layers
            for name in self._folder.names(layer.name)
        } - {_NULL_PARTITION}
        latest_day = max(
            days,
            key=lambda day: [int(part) for part in day.rsplit("-", 2)],
            default=None,
        )
        return (
            self._newest_rows(layers)
            .filter((col("day") == latest_day) & ~col("removed"))
            .select(self.layout.names)
        )

    def seed(self, df: DataFrame) -> None:
        """Load initial rows, one per key, if the table has never been written. Any upsert overrides them."""
        if not self._live_layers():
            self.upsert(self.clustered(df.drop(*self._versions)))

    def upsert(self, df: DataFrame, remove: Column | None = None) -> None:
        """Insert or replace rows, one per key, and delete the keys of rows matching ``remove``.

        The input is evaluated once and not shuffled. Each task writes one file per day, so call
        ``clustered`` first on input spanning many days. Missing versions are null and have the lowest precedence.
        """
        write_id = max((layer.last + 1 for layer in self._live_layers()), default=0)
        layer = _Layer(write_id, write_id)
        if not self._write(
            layer, df.withColumn("removed", lit(False) if remove is None else remove)
        ):
            return
        if self._mirror:
            self._mirror.upsert(self._outcome_of(layer), self.layout)
        # The base layer may hold a full backfill, so only ``compact`` rewrites it.
        merge_span = 1
        while write_id > 0 and write_id % (merge_span * MERGE_FAN_IN) == 0:
            merge_span *= MERGE_FAN_IN
        self._merge(
            [
                layer
                for layer in self._live_layers()
                if layer.first > write_id - merge_span
            ]
        )

    def replace_range(
        self, df: DataFrame, start: datetime | None, end: datetime | None
    ) -> None:
        """Overwrite the range ``start <= time < end`` with ``df``, whose keys must be non-null."""
        keys = list(self.layout.keys)
        joined_df = df.withColumn("given", lit(True)).join(
            self.read(start, end).select(keys), keys, "full"
        )
        within_a_day = (
            start is not None and end is not None and end - start <= timedelta(days=1)
        )
        self.upsert(
            joined_df if within_a_day else self.clustered(joined_df),
            remove=col("given").isNull(),
        )

    def clustered(self, df: DataFrame) -> DataFrame:
        """Range-partition by the table's sort order so that each file covers few days and keys."""
        return df.repartitionByRange(*self._days.values(), *self._key_order)

    def compact(self) -> None:
        """Merge all layers into one, after which reads are plain scans."""
        self._merge(self._live_layers())

    def outdated_paths(self) -> list[str]:
        """List the paths of layers superseded by compaction, for a retention policy to remove."""
        return [self._folder.child(layer.name) for layer in self._outdated_layers()]

    def _layers(self) -> list[_Layer]:
        return [_Layer.named(name) for name in self._folder.names()]

    def _live_layers(self) -> list[_Layer]:
        live_layers: list[_Layer] = []
        for layer in sorted(
            self._layers(), key=lambda layer: (layer.first, -layer.last)
        ):
            if not live_layers or layer.first > live_layers[-1].last:
                live_layers.append(layer)
        return live_layers

    def _outdated_layers(self) -> list[_Layer]:
        return sorted(set(self._layers()) - set(self._live_layers()))

    def _merge(self, layers: list[_Layer]) -> None:
        if len(layers) < 2:
            return
        # Superseded layers are retained until the next merge so that in-flight reads can finish.
        for layer in self._outdated_layers():
            self._folder.retire(layer.name)
        merged_layer = _Layer(layers[0].first, layers[-1].last)
        df = self._newest_rows(layers)
        self._write(
            merged_layer,
            self.clustered(
                df.filter(~col("removed")) if merged_layer.first == 0 else df
            ),
        )

    def _write(self, layer: _Layer, df: DataFrame) -> bool:
        version_cols = (
            name if name in df.columns else lit(None).cast("long").alias(name)
            for name in self._versions
        )
        output_df = df.select(*self.layout.names, *version_cols, "removed").withColumns(
            self._days
        )
        sorted_df = output_df.sortWithinPartitions(*self._days, *self._key_order)
        # Hex IDs make up much of each row, and the default codec can't compress them.
        writer = sorted_df.write.format("parquet").option("compression", "zstd")
        return self._folder.publish(layer.name, writer.partitionBy(*self._days))

    def _newest_rows(self, layers: list[_Layer]) -> DataFrame:
        df = self._scan(layers)
        if len(layers) < 2:
            return df
        if self._days:
            is_shared_day = col("day").isin(self._shared_days(layers))
            return self._winners(df.filter(is_shared_day)).unionByName(
                df.filter(~is_shared_day)
            )
        updates_df = self._scan(layers[1:])
        candidates_df, unchanged_df = split_by_candidate_keys(
            self._scan(layers[:1]), updates_df, self.layout.keys
        )
        return self._winners(candidates_df.unionByName(updates_df)).unionByName(
            unchanged_df
        )

    def _winners(self, df: DataFrame) -> DataFrame:
        """Keep the latest row per key. Tombstones win version ties, so a replay can't restore a deleted row."""
        order_cols = (
            (*self._versions, "removed", "layer") if self._versions else ("layer",)
        )
        return first_per_key(
            df,
            [*self._days, *self.layout.keys],
            [desc_nulls_last(name) for name in order_cols],
        )

    def _outcome_of(self, layer: _Layer) -> DataFrame:
        """Return the current row or tombstone for each key in a layer, ignoring its stale versions."""
        keys = list(self.layout.keys)
        layer_df = self._scan([layer])
        table_df = self._scan(self._live_layers())
        if not self._versions:
            return layer_df
        if self._days:
            table_df = table_df.filter(
                col("day").isin(
                    [
                        name.removeprefix("day=")
                        for name in self._folder.names(layer.name)
                    ]
                )
            )
        return self._winners(
            narrow_to(table_df, layer_df, keys).join(
                layer_df.select(keys), keys, "left_semi"
            )
        )

    def _shared_days(self, layers: list[_Layer]) -> list[str]:
        layers_per_day = Counter(
            name for layer in layers for name in self._folder.names(layer.name)
        )
        return [
            name.removeprefix("day=")
            for name, count in layers_per_day.items()
            if count > 1
        ]

    def _scan(self, layers: list[_Layer]) -> DataFrame:
        version_fields = [f"{name} bigint" for name in self._versions]
        partition_fields = [f"{name} string" for name in ("layer", *self._days)]
        schema = ", ".join(
            [self.layout.columns, *version_fields, "removed boolean", *partition_fields]
        )
        if not layers:
            return empty_dataframe(self._spark, schema)
        reader = self._spark.read.schema(schema).option("basePath", self._folder.path)
        return reader.parquet(*(self._folder.child(layer.name) for layer in layers))
