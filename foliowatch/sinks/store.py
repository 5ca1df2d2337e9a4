"""An external table store for applications that need millisecond read latency."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from foliowatch.schemas import TableLayout


@dataclass(frozen=True)
class TableStore:
    """Keyed tables accessed through a Spark connector that treats appends as upserts, such as Cassandra's.

    ``{table}`` in an option value is replaced with the table name. The connector must be on the
    classpath, and the tables must exist with the columns and keys of their layouts. Spark can't delete
    through a connector, so tables also need a boolean soft-delete column, ``removed``, that readers must filter on.
    """

    connector: str
    options: Mapping[str, str]

    def read(self, spark: SparkSession, layout: TableLayout) -> DataFrame:
        """Read a table, excluding soft-deleted rows."""
        df = spark.read.format(self.connector).options(**self._options(layout)).load()
        return df.filter("NOT removed").select(layout.names)

    def upsert(self, df: DataFrame, layout: TableLayout) -> None:
        """Upsert rows, one per key. Non-key columns are set to null in rows marked ``removed``."""
        output_cols = (
            (
                name
                if name in layout.keys
                else when(~col("removed"), col(name)).alias(name)
            )
            for name in layout.names
        )
        writer = df.select(*output_cols, "removed").write.format(self.connector)
        writer.options(**self._options(layout)).mode("append").save()

    def _options(self, layout: TableLayout) -> dict[str, str]:
        return {
            key: value.replace("{table}", layout.name)
            for key, value in self.options.items()
        }
