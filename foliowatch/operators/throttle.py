"""Rate limiting per key, without scanning a key's rows sequentially in one task."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lag,
    lit,
    pmod,
    struct,
    timestamp_micros,
    unix_micros,
)

from foliowatch.functions.clock import MICROS_PER_SECOND
from foliowatch.operators.paths import follow_pointers
from foliowatch.operators.ranges import forward_asof_join


def with_cooldown_start(
    df: DataFrame, key: str, time_col: str, cooldown_seconds: int
) -> DataFrame:
    """Add ``pause_start``, the start time of the cooldown period containing each row.

    A cooldown starts at a key's first row, and again at its first row at or after each cooldown's end.
    Keys and timestamps must not be null, and each (key, timestamp) pair must be unique.

    A row preceded by a gap of at least one cooldown is a known start. Each row points to the row that
    would start the next cooldown if it started one itself, so following these pointers from the known
    starts finds all remaining starts. Rows are matched with as-of joins, which distribute even a
    single key's bursts across the cluster.
    """
    event_times = df.select(col(key).alias("key"), unix_micros(time_col).alias("time"))
    # Negate timestamps so the forward as-of join finds the latest cooldown start at or before each row.
    cooldown_starts = _find_cooldown_starts(
        event_times, cooldown_seconds * MICROS_PER_SECOND
    ).select(
        col("key").alias(key),
        (-col("time")).alias("position"),
        (-col("time")).alias("mark"),
    )
    joined = forward_asof_join(
        df.withColumn("position", -unix_micros(time_col)), cooldown_starts, [key]
    )
    return joined.select(
        *df.columns, timestamp_micros(-col("mark")).alias("pause_start")
    )


def _find_cooldown_starts(event_times: DataFrame, cooldown_micros: int) -> DataFrame:
    """Return the ``key`` and ``time`` of each row that starts a cooldown.

    Rows are grouped into cooldown-length buckets, since only a bucket's first row can follow a gap that long.
    """
    previous_time = lag("last").over(Window.partitionBy("key").orderBy("time"))
    known_starts = (
        event_times.groupBy("key", col("time") - pmod("time", lit(cooldown_micros)))
        .agg(F.min("time").alias("time"), F.max("time").alias("last"))
        .withColumn(
            "in_doubt",
            coalesce(previous_time + cooldown_micros > col("time"), lit(False)),
        )
        .filter("NOT in_doubt")
        .select("key", "time", "in_doubt")
    )
    # Known starts appear twice. The as-of join picks the entry with ``in_doubt`` false because it sorts first.
    candidates = known_starts.unionByName(
        event_times.withColumn("in_doubt", lit(True))
    ).select(
        "key", col("time").alias("position"), struct("time", "in_doubt").alias("mark")
    )
    pointers = (
        forward_asof_join(
            event_times.withColumn("position", col("time") + cooldown_micros),
            candidates,
            ["key"],
        )
        .filter("mark.in_doubt")
        .select(
            struct("key", "time").alias("src"), struct("key", "mark.time").alias("dst")
        )
    )
    return follow_pointers(
        pointers, known_starts.select(struct("key", "time").alias("node"))
    ).select("node.*")
