"""Event-time window rules whose aggregates can be computed incrementally as rows arrive.

Events are pre-aggregated into *panes*: one row per key and short time bucket. Arrival time is split into
intervals, each ending with a *check*. A check's ``clock`` is the maximum event time seen before its interval.
A window stays open until the watermark (``clock`` minus the allowed lateness) reaches the window end.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    asc_nulls_first,
    col,
    collect_set,
    flatten,
    greatest,
    row_number,
    sort_array,
    struct,
    window,
)

from foliowatch.functions.clock import MINUTE, floor_time, shift_time
from foliowatch.operators.panes import filter_candidate_panes


class Measure(NamedTuple):
    """How to merge a metric's partial values: an aggregate function and a finalizer applied to its result."""

    gather: Callable[[str], Column]
    finish: Callable[[Column], Column] = lambda aggregated: aggregated


SUM = Measure(F.sum)
MIN = Measure(F.min)
MAX = Measure(F.max)
UNION = Measure(collect_set, lambda sets: sort_array(array_distinct(flatten(sets))))


@dataclass(frozen=True)
class WindowRule:
    """An alert rule over windows of ``window_seconds`` that slide by ``pane_seconds``.

    ``reduce(events, group_cols)`` aggregates the ``inputs`` columns into partial ``measures``, grouped by
    ``group_cols`` and ``keys``. ``alerts(windows, passthrough_cols)`` filters to windows that satisfy the rule
    and returns the alert columns plus ``passthrough_cols``. If ``compares_panes`` is set, panes close
    individually, and each window also gets a ``panes`` count and the measures of its ``busiest`` pane.
    ``may_alert(frame)`` must be true if any subset of the partial aggregates in the frame could satisfy the rule.
    ``reduce_whole(events, group_cols, whole)`` is a variant of ``reduce`` that may prune keys which can't satisfy
    the rule, in panes where ``whole`` is true.
    """

    inputs: tuple[str, ...]
    keys: tuple[str, ...]
    pane_seconds: int
    window_seconds: int
    reduce: Callable[[DataFrame, Sequence[str]], DataFrame]
    measures: Mapping[str, Measure]
    alerts: Callable[[DataFrame, Sequence[str]], DataFrame]
    compares_panes: bool = False
    may_alert: Callable[[WindowSpec], Column] | None = None
    reduce_whole: Callable[[DataFrame, Sequence[str], Column], DataFrame] | None = None

    def panes(
        self, events: DataFrame, *group_cols: str, whole: Column | None = None
    ) -> DataFrame:
        """Compute partial aggregates grouped by ``pane``, the rule's keys and ``group_cols``.

        ``whole`` marks complete panes, to which no other events contribute. Their non-alerting keys may be pruned.
        """
        bucketed = events.filter(col("dt").isNotNull()).withColumn(
            "pane", floor_time("dt", self.pane_seconds)
        )
        if whole is not None and self.reduce_whole:
            return self.reduce_whole(bucketed, [*group_cols, "pane"], whole)
        return self.reduce(bucketed, [*group_cols, "pane"])

    def totals(self, panes: DataFrame) -> DataFrame:
        """Merge partial aggregates into one row per pane and key."""
        return _merge_partial_aggregates(panes, ["pane", *self.keys], self.measures)

    def spread(self, panes: DataFrame) -> DataFrame:
        """Expand each pane into one row per ``window`` that contains it."""
        return panes.withColumn(
            "window",
            window(
                "pane", f"{self.window_seconds} seconds", f"{self.pane_seconds} seconds"
            ),
        )

    def in_time(self, panes: DataFrame, lateness_seconds: int) -> DataFrame:
        """Drop partial aggregates that are too late to contribute to any window, based on their ``clock``."""
        duration_seconds = (
            self.pane_seconds if self.compares_panes else self.window_seconds
        )
        return panes.filter(
            _is_ahead_of_watermark("pane", duration_seconds + lateness_seconds)
        )

    def running_windows(self, panes: DataFrame, lateness_seconds: int) -> DataFrame:
        """Return each open window's running aggregates at every ``check`` in which it received new rows.

        ``panes`` carry a ``check`` and its ``clock``. Rows without them are prior state and only feed the aggregates.
        If ``may_alert`` is set, windows that never satisfy the rule may be missing or incomplete.
        """
        panes, measures = self.in_time(panes, lateness_seconds), self.measures
        if self.may_alert:
            panes = filter_candidate_panes(
                panes,
                self.keys,
                self.window_seconds // MINUTE,
                self.may_alert,
                time="pane",
            )
        if self.compares_panes:
            pane_frame = _cumulative_window("pane", *self.keys)
            busiest = struct(
                *(
                    value.alias(name)
                    for name, value in _running_aggregates(measures, pane_frame).items()
                )
            )
            panes = panes.withColumns(
                {
                    "busiest": busiest,
                    "panes": (row_number().over(pane_frame) == 1).cast("int"),
                }
            )
            measures = {**measures, "busiest": MAX, "panes": SUM}
        windowed = self.spread(panes).filter(
            _is_ahead_of_watermark("window.end", lateness_seconds)
        )
        if self.window_seconds == self.pane_seconds:
            # Tumbling windows merge no panes map-side, so one shuffle can serve the merge and the running aggregates.
            windowed = windowed.repartition("window", *self.keys)
        deltas = _merge_partial_aggregates(
            windowed, ["window", *self.keys, "check"], measures
        )
        return deltas.withColumns(
            _running_aggregates(measures, _cumulative_window("window", *self.keys))
        ).filter(col("check").isNotNull())


def next_check_time(interval_seconds: int) -> Column:
    """Return the end of the interval in which a delivery arrived."""
    return shift_time(floor_time("arrived_at", interval_seconds), interval_seconds)


def compute_check_watermarks(df: DataFrame, time_col: str = "dt") -> DataFrame:
    """Return each ``check`` with the maximum event time before its interval (``clock``) and through it (``seen``).

    There is one row per interval regardless of event volume, so sorting in a single partition is safe.
    """
    preceding_frame = Window.orderBy(asc_nulls_first("check")).rowsBetween(
        Window.unboundedPreceding, -1
    )
    checks = (
        df.groupBy("check")
        .agg(F.max(time_col).alias("seen"))
        .withColumn("clock", F.max("seen").over(preceding_frame))
    )
    return checks.withColumn("seen", greatest("seen", "clock"))


def _is_ahead_of_watermark(time_col: str, delay_seconds: int) -> Column:
    return col("clock").isNull() | (shift_time(time_col, delay_seconds) > col("clock"))


def _cumulative_window(*keys: str) -> WindowSpec:
    return (
        Window.partitionBy(*keys)
        .orderBy(asc_nulls_first("check"))
        .rowsBetween(Window.unboundedPreceding, 0)
    )


def _merge_partial_aggregates(
    df: DataFrame, keys: Sequence[str], measures: Mapping[str, Measure]
) -> DataFrame:
    return df.groupBy(*keys).agg(
        *(
            measure.finish(measure.gather(name)).alias(name)
            for name, measure in measures.items()
        )
    )


def _running_aggregates(
    measures: Mapping[str, Measure], frame: WindowSpec
) -> dict[str, Column]:
    return {
        name: measure.finish(measure.gather(name).over(frame))
        for name, measure in measures.items()
    }
