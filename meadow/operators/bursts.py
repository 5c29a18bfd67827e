"""Runs of events without a long gap."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def _joined(parts: DataFrame, near: list[str], gap_seconds: int) -> DataFrame:
    """Join neighbouring parts of runs, taken by ``near`` columns, unless a gap lies between them."""
    order = Window.partitionBy(*near).orderBy("started_at", "ended_at")
    before = F.max("ended_at").over(order.rowsBetween(Window.unboundedPreceding, -1))
    apart = F.unix_micros("started_at") - F.unix_micros(before) >= gap_seconds * 1_000_000
    numbered = parts.withColumn("apart", F.coalesce(apart, F.lit(True)).cast("int")).withColumn("run", F.sum("apart").over(order))
    return (
        numbered.groupBy(*near, "run")
        .agg(F.min("started_at").alias("started_at"), F.max("ended_at").alias("ended_at"), F.sum("events").alias("events"))
        .drop("run")
    )


def bursts(events: DataFrame, key: str, group: str, time: str, gap_seconds: int) -> DataFrame:
    """``group``, ``started_at``, ``ended_at`` and ``events`` of every run of events.

    An event less than ``gap_seconds`` after the one before it in its group belongs to the
    same run. Rows that repeat a ``key`` are one event. Runs are first put together within each
    day, so that a busy group is spread over as many tasks as it has days, and then
    across midnight.
    """
    moments = events.select(key, group, F.col(time).alias("started_at")).distinct().groupBy(group, "started_at")
    parts = moments.agg(F.count(F.lit(1)).alias("events")).withColumn("ended_at", F.col("started_at"))
    by_day = _joined(parts.withColumn("day", F.to_date("started_at")), [group, "day"], gap_seconds)
    return _joined(by_day, [group], gap_seconds).select(group, "started_at", "ended_at", "events")
