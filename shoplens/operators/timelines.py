"""Joins and groupings of events along time.

A key may hold a large share of all events (a crawler, one customer), so no step gathers a whole key.
Events are cut into slices of time; a key's slices, of which the calendar allows only so many, are
then linked by one small row each."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def nearest_events(points: DataFrame, events: DataFrame, key: str, time: str, value: str, width: int) -> DataFrame:
    """As-of join: `points` with `before`, the last event of the same `key` up to and including a
    point's `time`, and `after`, the first one later than it. Both are structs of `time` and `value`,
    null if there is none. Of events at the same time `before` is the one with the greatest value and
    `after` the one with the smallest.

    `time` is a whole number in both tables, and `width` the length of a slice. Points and events
    without key or time are left out; repeated points are kept."""
    known = F.col(key).isNotNull() & F.col(time).isNotNull()
    event = F.struct(F.col(time).alias("time"), F.col(value).alias("value"))
    rows = (
        points.where(known).select(F.col(key).alias("_key"), F.col(time).alias("_time"), F.struct("*").alias("_point"))
        .unionByName(events.where(known).select(F.col(key).alias("_key"), F.col(time).alias("_time"), event.alias("_event")), True)
        .withColumn("_slice", F.floor(F.col("_time") / width))
    )
    is_point = F.col("_event").isNull()
    in_slice = Window.partitionBy("_key", "_slice")
    upward = in_slice.orderBy("_time", is_point, "_event.value").rowsBetween(Window.unboundedPreceding, 0)
    downward = in_slice.orderBy(F.desc("_time"), is_point.desc(), F.desc("_event.value")).rowsBetween(Window.unboundedPreceding, 0)
    near = rows.select(
        "_key", "_slice", "_point",
        F.last("_event", True).over(upward).alias("_before"), F.last("_event", True).over(downward).alias("_after"),
    ).where("_point IS NOT NULL")

    slices = rows.groupBy("_key", "_slice").agg(F.min("_event").alias("_first"), F.max("_event").alias("_last"))
    earlier = Window.partitionBy("_key").orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    later = Window.partitionBy("_key").orderBy(F.desc("_slice")).rowsBetween(Window.unboundedPreceding, -1)
    slices = slices.select(
        "_key", "_slice", F.last("_last", True).over(earlier).alias("_earlier"), F.last("_first", True).over(later).alias("_later")
    )
    return near.join(slices, ["_key", "_slice"]).select(
        "_point.*", F.coalesce("_before", "_earlier").alias("before"), F.coalesce("_after", "_later").alias("after")
    )


def with_session(rows: DataFrame, key: str, time: str, gap: int, width: int) -> DataFrame:
    """`rows` with the number `session` of the session they belong to: rows of one `key` in the order of
    `time` (seconds), with a new session after more than `gap` seconds without any. Sessions are
    found within slices of `width` seconds; a slice continues the last session of the one before it
    if the gap between them allows."""
    rows = rows.withColumn("_slice", F.floor(F.col(time) / width))
    in_slice = Window.partitionBy(key, "_slice").orderBy(time)
    starts = F.when(F.col(time) - F.lag(time).over(in_slice) > gap, 1).otherwise(0)
    rows = rows.withColumn("_new", starts)
    rows = rows.withColumn("_local", F.sum("_new").over(in_slice.rowsBetween(Window.unboundedPreceding, 0)))

    slices = rows.groupBy(key, "_slice").agg(F.min(time).alias("_first"), F.max(time).alias("_last"), F.sum("_new").alias("_inner"))
    by_key = Window.partitionBy(key).orderBy("_slice")
    opens = F.coalesce(F.col("_first") - F.lag("_last").over(by_key) > gap, F.lit(True)).cast("int")
    slices = slices.withColumn("_opens", opens)
    before = F.sum(F.col("_inner") + F.col("_opens")).over(by_key.rowsBetween(Window.unboundedPreceding, -1))
    slices = slices.select(key, "_slice", (F.col("_opens") + F.coalesce(before, F.lit(0))).alias("_before"))
    session = (F.col("_before") + F.col("_local")).alias("session")
    return rows.join(slices, [key, "_slice"]).select(*[c for c in rows.columns if not c.startswith("_")], session)


def sums_within(intervals: DataFrame, events: DataFrame, keys: Sequence[str], values: Sequence[str], width: int = 3600) -> DataFrame:
    """Range join: per distinct row of `intervals` the sums of `values` over the `events` with the same
    `keys` whose `at` lies from `start` to `end`, both included. Intervals that hold no event are absent.

    Times are whole numbers. Intervals are cut at multiples of `width` and joined by equality with
    sums per slice where they cover it whole, and with sums per moment at their two ends, so a long
    interval over many events stays cheap."""
    sums = [F.sum(v).alias(v) for v in values]
    moments = events.groupBy(*keys, "at").agg(*sums).withColumn("_slice", F.expr(f"at div {width}"))
    slices = moments.groupBy(*keys, "_slice").agg(*sums)
    cut = intervals.distinct().withColumn("_slice", F.explode(F.expr(f"sequence(start div {width}, end div {width})")))
    whole = F.expr(f"start <= _slice * {width} AND end >= (_slice + 1) * {width} - 1")
    on = [*keys, "_slice"]
    inner = cut.where(whole).join(slices, on).select(*intervals.columns, *values)
    ends = cut.where(~whole).join(moments, on).where("at BETWEEN start AND end").select(*intervals.columns, *values)
    return inner.union(ends).groupBy(*intervals.columns).agg(*sums)


def as_time(seconds):
    """Seconds since 1970-01-01 00:00:00 as a time without zone."""
    return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz") + F.make_dt_interval(secs=seconds)
