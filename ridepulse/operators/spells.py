"""What a driver's rides form in time: shifts, rides under way at once, and the ride after each ride.

One account can hold a large share of all rides. So none of these sorts an
account's rides in one task: rides are first summed up per slice of time, and
only the slices of a driver are put in order, a number that the time span
limits, not the number of rides.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SLICE_MS = 10_000


def _slice(t: str | Column, size_ms: int) -> Column:
    """Number of the slice of ``size_ms`` that holds a time; exact over all 64-bit values."""
    t = F.col(t) if isinstance(t, str) else t
    size = F.lit(size_ms).cast("bigint")
    return F.when(t >= 0, F.call_function("div", t, size)).otherwise(F.call_function("div", t + 1, size) - 1)


def shifts(rides: DataFrame, break_ms: int, key: str = "driver", time_ms: str = "pickup_ms", amount: str = "fare") -> DataFrame:
    """(key, shift_start, shift_end, rides, total_fare): rides with no gap of more than ``break_ms`` between them.

    Two rides in the same slice of ``break_ms`` always share a shift, so the
    rides are only summed up per slice, and slices are joined where the last
    ride of one and the first of the next are close enough.
    """
    slices = rides.groupBy(key, _slice(time_ms, break_ms).alias("slice")).agg(
        F.min(time_ms).alias("low"), F.max(time_ms).alias("high"), F.count("*").alias("n"), F.sum(amount).alias("amount"))
    in_order = Window.partitionBy(key).orderBy("slice")
    gap = F.try_subtract("low", F.lag("high").over(in_order))  # null for the first, and for a gap beyond 64 bits
    slices = slices.withColumn("opens", F.coalesce(gap > break_ms, F.lit(True)).cast("int"))
    slices = slices.withColumn("shift", F.sum("opens").over(in_order.rowsBetween(Window.unboundedPreceding, 0)))
    out = slices.groupBy(key, "shift").agg(F.min("low").alias("shift_start"), F.max("high").alias("shift_end"),
                                           F.sum("n").alias("rides"), F.sum("amount").alias("total_fare"))
    return out.drop("shift")


def most_at_once(rides: DataFrame, key: str, start: str, end: str, slice_ms: int = SLICE_MS) -> DataFrame:
    """(key, max_at_once): the largest number of rides under way at one moment, from ``start`` up to before ``end``."""
    changes = F.explode(F.array(F.struct(F.col(start).alias("t"), F.lit(1).alias("by")),
                                F.struct(F.col(end).alias("t"), F.lit(-1).alias("by"))))
    changes = rides.select(key, changes.alias("c")).groupBy(key, F.col("c.t").alias("t")).agg(F.sum("c.by").alias("by"))
    changes = changes.withColumn("slice", _slice("t", slice_ms))
    inside = Window.partitionBy(key, "slice").orderBy("t").rowsBetween(Window.unboundedPreceding, 0)
    per_slice = changes.withColumn("sum", F.sum("by").over(inside)).groupBy(key, "slice").agg(
        F.max("sum").alias("most"), F.sum("by").alias("by"))
    earlier = Window.partitionBy(key).orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    reached = F.col("most") + F.coalesce(F.sum("by").over(earlier), F.lit(0))
    return per_slice.withColumn("reached", reached).groupBy(key).agg(F.max("reached").alias("max_at_once"))


def overlapping(rides: DataFrame, key: str, start: str, end: str, slice_ms: int = SLICE_MS) -> DataFrame:
    """(key, rides, overlapping_rides): all rides, and those that share a moment with another of the same key.

    In order of their start, a ride overlaps another if one before it ends
    after its start or the next one starts before its end.
    """
    cut = rides.withColumn("slice", _slice(start, slice_ms))
    per_slice = cut.groupBy(key, "slice").agg(F.max(end).alias("last_end"), F.min(start).alias("first_start"))
    by_slice = Window.partitionBy(key).orderBy("slice")
    borders = per_slice.select(
        key, "slice", F.max("last_end").over(by_slice.rowsBetween(Window.unboundedPreceding, -1)).alias("end_before"),
        F.lead("first_start").over(by_slice).alias("start_after"))
    inside = Window.partitionBy(key, "slice").orderBy(start, end)
    cut = cut.withColumn("_ended", F.max(end).over(inside.rowsBetween(Window.unboundedPreceding, -1)))
    cut = cut.withColumn("_next", F.lead(start).over(inside)).join(borders, [key, "slice"])
    shares = (F.greatest("_ended", "end_before") > F.col(start)) | (F.least("_next", "start_after") < F.col(end))
    return cut.groupBy(key).agg(F.count("*").alias("rides"), F.count_if(shares).alias("overlapping_rides"))


def with_next(rides: DataFrame, key: str, time_ms: str, fields: list[str], within_ms: int, tiebreak: str = "msg_id") -> DataFrame:
    """Rides with ``next``, the ``time_ms`` and ``fields`` of the same key's next ride, in order of time and ``tiebreak``.

    A ride stays without one (null) if the next starts more than ``within_ms``
    later, so the next ride is in the same slice of that size or in the one after it.
    """
    cut = rides.withColumn("slice", _slice(time_ms, within_ms))
    ride = F.struct(time_ms, tiebreak, *fields)
    firsts = cut.groupBy(key, "slice").agg(F.min(ride).alias("first"))
    following = firsts.select(key, "slice", F.lead("first").over(Window.partitionBy(key).orderBy("slice")).alias("after"))
    inside = Window.partitionBy(key, "slice").orderBy(time_ms, tiebreak)
    cut = cut.withColumn("next", F.lead(ride).over(inside)).join(following, [key, "slice"])
    found = F.coalesce("next", "after")
    near = F.try_subtract(found[time_ms], F.col(time_ms)) <= within_ms  # null for a gap beyond 64 bits
    return cut.withColumn("next", F.when(near, found)).drop("slice", "after")
