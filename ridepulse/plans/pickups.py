"""Jobs over the ride topic: pickups per location, and the lateness of each ride.

The pickup job counts rides per pickup location in 10-second windows of pickup
time, with a 2-second watermark. Rides whose window already closed behind the
watermark are dropped; with 10 seconds of allowed lateness they still count
and correct the earlier result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..operators.lateness import ON_TIME, classify, counted
from ..operators.windows import tumble
from ..sources.feeds import RIDE_FEED
from .common import arrival_times, landed, valid

WINDOW_MS = 10_000
DELAY_MS = 2_000
LATENESS_MS = 10_000
RIDE_COLUMNS = ["arrival_ts", "pickup_ms", "pickup", "driver"]


def ride_lateness(spark: SparkSession, data_dir: str, lateness_ms: int = LATENESS_MS) -> DataFrame:
    """Every distinct valid ride with its window, watermark and lateness status."""
    rides = valid(spark, data_dir, RIDE_FEED, columns=RIDE_COLUMNS)
    return classify(rides, "pickup_ms", WINDOW_MS, DELAY_MS, lateness_ms,
                    bounds_from=arrival_times(spark, data_dir, RIDE_FEED))


def lateness_status_per_ride(spark: SparkSession, data_dir: str) -> DataFrame:
    """``on_time``, ``late_allowed`` or ``dropped`` for every distinct valid ride."""
    return ride_lateness(spark, data_dir).select("msg_id", "window_end", "watermark", "status")


def counted_rides(spark: SparkSession, data_dir: str, lateness_ms: int = 0) -> DataFrame:
    rides = valid(spark, data_dir, RIDE_FEED, columns=RIDE_COLUMNS)
    return counted(rides, "pickup_ms", WINDOW_MS, DELAY_MS, lateness_ms,
                   bounds_from=arrival_times(spark, data_dir, RIDE_FEED))


def pickups_per_location_event_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rides per pickup location per pickup-time window, late rides dropped."""
    return tumble(counted_rides(spark, data_dir), "pickup_ms", WINDOW_MS, ["pickup"])


def pickups_per_location_all_rides(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill: rides per pickup location per pickup-time window, no ride dropped."""
    rides = landed(spark, data_dir, RIDE_FEED, columns=["pickup_ms", "pickup"])
    return tumble(rides, "pickup_ms", WINDOW_MS, ["pickup"])


def pickups_with_allowed_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Final pickup counts when rides up to 10 s past the window close still count."""
    return tumble(counted_rides(spark, data_dir, LATENESS_MS), "pickup_ms", WINDOW_MS, ["pickup"])


def late_rides_per_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rides the pickup job drops, per window and pickup, and how far the watermark had passed.

    A gap that does not fit 64 bits counts as the largest that does.
    """
    late = ride_lateness(spark, data_dir).where(F.col("status") != ON_TIME)
    gap = F.col("watermark").cast("decimal(20,0)") - F.col("window_end").cast("decimal(20,0)") + F.lit(1)
    gap = F.least(gap, F.lit(2**63 - 1)).cast("bigint")
    return late.groupBy("window_start", "window_end", "pickup").agg(
        F.count(F.lit(1)).alias("dropped_rides"), F.max(gap).alias("max_watermark_gap_ms")
    )


def lateness_summary_per_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per pickup-time window, rides on time, late within the allowed lateness, and dropped."""
    status = F.col("status")
    tally = [F.count(F.when(status == s, F.lit(1))).alias(s) for s in ("on_time", "late_allowed", "dropped")]
    out = ride_lateness(spark, data_dir).groupBy("window_start", "window_end").agg(*tally)
    return out.withColumn("total", F.col("on_time") + F.col("late_allowed") + F.col("dropped"))


def window_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every ride the pickup job counted, with its window and location."""
    return counted_rides(spark, data_dir).select(
        "window_start", "window_end", "pickup", "msg_id", "driver", "pickup_ms", "arrival_ts"
    )


def window_sequence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pickup counts numbered in emission order: by window, then location in code point order.

    ``seq`` = rows of all earlier windows + position within the window. The
    per-window row counts are one row per window; their running sum is taken
    over that small table and joined back, and the position inside a window
    is a window function partitioned by the window.
    """
    counts = pickups_per_location_event_window(spark, data_dir)
    per_window = counts.groupBy("window_start").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("window_start").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_window.select("window_start", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    inside = Window.partitionBy("window_start").orderBy("pickup")
    numbered = counts.withColumn("_pos", F.row_number().over(inside)).join(offsets, "window_start")
    return numbered.select(
        "window_start", "window_end", "pickup", "rides", (F.col("_offset") + F.col("_pos")).cast("bigint").alias("seq")
    )
