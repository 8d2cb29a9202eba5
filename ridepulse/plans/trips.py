"""Jobs over the trip topic: ride totals and route counts.

Trips are the distinct valid records of ``trip_feed`` in the trip layout
(``event_ms,pickup,dropoff``). A route is pickup immediately followed by
drop-off, so different location pairs can share a route; the pair counts keep
them apart.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.ingest import with_route
from ..operators.lateness import counted
from ..operators.windows import tumble
from ..session import job_folder
from ..sources.feeds import TRIP_FEED
from .common import arrival_times, landed, valid

WINDOW_MS = 10_000
DELAY_MS = 2_000
TRIP_COLUMNS = ["arrival_ts", "event_ms", "pickup", "dropoff"]
PAIR_COLUMNS = ["arrival_ts", "pickup", "dropoff"]


def total_rides_per_arrival_window(spark: SparkSession, data_dir: str, size_ms: int = WINDOW_MS) -> DataFrame:
    """Trips per arrival-time window, with the fields of the window's first trip.

    The first trip is the one with the smallest ``arrival_ts``, then the
    smallest ``msg_id``; it is picked by an aggregate, not a sort.
    """
    trips = landed(spark, data_dir, TRIP_FEED, columns=TRIP_COLUMNS)
    first = F.min(F.struct("arrival_ts", "msg_id", "event_ms", "pickup", "dropoff")).alias("first")
    out = tumble(trips, "arrival_ms", size_ms, aggs=[F.count(F.lit(1)).alias("rides"), first])
    return out.select("window_start", "window_end", "first.event_ms", "first.pickup", "first.dropoff", "rides")


def route_counts(trips: DataFrame, time_ms: str, size_ms: int = WINDOW_MS) -> DataFrame:
    return tumble(with_route(trips), time_ms, size_ms, ["route"])


def route_counts_per_arrival_window(spark: SparkSession, data_dir: str, size_ms: int = WINDOW_MS) -> DataFrame:
    """Trips per concatenated route per arrival-time window."""
    return route_counts(landed(spark, data_dir, TRIP_FEED, columns=PAIR_COLUMNS), "arrival_ms", size_ms)


def rides_per_location_pair(spark: SparkSession, data_dir: str, size_ms: int = WINDOW_MS) -> DataFrame:
    """Trips per (pickup, dropoff) pair per arrival-time window; pairs never collide."""
    return tumble(landed(spark, data_dir, TRIP_FEED, columns=PAIR_COLUMNS), "arrival_ms", size_ms, ["pickup", "dropoff"])


def route_collisions(spark: SparkSession, data_dir: str, size_ms: int = WINDOW_MS) -> DataFrame:
    """Routes of an arrival window that merge more than one distinct (pickup, dropoff) pair."""
    pairs = rides_per_location_pair(spark, data_dir, size_ms)
    per_route = with_route(pairs).groupBy("window_start", "window_end", "route").agg(
        F.count(F.lit(1)).alias("pairs"), F.sum("rides").alias("rides")
    )
    return per_route.where(F.col("pairs") > 1)


def route_count_lines(route_counts_df: DataFrame) -> DataFrame:
    """``(route,count)`` text lines, one per route count; windows are not written."""
    return route_counts_df.select(F.format_string("(%s,%d)", "route", "rides").alias("value"))


def write_route_counts_text(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, size_ms: int = WINDOW_MS
) -> DataFrame:
    """Write route counts as ``(route,count)`` lines into ``out_dir``, replacing earlier output.

    Returns the lines written, which are kept apart from the text: a later run
    replaces that, and a route may hold a line break. Without ``out_dir`` the
    text goes to one folder of this job under the session's shared checkpoint root.
    """
    stored = job_folder(spark, "route_count_lines")
    route_count_lines(route_counts_per_arrival_window(spark, data_dir, size_ms)).write.parquet(stored)
    lines = spark.read.schema("value STRING").parquet(stored)
    lines.write.mode("overwrite").text(out_dir or job_folder(spark, "route_counts_text", "latest"))
    return lines


def counted_trips(spark: SparkSession, data_dir: str, size_ms: int, delay_ms: int) -> DataFrame:
    """Trips an event-time job counts: those whose window had not closed behind the watermark."""
    trips = valid(spark, data_dir, TRIP_FEED, columns=TRIP_COLUMNS)
    return counted(trips, "event_ms", size_ms, delay_ms, bounds_from=arrival_times(spark, data_dir, TRIP_FEED))


def rides_per_event_window(spark: SparkSession, data_dir: str, size_ms: int = WINDOW_MS,
                           delay_ms: int = DELAY_MS) -> DataFrame:
    """Counted trips per event-time window (the event-time form of the ride total)."""
    return tumble(counted_trips(spark, data_dir, size_ms, delay_ms), "event_ms", size_ms)


def route_counts_per_event_window(spark: SparkSession, data_dir: str, size_ms: int = WINDOW_MS,
                                  delay_ms: int = DELAY_MS) -> DataFrame:
    """Counted trips per concatenated route per event-time window."""
    return route_counts(counted_trips(spark, data_dir, size_ms, delay_ms), "event_ms", size_ms)
