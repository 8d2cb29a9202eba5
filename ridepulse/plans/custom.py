"""Window jobs that run user code, and replays of the stream-only jobs from history.

``apply_keyed_window`` and ``apply_global_window`` show the two shapes of user
window code on the ride feeds: rides of one (pickup location, window) in order,
and a mergeable fold over all rides of a window.

``pickups_running_counts`` and ``dropoffs_per_location_wall_clock`` replay the
output of the update-mode and wall-clock streaming jobs
(``ridepulse.streaming``) from the landed history: arrival time stands in for
the wall clock, and micro-batches are slices of arrival time.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby
from operator import add, attrgetter

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.layouts import RIDE
from ..functions.timecols import window_end, window_start
from ..operators.user_windows import Fold, each_window, fold_windows
from ..operators.windows import tumble
from ..sources.feeds import FARE_FEED, RIDE_FEED
from .common import landed
from ..session import ship_with_functions
from .pickups import WINDOW_MS, counted_rides

ship_with_functions(__name__)


def _zone_profile(rides: Iterator) -> Iterator[tuple]:
    """Rides, distinct drivers and the busiest driver (ties: smallest name) of rides in order of their driver."""
    total = drivers = most = 0
    busiest = None
    for driver, own in groupby(rides, key=attrgetter("driver")):
        count = sum(1 for _ in own)
        total, drivers = total + count, drivers + 1
        if count > most:
            most, busiest = count, driver
    yield total, drivers, busiest


_FARE_TOTAL = Fold(start=int, update=lambda total, ride: total + ride.fare, merge=add, finish=lambda total: [(total,)])

# the best (-total, driver) so far; ties go to the smallest name
_BEST_EARNER = Fold(start=lambda: None,
                    update=lambda best, row: min(best or (-row.total_fare, row.driver), (-row.total_fare, row.driver)),
                    merge=min, finish=lambda best: [(best[1], -best[0])])


def apply_keyed_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """User code over the rides of each (pickup location, 10-second pickup window): rides, drivers, the busiest driver."""
    rides = landed(spark, data_dir, RIDE_FEED, columns=["pickup_ms", "pickup", "driver"])
    return each_window(rides, "pickup_ms", WINDOW_MS, _zone_profile, "rides BIGINT, drivers BIGINT, top_driver STRING",
                       ["pickup"], order=["driver"])


def apply_global_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """User code over all rides of each 10-second pickup window: the top earner.

    One fold adds up the fares of each driver, a second one finds the best total.
    """
    fares = landed(spark, data_dir, FARE_FEED, columns=["pickup_ms", "driver", "fare"])
    totals = fold_windows(fares, "pickup_ms", WINDOW_MS, _FARE_TOTAL, "total_fare BIGINT", ["driver"], shards=1)
    return fold_windows(totals, "window_start", WINDOW_MS, _BEST_EARNER, "driver STRING, total_fare BIGINT")


def pickups_running_counts(spark: SparkSession, data_dir: str, trigger_ms: int = 1_000, lateness_ms: int = 0) -> DataFrame:
    """The update-mode pickup stream replayed: every emitted (window, location) count, per micro-batch.

    A micro-batch is a ``trigger_ms`` slice of arrival time. After each slice,
    every (window, pickup) that took rides in it is emitted with its running
    count so far: early partial values while the window fills, and
    corrections as later rides arrive. Rides behind the watermark (2 s) whose
    window had closed more than ``lateness_ms`` ago are not counted, so the last
    value emitted for a key is the final count of the pickup job.
    """
    rides = counted_rides(spark, data_dir, lateness_ms)
    rides = rides.withColumn("batch_start", window_start(F.unix_millis("arrival_ts"), trigger_ms))
    per_batch = rides.groupBy("window_start", "window_end", "pickup", "batch_start").agg(
        F.count(F.lit(1)).alias("new_rides")
    )
    running = Window.partitionBy("window_start", "pickup").orderBy("batch_start").rowsBetween(
        Window.unboundedPreceding, 0
    )
    return per_batch.select(
        "batch_start", window_end("batch_start", trigger_ms).alias("batch_end"), "window_start", "window_end",
        "pickup", F.sum("new_rides").over(running).alias("rides"),
    )


def dropoffs_per_location_wall_clock(spark: SparkSession, data_dir: str, size_ms: int = WINDOW_MS) -> DataFrame:
    """The wall-clock drop-off job replayed from history: counts per 10-second window of arrival time.

    Replayed, the job's wall clock is the arrival time. Each window is emitted
    when the clock reaches its end (``emitted_ms``), whether or not rides are
    still arriving, which is what the timer-driven stream does.
    """
    rides = landed(spark, data_dir, FARE_FEED, RIDE, ["arrival_ts", "dropoff"])
    counts = tumble(rides, "arrival_ms", size_ms, ["dropoff"])
    return counts.withColumn("emitted_ms", F.col("window_end"))

