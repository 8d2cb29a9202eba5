"""Jobs over the fare topic: driver earnings and the top-earning driver.

Rides are the distinct valid records of ``fare_feed`` in the seven-field fare
layout. Driver names match exactly: case, trailing spaces, Unicode form and the
empty name all matter. Ties for first place go to the name that is smallest in
Unicode code point order.

Two readings of the top-earner job exist. The event-time job windows rides by
pickup time with a 1-second watermark and drops rides whose window closed; the
two-stage processing-time job sums fares per driver per 5-second arrival
window and then picks the best total of each window.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.layouts import FARE
from ..functions.timecols import HOUR_MS, window_end, window_start
from ..operators.lateness import ON_TIME, classify, counted, lateness_status
from ..operators.offsets import read_again
from ..operators.spells import most_at_once, overlapping, shifts, with_next
from ..operators.windows import first_per_group, rank_per_window, top_per_window, tumble
from ..sources.feeds import FARE_FEED, TOPIC_OF_FEED, read_commits
from .common import arrival_times, landed, valid

WINDOW_MS = 10_000
DELAY_MS = 1_000
LATENESS_MS = 10_000
STAGE_MS = 5_000
BREAK_MS = 60_000
DELAYS_MS = (0, 1_000, 2_000, 5_000, 10_000, 20_000, 30_000, 60_000)
EARNINGS_GROUP = "earnings-reader"
FARE_COLUMNS = ["arrival_ts", "pickup_ms", "driver", "fare"]


def driver_earnings(rides: DataFrame, time_ms: str, size_ms: int) -> DataFrame:
    """Fare total and ride count per driver per window of ``time_ms``."""
    earnings = [F.sum("fare").alias("total_fare"), F.count(F.lit(1)).alias("rides")]
    return tumble(rides, time_ms, size_ms, ["driver"], earnings)


def counted_fares(spark: SparkSession, data_dir: str, size_ms: int = WINDOW_MS, lateness_ms: int = 0) -> DataFrame:
    """Rides the event-time top-earner job counts under its 1-second watermark."""
    rides = valid(spark, data_dir, FARE_FEED, columns=FARE_COLUMNS)
    return counted(rides, "pickup_ms", size_ms, DELAY_MS, lateness_ms,
                   bounds_from=arrival_times(spark, data_dir, FARE_FEED))


def driver_earnings_per_event_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fare total per driver per 10-second pickup-time window, every valid ride counted."""
    rides = landed(spark, data_dir, FARE_FEED, columns=["pickup_ms", "driver", "fare"])
    return driver_earnings(rides, "pickup_ms", WINDOW_MS)


def driver_earnings_per_arrival_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """First stage of the two-stage job: fare total per driver per 5-second arrival window."""
    rides = landed(spark, data_dir, FARE_FEED, columns=["arrival_ts", "driver", "fare"])
    totals = driver_earnings(rides, "arrival_ms", STAGE_MS)
    return totals.drop("rides")


def top_driver_all_rides(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill: best-earning driver per 10-second pickup-time window over every valid ride."""
    return top_per_window(driver_earnings_per_event_window(spark, data_dir))


def top_driver_two_stage_arrival(spark: SparkSession, data_dir: str) -> DataFrame:
    """Second stage: best per-driver total of each 5-second arrival window."""
    return top_per_window(driver_earnings_per_arrival_window(spark, data_dir))


def top_driver_two_stage_emission_window(spark: SparkSession, data_dir: str, transfer_ms: int = 0) -> DataFrame:
    """The two-stage job labelled by the window in which first-stage totals reach the second stage.

    A first-stage window fires when its arrival window ends; its totals are
    stamped with that moment plus ``transfer_ms`` and land in the second-stage
    window holding it, normally the next one. The second stage picks the best
    total among all totals that land in a window. ``stage_window_start`` says
    which arrival window the winning total was summed over.
    """
    totals = driver_earnings_per_arrival_window(spark, data_dir)
    emitted = F.col("window_end") + F.lit(transfer_ms).cast("bigint")
    landed_totals = totals.select(
        window_start(emitted, STAGE_MS).alias("emit_start"),
        F.col("window_start").alias("stage_window_start"),
        "driver",
        "total_fare",
    )
    best = F.min(F.struct((-F.col("total_fare")).alias("neg"), F.col("driver").alias("driver"),
                          F.col("stage_window_start").alias("stage"))).alias("best")
    picked = landed_totals.groupBy("emit_start").agg(best)
    return picked.select(
        F.col("emit_start").alias("window_start"),
        window_end("emit_start", STAGE_MS).alias("window_end"),
        F.col("best.driver").alias("driver"),
        (-F.col("best.neg")).alias("total_fare"),
        F.col("best.stage").alias("stage_window_start"),
    )


def top_driver_per_event_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Best-earning driver per 10-second pickup-time window; late rides dropped."""
    totals = driver_earnings(counted_fares(spark, data_dir), "pickup_ms", WINDOW_MS)
    return top_per_window(totals)


def top_driver_per_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Best-earning driver per one-hour pickup-time window with the 1-second watermark."""
    totals = driver_earnings(counted_fares(spark, data_dir, HOUR_MS), "pickup_ms", HOUR_MS)
    return top_per_window(totals)


def driver_earnings_with_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Final per-window, per-driver earnings once late rides within 10 s of allowed lateness are applied."""
    return driver_earnings(counted_fares(spark, data_dir, lateness_ms=LATENESS_MS), "pickup_ms", WINDOW_MS)


def top_driver_with_allowed_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Final best-earning driver per window when rides within 10 s past the close still count."""
    return top_per_window(driver_earnings_with_corrections(spark, data_dir))


def late_rides_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rides the event-time top-earner job drops as late, kept instead of lost."""
    rides = valid(spark, data_dir, FARE_FEED, columns=FARE_COLUMNS)
    marked = classify(rides, "pickup_ms", WINDOW_MS, DELAY_MS, 0, bounds_from=arrival_times(spark, data_dir, FARE_FEED))
    return marked.where(F.col("status") != ON_TIME).select(
        "msg_id", "driver", "pickup_ms", "fare", "arrival_ts", "window_start"
    )


def driver_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every driver of every 10-second pickup-time window ranked by fare total, best first."""
    ranked = rank_per_window(driver_earnings_per_event_window(spark, data_dir))
    return ranked.select("window_start", "window_end", "rank", "driver", "total_fare")


def driver_first_fare(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each driver's first counted fare per window: smallest arrival time, then smallest msg_id."""
    first = first_per_group(
        counted_fares(spark, data_dir),
        ["window_start", "window_end", "driver"],
        ["arrival_ts", "msg_id"],
        ["fare", "msg_id"],
    )
    return first.select(
        "window_start", "window_end", "driver", F.col("fare").alias("first_fare"), F.col("msg_id").alias("first_msg_id")
    )


def earnings_counted_twice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per pickup-time window and driver, rides and fares that the top-earner job's group read again.

    The group went back to an older position, so a running job has counted
    these once more for every step back that covers them.
    """
    commits = read_commits(spark, data_dir).where(
        (F.col("group_id") == EARNINGS_GROUP) & (F.col("topic") == TOPIC_OF_FEED[FARE_FEED]))
    columns = ["topic_partition", "msg_offset", "pickup_ms", "driver", "fare"]
    again = read_again(landed(spark, data_dir, FARE_FEED, columns=columns), commits)
    return tumble(again, "pickup_ms", WINDOW_MS, ["driver"], [
        F.sum("readings").alias("repeated_rides"), F.sum(F.col("readings") * F.col("fare")).alias("repeated_fare")])


def driver_shifts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each driver's rides in shifts, which a break of more than a minute between pickups ends."""
    return shifts(landed(spark, data_dir, FARE_FEED, columns=["pickup_ms", "driver", "fare"]), BREAK_MS)


def shared_driver_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drivers with several rides under way at one moment: probably accounts that people share.

    A line that its producer sent again is the same ride; rides that do not end
    after they begin are left out.
    """
    rides = valid(spark, data_dir, FARE_FEED).select(*FARE.names).distinct().where("dropoff_ms > pickup_ms")
    rides = rides.select("driver", "pickup_ms", "dropoff_ms")
    shared = most_at_once(rides, "driver", "pickup_ms", "dropoff_ms").where("max_at_once > 1")
    counts = overlapping(rides, "driver", "pickup_ms", "dropoff_ms")
    return counts.join(shared, "driver").select("driver", "rides", "overlapping_rides", "max_at_once")


def wrong_top_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Windows for which the top-earner report names the wrong driver or none, with the records to blame.

    The report drops late records and counts a line again when its producer sent
    it again. In truth every ride counts once. Both totals of a driver come from
    one aggregate per ride, so the records are read and placed only once.
    """
    records = valid(spark, data_dir, FARE_FEED, columns=["arrival_ts", *FARE.names])
    marked = classify(records, "pickup_ms", WINDOW_MS, DELAY_MS, bounds_from=arrival_times(spark, data_dir, FARE_FEED))
    in_time = F.col("status") == ON_TIME
    rides = marked.groupBy("window_start", *FARE.names).agg(F.count_if(in_time).alias("counted"), F.count_if(~in_time).alias("late"))
    drivers = rides.groupBy("window_start", "driver").agg(
        F.sum("fare").alias("true_fare"), F.sum(F.col("fare") * F.col("counted")).alias("reported_fare"),
        F.sum("counted").alias("counted"), F.sum("late").alias("late"),
        F.sum(F.col("counted") + F.col("late") - 1).alias("resent"))

    def best(total: str) -> Column:
        return F.struct((-F.col(total)).alias("neg"), F.col("driver"))

    windows = drivers.groupBy("window_start").agg(
        F.min(F.when(F.col("counted") > 0, best("reported_fare"))).alias("reported"), F.min(best("true_fare")).alias("true"),
        F.sum("late").alias("late_records"), F.sum("resent").alias("resent_records"))
    wrong = windows.where(~F.col("reported.driver").eqNullSafe(F.col("true.driver")))
    return wrong.select(
        "window_start", window_end("window_start", WINDOW_MS).alias("window_end"),
        F.col("reported.driver").alias("reported_driver"), (-F.col("reported.neg")).alias("reported_fare"),
        F.col("true.driver").alias("true_driver"), (-F.col("true.neg")).alias("true_fare"), "late_records", "resent_records")


def rides_lost_per_watermark_delay(spark: SparkSession, data_dir: str, delays_ms: Sequence[int] = DELAYS_MS) -> DataFrame:
    """What each watermark delay would cost the top-earner job: rides, fares, whole windows and correct winners.

    The largest earlier pickup time of a ride does not depend on the delay, so
    one scan serves all delays; their totals are columns of one aggregate.
    """
    rides = valid(spark, data_dir, FARE_FEED, columns=FARE_COLUMNS)
    rides = classify(rides, "pickup_ms", WINDOW_MS, 0, bounds_from=arrival_times(spark, data_dir, FARE_FEED))
    numbers = range(len(delays_ms))
    sums = []
    for i, delay in enumerate(delays_ms):
        mark = F.try_subtract("watermark", F.lit(delay).cast("bigint"))
        lost = lateness_status(mark, F.col("window_end"), 0) != ON_TIME
        sums += [F.count_if(lost).alias(f"lost_{i}"), F.sum(F.when(lost, F.col("fare")).otherwise(0)).alias(f"lost_fare_{i}")]
    drivers = rides.groupBy("window_start", "driver").agg(F.count("*").alias("rides"), F.sum("fare").alias("total"), *sums)
    best = [F.min(F.struct(-F.col("total"), "driver")).alias("best")]
    for i in numbers:
        kept = F.struct(F.col(f"lost_fare_{i}") - F.col("total"), "driver")
        best += [F.min(F.when(F.col("rides") > F.col(f"lost_{i}"), kept)).alias(f"best_{i}"),
                 F.sum(f"lost_{i}").alias(f"lost_{i}"), F.sum(f"lost_fare_{i}").alias(f"lost_fare_{i}")]
    windows = drivers.groupBy("window_start").agg(*best)
    costs = [F.struct(
        F.lit(delay).cast("bigint").alias("delay_ms"), F.coalesce(F.sum(f"lost_{i}"), F.lit(0)).alias("dropped_rides"),
        F.coalesce(F.sum(f"lost_fare_{i}"), F.lit(0)).alias("dropped_fare"),
        F.count_if(F.col(f"best_{i}").isNull()).alias("lost_windows"),
        F.count_if(F.col(f"best_{i}.driver") != F.col("best.driver")).alias("wrong_winners")) for i, delay in enumerate(delays_ms)]
    return windows.agg(F.array(*costs).alias("costs")).select(F.inline("costs"))


def empty_drives_between_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where drivers go without a passenger, from a drop-off to another place where their next ride begins.

    Only rides of one shift count, and only if the next one begins after the
    drop-off. A line that its producer sent again is the same ride.
    """
    rides = valid(spark, data_dir, FARE_FEED, columns=FARE.names).groupBy(*FARE.names).agg(F.min("msg_id").alias("msg_id"))
    rides = rides.select("msg_id", "driver", "pickup", "pickup_ms", "dropoff", "dropoff_ms")
    moved = with_next(rides, "driver", "pickup_ms", ["pickup"], BREAK_MS).where(
        (F.col("next.pickup_ms") >= F.col("dropoff_ms")) & (F.col("next.pickup") != F.col("dropoff")))
    gap = F.col("next.pickup_ms").cast("decimal(20,0)") - F.col("dropoff_ms").cast("decimal(20,0)")
    route = [F.col("dropoff").alias("from_location"), F.col("next.pickup").alias("to_location")]
    drivers = moved.groupBy(*route, "driver").agg(F.count("*").alias("drives"), F.sum(gap).alias("gap"))
    return drivers.groupBy("from_location", "to_location").agg(
        F.sum("drives").alias("drives"), F.count("*").alias("drivers"),
        (F.sum("gap").cast("double") / F.sum("drives")).alias("avg_gap_ms"))
