"""Monitoring jobs: arrival lag, sketches of drivers and lags, and consumer positions.

Arrival lag (``arrival_ms - pickup_ms``) shows how long after pickup rides
reach the broker, which is what a watermark delay has to cover. Broken clocks
are kept, so lags can be huge or negative.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.timecols import HOUR_MS, minute_start
from ..operators.offsets import consumer_lag, resume_positions
from ..operators.windows import tumble
from ..sources.feeds import FARE_FEED, FEEDS, TOPIC_OF_FEED, read_commits, read_feed
from .common import landed

WINDOW_MS = 10_000
LAG_OVER_MS = 2_000
# relative standard deviation of the distinct-driver sketch
DISTINCT_RSD = 0.01
# rank accuracy of the lag quantiles: rank error at most rides / QUANTILE_ACCURACY
QUANTILE_ACCURACY = 10_000
HEAVY_SHARE = 0.01


def _lag() -> Column:
    """Arrival minus pickup; wider than 64 bits, since broken clocks can be as far off as the type allows."""
    return F.col("arrival_ms").cast("decimal(20,0)") - F.col("pickup_ms").cast("decimal(20,0)")


def _lags(spark: SparkSession, data_dir: str) -> DataFrame:
    rides = landed(spark, data_dir, FARE_FEED, columns=["arrival_ts", "pickup_ms"])
    return rides.withColumn("lag_ms", _lag())


def arrival_lag_per_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per 10-second pickup-time window: ride count, min, max and mean lag, rides over 2 s.

    A smallest or largest lag that does not fit 64 bits is null; the mean counts it.
    """
    lag = F.col("lag_ms")
    return tumble(_lags(spark, data_dir), "pickup_ms", WINDOW_MS, aggs=[
        F.count(F.lit(1)).alias("rides"),
        F.min(lag).try_cast("bigint").alias("min_lag_ms"),
        F.max(lag).try_cast("bigint").alias("max_lag_ms"),
        (F.sum(lag).cast("double") / F.count(F.lit(1))).alias("avg_lag_ms"),
        F.count(F.when(lag > LAG_OVER_MS, F.lit(1))).alias("over_2s"),
    ])


def approx_lag_quantiles_per_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated median and 99th percentile of arrival lag per 10-second pickup-time window."""
    q = F.percentile_approx("lag_ms", [0.5, 0.99], QUANTILE_ACCURACY)
    out = tumble(_lags(spark, data_dir), "pickup_ms", WINDOW_MS,
                 aggs=[F.count(F.lit(1)).alias("rides"), q.alias("_q")])
    return out.select("window_start", "window_end", "rides",
                      F.col("_q")[0].try_cast("bigint").alias("p50_lag_ms"), F.col("_q")[1].try_cast("bigint").alias("p99_lag_ms"))


def approx_distinct_drivers_per_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct drivers per 10-second pickup-time window (HyperLogLog++ sketch)."""
    rides = landed(spark, data_dir, FARE_FEED, columns=["pickup_ms", "driver"])
    return tumble(rides, "pickup_ms", WINDOW_MS, aggs=[
        F.approx_count_distinct("driver", DISTINCT_RSD).alias("distinct_drivers"),
        F.count(F.lit(1)).alias("rides"),
    ])


def approx_heavy_drivers_hourly(spark: SparkSession, data_dir: str, share: float = HEAVY_SHARE) -> DataFrame:
    """Drivers with at least ``share`` of an hour's rides, with their ride counts.

    Counts per (hour, driver) are a plain partial aggregate, so they are exact
    at no extra cost; the hour totals are one row per hour and join back.
    """
    rides = landed(spark, data_dir, FARE_FEED, columns=["pickup_ms", "driver"])
    per_driver = tumble(rides, "pickup_ms", HOUR_MS, ["driver"])
    per_hour = per_driver.groupBy("window_start").agg(F.sum("rides").alias("window_rides"))
    joined = per_driver.join(per_hour, "window_start")
    return joined.where(F.col("rides") >= F.col("window_rides") * F.lit(share)).select(
        "window_start", "window_end", "driver", F.col("rides").alias("rides_estimate"), "window_rides"
    )


def _all_records(spark: SparkSession, data_dir: str) -> DataFrame:
    frames = [
        read_feed(spark, data_dir, feed).select(F.lit(TOPIC_OF_FEED[feed]).alias("topic"), "topic_partition",
                                                "msg_offset", "msg_id", "arrival_ts")
        for feed in FEEDS
    ]
    return reduce(DataFrame.unionByName, frames)


def commit_midpoint(spark: SparkSession, data_dir: str) -> Column:
    """The instant halfway between the first and the last commit: the default restart time."""
    row = read_commits(spark, data_dir).agg(
        F.min(F.unix_micros("commit_ts")).alias("lo"), F.max(F.unix_micros("commit_ts")).alias("hi")
    ).first()
    if row is None or row["lo"] is None:
        return F.lit(None).cast("timestamp")
    return F.timestamp_micros(F.lit((row["lo"] + row["hi"]) // 2))


def _at(spark: SparkSession, data_dir: str, at) -> Column:
    if at is None:
        return commit_midpoint(spark, data_dir)
    return at if isinstance(at, Column) else F.lit(at).cast("timestamp")


def resume_offsets_after_stop(spark: SparkSession, data_dir: str, at=None) -> DataFrame:
    """Per group and partition of its topic: where a restart at ``at`` resumes, and the records left to read."""
    return resume_positions(read_commits(spark, data_dir), _all_records(spark, data_dir), _at(spark, data_dir, at))


def consumer_lag_per_partition(spark: SparkSession, data_dir: str, at=None) -> DataFrame:
    """Per group and partition: records appended by ``at`` that the group's last commit leaves unread."""
    return consumer_lag(read_commits(spark, data_dir), _all_records(spark, data_dir), _at(spark, data_dir, at))


def busiest_pickup_zones_per_hour(spark: SparkSession, data_dir: str, top: int = 5) -> DataFrame:
    """The ``top`` pickup zones of each one-hour pickup window, with rides and share of the hour.

    A top-k report: zones are counted per hour with a partial aggregate, and
    only the (hour, zone) counts are ranked, ties to the smaller zone name.
    """
    rides = landed(spark, data_dir, FARE_FEED, columns=["pickup_ms", "pickup"])
    per_zone = tumble(rides, "pickup_ms", HOUR_MS, ["pickup"])
    per_hour = per_zone.groupBy("window_start").agg(F.sum("rides").alias("_hour_rides"))
    order = Window.partitionBy("window_start").orderBy(F.col("rides").desc(), F.col("pickup"))
    ranked = per_zone.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    return ranked.join(per_hour, "window_start").select(
        "window_start", "window_end", "rank", "pickup", "rides", (F.col("rides") / F.col("_hour_rides")).alias("share")
    )


def late_arrivals_per_partition(spark: SparkSession, data_dir: str, delay_ms: int = 1_000) -> DataFrame:
    """Per fare-topic partition and minute of arrival: valid rides, and those arriving over ``delay_ms`` after pickup.

    A ride that reaches the broker more than the watermark delay after its
    pickup risks being dropped by an event-time job; a partition whose share
    jumps points at a stalled producer or broker.
    """
    rides = landed(spark, data_dir, FARE_FEED, columns=["topic_partition", "arrival_ts", "pickup_ms"])
    lag = _lag()
    out = rides.groupBy("topic_partition", minute_start("arrival_ts").alias("minute_start")).agg(
        F.count(F.lit(1)).alias("rides"), F.count(F.when(lag > delay_ms, F.lit(1))).alias("late_rides")
    )
    return out.withColumn("late_share", F.col("late_rides") / F.col("rides"))
