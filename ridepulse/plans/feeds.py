"""Landing and data-quality jobs over the three raw feeds.

Landing types every record by its feed's layout, keeps one row per distinct
valid ``msg_id`` and quarantines the rest with the first reason they fail.
The quality jobs watch the raw feeds themselves: damaged records per partition
and minute, and lines delivered more than once.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.layouts import RIDE, is_valid
from ..functions.timecols import minute_start
from ..operators.ingest import FEED_META, rejects, to_line
from ..operators.names import spellings
from ..operators.repair import recovered
from ..sources.feeds import FARE_FEED, FEEDS, RIDE_FEED, TRIP_FEED, read_feed
from .common import LAYOUT_OF_FEED, landed


def _land(spark: SparkSession, data_dir: str, feed: str) -> DataFrame:
    return landed(spark, data_dir, feed).select(*FEED_META, *LAYOUT_OF_FEED[feed].names)


def land_trip_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed trips, one row per distinct valid msg_id."""
    return _land(spark, data_dir, TRIP_FEED)


def land_ride_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed rides, one row per distinct valid msg_id."""
    return _land(spark, data_dir, RIDE_FEED)


def land_fare_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed rides with fare, one row per distinct valid msg_id."""
    return _land(spark, data_dir, FARE_FEED)


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, frames)


def reject_bad_lines(spark: SparkSession, data_dir: str, keep_line: bool = False) -> DataFrame:
    """Every distinct record of the three feeds that fails its own layout, with the first reason."""
    return _union([
        rejects(read_feed(spark, data_dir, feed), LAYOUT_OF_FEED[feed], feed, keep_line=keep_line) for feed in FEEDS
    ])


def reject_rate_per_partition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per feed, broker partition and minute of arrival: records, rejected records and their share."""
    frames = []
    for feed in FEEDS:
        records = read_feed(spark, data_dir, feed)
        frames.append(records.select(
            F.lit(feed).alias("feed"), "topic_partition", minute_start("arrival_ts").alias("minute_start"), "msg_id",
            (~is_valid(F.col("line"), LAYOUT_OF_FEED[feed])).alias("rejected"),
        ).distinct())
    out = _union(frames).groupBy("feed", "topic_partition", "minute_start").agg(
        F.count(F.lit(1)).alias("records"), F.count(F.when(F.col("rejected"), F.lit(1))).alias("rejected")
    )
    return out.withColumn("reject_rate", F.col("rejected") / F.col("records"))


def duplicate_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines carried by more than one record, or landed more than once, per feed.

    Two aggregates: first per (line, msg_id), which folds landed copies and
    spreads a much-repeated line over many tasks; then per line over those
    partial rows.
    """
    frames = []
    for feed in FEEDS:
        raw = read_feed(spark, data_dir, feed).where(F.col("line").isNotNull() & (F.col("line") != ""))
        per_record = raw.groupBy("line", "msg_id").agg(
            F.count(F.lit(1)).alias("_rows"), F.min("arrival_ts").alias("_arrival")
        )
        per_line = per_record.groupBy("line").agg(
            F.min(F.struct("_arrival", "msg_id")).alias("_first"),
            F.count(F.lit(1)).alias("records"),
            F.sum("_rows").alias("landed_rows"),
        )
        frames.append(per_line.where((F.col("records") > 1) | (F.col("landed_rows") > 1)).select(
            F.lit(feed).alias("feed"), "line", F.col("_first.msg_id").alias("first_msg_id"), "records", "landed_rows"
        ))
    return _union(frames)


def export_ride_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid rides written back as canonical six-field lines; landing them again is the identity."""
    return landed(spark, data_dir, RIDE_FEED, columns=RIDE.names).select("msg_id", to_line(RIDE))


def recover_rejected_fares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rides from rejected lines of the fare topic whose damage can be undone, typed like the landed ones."""
    layout = LAYOUT_OF_FEED[FARE_FEED]
    return recovered(rejects(read_feed(spark, data_dir, FARE_FEED), layout, keep_line=True), layout)


def name_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drivers and locations that the three feeds spell in several ways, each with the spelling to merge it under."""
    uses = None
    for feed in (TRIP_FEED, RIDE_FEED, FARE_FEED):
        fields = [name for name in ("driver", "pickup", "dropoff") if name in LAYOUT_OF_FEED[feed].names]
        names = [F.struct(F.lit("driver" if name == "driver" else "location").alias("kind"), F.col(name).alias("spelling"))
                 for name in fields]
        rows = landed(spark, data_dir, feed, columns=fields).select(F.inline(F.array(*names)))
        uses = rows if uses is None else uses.unionByName(rows)
    return spellings(uses.groupBy("kind", "spelling").agg(F.count("*").alias("uses")))
