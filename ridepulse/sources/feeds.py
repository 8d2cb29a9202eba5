"""Readers for the landed broker feeds and the consumer-group commit log.

A feed table holds one row per broker record as it was landed: ``msg_id``,
``topic_partition``, ``msg_offset``, ``arrival_ts`` (the broker append time,
standing in for processing time) and the raw ``line``. The same record landed
twice repeats its ``msg_id`` with identical values.

Tables are read with a fixed schema, never inferred, so that a stream and a
bounded replay of the same feed see the same columns.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

FEED_SCHEMA = "msg_id BIGINT, topic_partition INT, msg_offset BIGINT, arrival_ts TIMESTAMP, line STRING"

COMMIT_SCHEMA = (
    "commit_id BIGINT, group_id STRING, topic STRING, topic_partition INT, "
    "next_offset BIGINT, commit_ts TIMESTAMP, metadata STRING"
)

TRIP_FEED = "trip_feed"
RIDE_FEED = "ride_feed"
FARE_FEED = "fare_feed"
FEEDS = (TRIP_FEED, RIDE_FEED, FARE_FEED)
GROUP_COMMITS = "group_commits"

# broker topic of each feed table
TOPIC_OF_FEED = {TRIP_FEED: "trip-events", RIDE_FEED: "ride-events", FARE_FEED: "fare-events"}
FEED_OF_TOPIC = {topic: feed for feed, topic in TOPIC_OF_FEED.items()}


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def read_feed(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """A feed as a bounded table with the fixed feed schema."""
    return spark.read.schema(FEED_SCHEMA).parquet(table_path(data_dir, name))


def read_commits(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.schema(COMMIT_SCHEMA).parquet(table_path(data_dir, GROUP_COMMITS))


def read_feed_stream(spark: SparkSession, data_dir: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A feed as an unbounded stream of landed files.

    The file source needs a directory, so files are selected with a glob
    filter on the feed's name inside ``data_dir``.
    """
    reader = spark.readStream.schema(FEED_SCHEMA).option("pathGlobFilter", f"{name}*.parquet")
    if max_files_per_trigger is not None:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(data_dir)


def read_landed_stream(spark: SparkSession, landed_dir: str, layout_ddl: str) -> DataFrame:
    """Follow a landed (typed, de-duplicated) table as a stream, for window jobs downstream of landing."""
    schema = "msg_id BIGINT, topic_partition INT, msg_offset BIGINT, arrival_ts TIMESTAMP, " + layout_ddl
    return spark.readStream.schema(schema + ", offset_block BIGINT").parquet(landed_dir)


def read_topic(
    spark: SparkSession,
    bootstrap_servers: str,
    topic: str,
    starting_offsets: str | None = None,
    stream: bool = True,
) -> DataFrame:
    """Follow a broker topic and shape its records like a landed feed.

    A stream resumes from its checkpoint, and without one starts at the newest
    record, or with ``starting_offsets="earliest"`` replays the whole topic.
    With ``stream=False`` the topic is read from its start as a bounded table. Needs the Kafka
    connector on the classpath.
    """
    reader = spark.readStream if stream else spark.read
    raw = (
        reader.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("subscribe", topic)
        .option("startingOffsets", starting_offsets or ("latest" if stream else "earliest"))
        .load()
    )
    return raw.selectExpr(
        "shiftleft(CAST(partition AS BIGINT), 44) + offset AS msg_id",  # unique in the topic, in offset order
        "partition AS topic_partition",
        "offset AS msg_offset",
        "timestamp AS arrival_ts",
        "CAST(value AS STRING) AS line",
    )
