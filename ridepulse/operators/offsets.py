"""Consumer-group positions on a broker topic, from the group's commit log and the landed feed.

A group commits ``next_offset`` per partition: the offset of the next record
it will read. After a stop, a group resumes at its latest commit made up to the
restart time; a group with no such commit starts at the newest record. Commits
can move backwards (a group rewound to a checkpoint); they still count.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# offsets per bucket (as a power of two) when counting the records left after a position
OFFSET_BUCKET_BITS = 16


def latest_commits(commits: DataFrame, at: Column) -> DataFrame:
    """Latest commit per (group, topic, partition) with ``commit_ts <= at``: largest time, then largest id."""
    latest = commits.where(F.col("commit_ts") <= at).groupBy("group_id", "topic", "topic_partition").agg(
        F.max(F.struct("commit_ts", "commit_id", "next_offset")).alias("_last")
    )
    return latest.select("group_id", "topic", "topic_partition", F.col("_last.next_offset").alias("committed_offset"))


def partition_positions(records: DataFrame, at: Column) -> DataFrame:
    """Per (topic, partition): smallest offset, and one past the largest offset appended by ``at``."""
    appended = F.when(F.col("arrival_ts") <= at, F.col("msg_offset"))
    return records.groupBy("topic", "topic_partition").agg(
        F.min("msg_offset").alias("first_offset"), (F.max(appended) + F.lit(1)).alias("end_offset")
    )


def records_from(records: DataFrame, positions: DataFrame, offset_col: str, keys: list[str]) -> DataFrame:
    """Distinct records at or after ``positions[offset_col]`` in the same (topic, partition).

    Exact without pairing every record with every position: offsets are
    grouped into buckets of ``2 ** OFFSET_BUCKET_BITS``; buckets wholly after a position
    are counted from a per-bucket tally, and only the records of the bucket the
    position falls in are compared one by one (an equi-join on that bucket).
    """
    # what every position has passed is dropped first; one row per broker partition is small enough to broadcast
    least = positions.groupBy("topic", "topic_partition").agg(F.min(offset_col).alias("_least"))
    unread = records.join(F.broadcast(least), ["topic", "topic_partition"]).where(F.col("msg_offset") >= F.col("_least"))
    distinct = unread.select("topic", "topic_partition", "msg_offset", "msg_id").distinct()
    distinct = distinct.withColumn("_bucket", F.shiftright("msg_offset", OFFSET_BUCKET_BITS))
    tally = distinct.groupBy("topic", "topic_partition", "_bucket").agg(F.count(F.lit(1)).alias("_n"))
    pos = positions.select(*keys, "topic", "topic_partition", F.col(offset_col).alias("_from")).withColumn(
        "_bucket", F.shiftright("_from", OFFSET_BUCKET_BITS)
    )
    later = pos.join(tally.withColumnRenamed("_bucket", "_later"), ["topic", "topic_partition"]).where(
        F.col("_later") > F.col("_bucket")
    )
    whole = later.groupBy(*keys).agg(F.sum("_n").alias("_whole"))
    edge = (
        pos.join(distinct, ["topic", "topic_partition", "_bucket"])
        .where(F.col("msg_offset") >= F.col("_from"))
        .groupBy(*keys).agg(F.count(F.lit(1)).alias("_edge"))
    )
    counted = pos.select(*keys).join(whole, keys, "left").join(edge, keys, "left")
    return counted.select(*keys, (F.coalesce("_whole", F.lit(0)) + F.coalesce("_edge", F.lit(0))).alias("pending_records"))


def resume_positions(commits: DataFrame, records: DataFrame, at: Column) -> DataFrame:
    """Where each group resumes in each partition of its topic after a restart at ``at``, and what is left."""
    groups = commits.select("group_id", "topic").distinct()
    parts = partition_positions(records, at)
    pairs = groups.join(parts, "topic")
    committed = latest_commits(commits, at)
    joined = pairs.join(committed, ["group_id", "topic", "topic_partition"], "left")
    resume = joined.select(
        "group_id", "topic", "topic_partition",
        F.coalesce("committed_offset", "end_offset", "first_offset").alias("resume_offset"),
        F.col("committed_offset").isNotNull().alias("from_commit"),
    )
    keys = ["group_id", "topic_partition"]
    pending = records_from(records, resume, "resume_offset", keys)
    return resume.join(pending, keys, "left").select(
        "group_id", "topic", "topic_partition", "resume_offset", "from_commit",
        F.coalesce("pending_records", F.lit(0)).cast("bigint").alias("pending_records"),
    )


def consumer_lag(commits: DataFrame, records: DataFrame, at: Column) -> DataFrame:
    """Per group and partition with a commit by ``at``: records appended by ``at`` and not yet committed."""
    committed = latest_commits(commits, at)
    ends = partition_positions(records, at).select("topic", "topic_partition", "end_offset")
    joined = committed.join(ends, ["topic", "topic_partition"], "left")
    end = F.coalesce("end_offset", "committed_offset")
    return joined.select(
        "group_id", "topic", "topic_partition", "committed_offset", end.alias("end_offset"),
        (end - F.col("committed_offset")).alias("lag"),
    )


def reread_ranges(commits: DataFrame) -> DataFrame:
    """(topic_partition, from_offset, to_offset, readings): offsets that a group read again, and how often.

    ``commits`` are one group's on one topic. A commit below the one before it
    sends the group back, so everything between the two is read once more.
    Overlapping steps back are cut into ranges that do not overlap.
    """
    in_order = Window.partitionBy("topic_partition").orderBy("commit_ts", "commit_id")
    steps = commits.withColumn("before", F.lag("next_offset").over(in_order)).where("next_offset < before")
    ends = F.explode(F.array(F.struct(F.col("next_offset").alias("at"), F.lit(1).alias("by")),
                             F.struct(F.col("before").alias("at"), F.lit(-1).alias("by"))))
    ends = steps.select("topic_partition", ends.alias("e")).groupBy("topic_partition", F.col("e.at").alias("from_offset")).agg(
        F.sum("e.by").alias("by"))
    by_offset = Window.partitionBy("topic_partition").orderBy("from_offset")
    ranges = ends.select("topic_partition", "from_offset", F.lead("from_offset").over(by_offset).alias("to_offset"),
                         F.sum("by").over(by_offset.rowsBetween(Window.unboundedPreceding, 0)).alias("readings"))
    return ranges.where("readings > 0")


def read_again(records: DataFrame, commits: DataFrame) -> DataFrame:
    """The ``records`` that a group read more than once, with their extra ``readings``.

    A range join by blocks of offsets: each record meets only the ranges that
    touch its block.
    """
    last = F.shiftright(F.col("to_offset") - 1, OFFSET_BUCKET_BITS)
    blocks = F.explode(F.sequence(F.shiftright("from_offset", OFFSET_BUCKET_BITS), last)).alias("_block")
    ranges = reread_ranges(commits).select("*", blocks)
    placed = records.withColumn("_block", F.shiftright("msg_offset", OFFSET_BUCKET_BITS))
    found = placed.join(ranges, ["topic_partition", "_block"]).where("msg_offset >= from_offset and msg_offset < to_offset")
    return found.select(*records.columns, "readings")
