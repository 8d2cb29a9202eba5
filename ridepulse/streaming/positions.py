"""Starting a stream where a consumer group left off.

A streaming query keeps its own source offsets in its checkpoint and resumes
from them after a restart. A new query that takes over from a consumer group
starts instead from the group's latest committed position in each partition
(``operators.offsets``): as Kafka ``startingOffsets`` for a broker topic, or as
a filter on ``msg_offset`` for a replay of landed feed files.
"""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..operators.offsets import resume_positions


def group_positions(commits: DataFrame, records: DataFrame, group_id: str, at: Column) -> DataFrame:
    """Per partition of the group's topic: where the group resumes after a restart at ``at``.

    One row per partition, so it is small whatever the volume of records.
    """
    group_commits = commits.where(F.col("group_id") == group_id)
    return resume_positions(group_commits, records, at).select("topic", "topic_partition", "resume_offset")


def kafka_starting_offsets(positions: DataFrame) -> str:
    """``startingOffsets`` JSON for the Kafka source, from per-partition resume offsets.

    Collects one row per partition of the topic, a size fixed by the topic's
    partition count.
    """
    offsets: dict[str, dict[str, int]] = {}
    for row in positions.collect():
        offsets.setdefault(row["topic"], {})[str(row["topic_partition"])] = int(row["resume_offset"])
    return json.dumps(offsets)


def from_positions(feed_stream: DataFrame, positions: DataFrame) -> DataFrame:
    """Keep the records of a feed stream at or after each partition's resume offset.

    A partition without a stored position, new or never committed, is read from its start.

    A stream-static join against the per-partition positions (one row per
    partition), so every micro-batch is filtered without state.
    """
    starts = F.broadcast(positions.select("topic_partition", "resume_offset"))
    joined = feed_stream.join(starts, "topic_partition", "left")
    return joined.where(F.col("resume_offset").isNull() | (F.col("msg_offset") >= F.col("resume_offset"))).drop("resume_offset")
