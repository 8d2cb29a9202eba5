"""Replaying a recorded feed as a stream, in the order in which its records arrived."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from .feeds import FEED_SCHEMA


def stage_replay(feed: DataFrame, folder: str, files: int | None = None,
                 order: Sequence[str] = ("arrival_ts", "msg_id")) -> int:
    """Write ``feed`` into the new ``folder`` as files that follow one another in ``order``, by default in arrival time.

    A file source takes files by modification time, so the files get rising
    ones; the file system has to support setting them. Records that are equal in
    the first column of ``order`` share a file. Returns the number of files.
    """
    spark = feed.sparkSession
    files = files or int(spark.conf.get("spark.sql.shuffle.partitions"))
    feed.repartitionByRange(files, order[0]).sortWithinPartitions(*order).write.parquet(folder)
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    system = path.getFileSystem(spark._jsc.hadoopConfiguration())
    found = sorted((s.getPath() for s in system.listStatus(path) if s.getPath().getName().startswith("part-")),
                   key=lambda p: p.getName())
    for place, file in enumerate(found):
        system.setTimes(file, 1_000_000_000_000 + 1000 * place, -1)
    return len(found)


def read_replay(spark: SparkSession, folder: str, files: int, batches: int, schema: str | StructType = FEED_SCHEMA) -> DataFrame:
    """The staged feed as a stream that takes about ``batches`` micro-batches."""
    reader = spark.readStream.schema(schema).option("maxFilesPerTrigger", max(1, math.ceil(files / batches)))
    return reader.parquet(folder)
