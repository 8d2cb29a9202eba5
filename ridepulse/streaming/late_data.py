"""Keeping the records an event-time window job drops as late, in a side table.

A watermarked aggregate silently discards records whose window has already
closed. This ``foreachBatch`` writer runs beside the job on the same feed and
applies Spark's rule to each micro-batch, writing the records the job will
drop into a side table instead of losing them.

Spark filters late records of a micro-batch against the watermark the
previous batch started with: the largest event time of the batches before
the previous one, minus the delay. A record is dropped when the end of its
window is at or behind that watermark. The writer keeps a log of each
micro-batch's running largest event time (one row per batch) next to the
side table to know it. A replayed micro-batch overwrites its own rows in both, so the
side table is exactly once.

Rides with a time that no timestamp can hold belong to no window of the job;
they are kept in the side table as well.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.timecols import window_end, window_start
from ..sources.sinks import BATCH_COLUMN, path_exists, write_keyed_batch
from .windows import event_time

LOG_SCHEMA = "max_event_ms BIGINT"


def _logged_max(spark, log_path: str, batch_id: int) -> int | None:
    """The largest event time up to and including ``batch_id``, as logged by that batch."""
    if batch_id < 0:
        return None
    folder = os.path.join(log_path, f"{BATCH_COLUMN}={batch_id}")
    if not path_exists(spark, folder):
        return None
    row = spark.read.schema(LOG_SCHEMA).parquet(folder).first()
    return None if row is None else row["max_event_ms"]


def late_records_writer(time_ms: str, size_ms: int, delay_ms: int, side_path: str, log_path: str):
    """A ``foreachBatch`` function writing the records an event-time job drops as late to ``side_path``.

    ``time_ms`` is the event time in epoch milliseconds, ``size_ms`` the
    window size and ``delay_ms`` the watermark delay of the job it shadows.
    Each batch logs the largest event time seen up to it, so a batch reads
    two log entries however long the stream has run.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        seen = _logged_max(spark, log_path, batch_id - 2)
        watermark = F.lit(None if seen is None else seen - delay_ms).cast("bigint")
        start, placed = window_start(time_ms, size_ms), event_time(time_ms).isNotNull()
        late = batch.where(~placed | (window_end(start, size_ms) <= watermark))
        write_keyed_batch(late.withColumn("window_start", start).withColumn("watermark", watermark), batch_id, side_path)
        largest = batch.where(placed).agg(F.max(time_ms).cast("bigint").alias("m")).first()["m"]
        previous = _logged_max(spark, log_path, batch_id - 1)
        running = max((v for v in (previous, largest) if v is not None), default=None)
        log_row = spark.createDataFrame([(running,)], LOG_SCHEMA)
        log_row.write.mode("overwrite").parquet(os.path.join(log_path, f"{BATCH_COLUMN}={batch_id}"))

    return write
