"""Continuous landing of a feed: typed table, quarantine table, exactly once.

Each micro-batch is validated against the feed's layout. Valid records are
upserted by ``msg_id`` into the typed table; invalid ones go to the quarantine
table with their reason and raw line. Both tables are partitioned by broker
partition and block of offsets, and a record delivered again keeps its
partition and offset, so the upsert only compares the batch with the offset
blocks it touches: work in proportion to the batch, never to the table.

The streaming query keeps its source position in its checkpoint. After a stop,
it resumes where it left off; a micro-batch that was cut short is replayed,
and the upsert turns the replay into a no-op for records already written.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.layouts import Layout
from ..operators.ingest import rejects, valid_records
from ..operators.repair import recovered, unrecovered
from ..sources.sinks import path_exists

OFFSET_BLOCK = "offset_block"
# offsets per block of the landed tables, as a power of two
OFFSET_BLOCK_BITS = 20
PARTITION_COLUMNS = ["topic_partition", OFFSET_BLOCK]


def _with_block(df: DataFrame) -> DataFrame:
    return df.withColumn(OFFSET_BLOCK, F.shiftright("msg_offset", OFFSET_BLOCK_BITS))


def upsert_new_records(batch: DataFrame, path: str) -> None:
    """Append the rows of ``batch`` whose ``msg_id`` is not yet in the table at ``path``.

    The table is joined on its partition columns, so that Spark reads only the
    (broker partition, offset block) pairs present in the batch, however many
    a backlog touches.
    """
    batch = _with_block(batch).distinct()
    if path_exists(batch.sparkSession, path):
        touched = batch.select(*PARTITION_COLUMNS).distinct()
        # the table has the batch's own schema; giving it also reads a table
        # that so far holds only empty batches
        existing = batch.sparkSession.read.schema(batch.schema).parquet(path).select(
            "msg_id", *PARTITION_COLUMNS
        ).join(touched, PARTITION_COLUMNS, "left_semi")
        batch = batch.join(existing, ["msg_id", *PARTITION_COLUMNS], "left_anti")
    batch.write.mode("append").partitionBy(*PARTITION_COLUMNS).parquet(path)


def landing_batch_writer(layout: Layout, table_path: str, quarantine_path: str, feed_name: str | None = None):
    """A ``foreachBatch`` function landing one micro-batch of raw feed records."""

    def write(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            upsert_new_records(valid_records(batch, layout), table_path)
            bad = rejects(batch, layout, feed_name, keep_line=True)
            upsert_new_records(bad, quarantine_path)
        finally:
            batch.unpersist()

    return write


def land_stream(
    feed_stream: DataFrame,
    layout: Layout,
    out_dir: str,
    checkpoint: str,
    feed_name: str | None = None,
    trigger: dict | None = None,
):
    """Start landing ``feed_stream`` into ``out_dir/rides`` and ``out_dir/quarantine``.

    ``trigger`` is passed to ``DataStreamWriter.trigger`` (for example
    ``{"availableNow": True}`` to land what is there and stop, or
    ``{"processingTime": "10 seconds"}``).
    """
    writer = feed_stream.writeStream.foreachBatch(
        landing_batch_writer(layout, os.path.join(out_dir, "rides"), os.path.join(out_dir, "quarantine"), feed_name)
    ).option("checkpointLocation", checkpoint)
    if trigger:
        writer = writer.trigger(**trigger)
    return writer.start()


def recover_quarantined(spark: SparkSession, out_dir: str, layout: Layout) -> DataFrame:
    """Add what can be recovered from ``out_dir/quarantine`` to ``out_dir/rides``.

    Running it again adds nothing. Returns the records that stay in
    quarantine, with their reasons; the quarantine table itself is not changed.
    """
    rejected = spark.read.parquet(os.path.join(out_dir, "quarantine"))
    upsert_new_records(recovered(rejected, layout), os.path.join(out_dir, "rides"))
    return unrecovered(rejected, layout)
