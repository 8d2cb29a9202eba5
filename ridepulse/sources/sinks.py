"""Sinks: console output, text lines, and keyed tables that take corrections.

A keyed table stores every micro-batch's rows under their batch id and reads
back the latest row per key. A replayed micro-batch (after a failure)
overwrites its own folder, so the table is exactly-once without any
transactional table format; readers see the newest value of each key, which is
an upsert.
"""

from __future__ import annotations

import os
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

BATCH_COLUMN = "batch_id"


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists, on whatever file system it names."""
    jpath = spark._jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark._jsc.hadoopConfiguration()).exists(jpath)


def remove_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder that the running job has made itself and that nothing will read again."""
    jpath = spark._jvm.org.apache.hadoop.fs.Path(path)
    jpath.getFileSystem(spark._jsc.hadoopConfiguration()).delete(jpath, True)


def to_console(df: DataFrame, checkpoint: str, output_mode: str = "append", trigger: dict | None = None):
    """Print a stream's results to standard output, for watching a job by eye."""
    writer = df.writeStream.format("console").outputMode(output_mode).option("truncate", "false")
    writer = writer.option("checkpointLocation", checkpoint)
    if trigger:
        writer = writer.trigger(**trigger)
    return writer.start()


def write_text(lines: DataFrame, path: str) -> None:
    """Write a one-column DataFrame of strings as text files into ``path``, replacing earlier output."""
    lines.write.mode("overwrite").text(path)


def write_keyed_batch(batch: DataFrame, batch_id: int, path: str) -> None:
    """Store one micro-batch of a keyed table; rerunning the same batch replaces it."""
    batch.write.mode("overwrite").parquet(os.path.join(path, f"{BATCH_COLUMN}={batch_id}"))


def keyed_table_writer(path: str):
    """A ``foreachBatch`` function that upserts each micro-batch into the keyed table at ``path``."""

    def write(batch: DataFrame, batch_id: int) -> None:
        write_keyed_batch(batch, batch_id, path)

    return write


def read_keyed_table(spark: SparkSession, path: str, keys: Sequence[str]) -> DataFrame:
    """The latest row of every key: the upserted state of the table.

    The pick is an aggregate over ``(batch_id, row)``, which combines partially
    before its shuffle.
    """
    stored = spark.read.parquet(path)
    values = [c for c in stored.columns if c not in (*keys, BATCH_COLUMN)]
    latest = stored.groupBy(*keys).agg(F.max(F.struct(BATCH_COLUMN, *values)).alias("_latest"))
    return latest.select(*keys, *[F.col(f"_latest.{c}").alias(c) for c in values])


def read_keyed_history(spark: SparkSession, path: str) -> DataFrame:
    """Every stored row with its batch id: the sequence of emitted results and corrections."""
    return spark.read.parquet(path)
