"""Intermediate tables in the cluster's shared folder."""

from __future__ import annotations

import sys
import uuid
from collections.abc import Callable, Iterable, Iterator
from types import ModuleType

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from ..session import checkpoint_root


def new_folder(spark: SparkSession, name: str) -> str:
    """A folder name never used before, under the shared checkpoint folder."""
    return f"{checkpoint_root(spark).rstrip('/')}/llm/{name}-{uuid.uuid4().hex}"


def keep(df: DataFrame, name: str, folder: str | None = None) -> DataFrame:
    """Write ``df`` once as Parquet in the shared folder, or a given new one, and read it back.

    Cuts the lineage: later steps, retries and lost executors read the files
    instead of repeating the work.
    """
    path = folder or new_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def discard(spark: SparkSession, folder: str) -> None:
    """Delete a folder that this run has made with ``keep`` and that nothing will read again."""
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)


def in_parts(batches: Iterable[pa.RecordBatch], rows: int = 500) -> Iterator[pa.RecordBatch]:
    """The rows of ``batches`` in smaller ones, so that results leave the worker before the next are made.

    Workers live on for other tasks, so what a batch no longer needs goes back to the system.
    """
    for batch in batches:
        for start in range(0, batch.num_rows, rows):
            yield batch.slice(start, rows)
        pa.default_memory_pool().release_unused()


def once_per_worker(key: str, make: Callable):
    """What ``make()`` returned the first time this process asked for ``key``.

    Functions are sent to the workers with each task, so what they keep
    between tasks lives in a module of the process.
    """
    held = sys.modules.setdefault("ridepulse_llm_held", ModuleType("ridepulse_llm_held")).__dict__
    if key not in held:
        held[key] = make()
    return held[key]
