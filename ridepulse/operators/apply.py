"""User code over the rows of one window: per key, or across all keys.

``apply_window`` hands a pandas function every row of one (window, keys)
group, through Arrow batches, and emits whatever rows it returns. A group is
processed by one task, so its rows must fit in that task's memory.

To keep a hot group (a busy zone, or a window across all keys) from landing
whole on one task, shrink it first, in one of two ways:

- ``pre_aggregate``: a Spark step (DataFrame to DataFrame) run on the windowed
  rows before grouping, typically a ``groupBy`` that Spark aggregates
  partially on the map side; ``fn`` then sees per-group summaries;
- ``partial``: a pandas step run on hash shards of each group, for code that
  needs raw rows; ``fn`` combines the shards' results.

``fn`` alone is the simple, single-phase form. With ``many_groups`` the
function receives several whole groups of a window at once (a group is never
split across calls) and handles them with vectorized pandas, which saves the
per-call cost when groups are small and many.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.timecols import window_end, window_start

PandasFn = Callable[[pd.DataFrame], pd.DataFrame]
SHARD = "_shard"
BUCKET = "_bucket"


def apply_window(
    rows: DataFrame,
    time_ms: str,
    size_ms: int,
    fn: PandasFn,
    schema: str,
    keys: Sequence[str] = (),
    partial: PandasFn | None = None,
    partial_schema: str | None = None,
    shards: int = 16,
    shard_by: str = "msg_id",
    pre_aggregate: Callable[[DataFrame], DataFrame] | None = None,
    key_buckets: int | None = None,
    many_groups: bool = False,
) -> DataFrame:
    """Run ``fn`` on all rows of each tumbling window of ``time_ms`` (and ``keys``).

    Groups carry ``window_start`` and ``window_end`` (epoch milliseconds) and
    the keys as columns. With ``partial``, rows are first split into ``shards``
    hash shards of ``shard_by`` per group; ``partial`` maps each shard to rows
    of ``partial_schema`` (which must include the group columns) and ``fn``
    combines them per group. ``pre_aggregate`` receives the rows with the
    window columns and must keep the group columns. ``key_buckets`` (default:
    eight per shuffle partition) is the number of Python calls; each runs
    ``fn`` on the whole groups hashed to it.
    """
    group = ["window_start", "window_end", *keys]
    spark = rows.sparkSession
    partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    windowed = rows.withColumn("window_start", window_start(time_ms, size_ms)).withColumn(
        "window_end", window_end("window_start", size_ms)
    )
    if pre_aggregate is not None:
        windowed = pre_aggregate(windowed)
    if partial is not None:
        if partial_schema is None:
            raise ValueError("partial needs partial_schema")
        sharded = windowed.withColumn(SHARD, F.pmod(F.xxhash64(shard_by), F.lit(shards)))
        windowed = _grouped(sharded, [*group, SHARD], partial, partial_schema, key_buckets, partitions, many_groups)
    return _grouped(windowed, group, fn, schema, key_buckets, partitions, many_groups)


def _grouped(df: DataFrame, group: Sequence[str], fn: PandasFn, schema: str,
             key_buckets: int | None, partitions: int, many_groups: bool = False) -> DataFrame:
    """``fn`` once per ``group``, with many groups sharing one Arrow round trip.

    Groups are placed in ``key_buckets`` hash buckets of their key (a group
    is never split); each bucket is one call into Python, where ``fn`` runs on
    each of its groups, or on all of them at once with ``many_groups``. An
    explicit partition count keeps the Python stage from being coalesced into
    a few tasks when the shuffled data is small.
    """
    buckets = F.pmod(F.xxhash64(*group), F.lit(key_buckets or partitions * 8))
    spread = df.withColumn(BUCKET, buckets).repartition(partitions, BUCKET)
    names = list(group)

    def per_bucket(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.drop(columns=[BUCKET])
        if many_groups:
            return fn(pdf)
        parts = [fn(part.reset_index(drop=True)) for _, part in pdf.groupby(names, sort=False, dropna=False)]
        return pd.concat(parts, ignore_index=True) if parts else pd.DataFrame()

    return spread.groupBy(BUCKET).applyInPandas(per_bucket, schema)
