"""Tumbling-window aggregates, arg-max and ranking over ride tables.

Every windowed result starts with ``window_start, window_end`` in epoch
milliseconds. The time column is a parameter: a ride's own event time (pickup,
drop-off) gives event-time windows, ``arrival_ms`` gives the arrival-time
windows that stand in for processing time.

Aggregates group on ``window_start`` plus the keys and derive ``window_end``
afterwards, so the shuffle carries one key column less. All of them are
declarative ``groupBy`` aggregates: Spark aggregates partially before the
shuffle, so a hot key (an airfield zone, a fleet account) reaches the final
reducer as one partial row per map task, not as its raw rides.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.window import WindowSpec

from ..functions.timecols import epoch_ms, window_end, window_start

BAND = 65_536  # most distinct values of a window that are put in order by one task


def with_arrival_ms(df: DataFrame, ts: str = "arrival_ts", name: str = "arrival_ms") -> DataFrame:
    return df.withColumn(name, epoch_ms(ts))


def assign_window(df: DataFrame, time_ms: str | Column, size_ms: int) -> DataFrame:
    """Add ``window_start`` and ``window_end`` of the tumbling window holding ``time_ms``."""
    t = F.col(time_ms) if isinstance(time_ms, str) else time_ms
    return df.withColumn("window_start", window_start(t, size_ms)).withColumn(
        "window_end", window_end("window_start", size_ms)
    )


def tumble(
    df: DataFrame,
    time_ms: str | Column,
    size_ms: int,
    keys: Sequence[str | Column] = (),
    aggs: Sequence[Column] = (),
) -> DataFrame:
    """Aggregate ``df`` per tumbling window of ``size_ms`` and ``keys``.

    Keys are column names or computed columns (give them an alias). Empty
    windows produce no row. With no ``aggs`` the result counts rows as
    ``rides``.
    """
    t = F.col(time_ms) if isinstance(time_ms, str) else time_ms
    aggs = list(aggs) or [F.count(F.lit(1)).alias("rides")]
    out = df.groupBy(window_start(t, size_ms).alias("window_start"), *keys).agg(*aggs)
    rest = [c for c in out.columns if c != "window_start"]
    return out.select("window_start", window_end("window_start", size_ms).alias("window_end"), *rest)


def top_per_window(
    totals: DataFrame,
    value: str = "total_fare",
    name: str = "driver",
    by: Sequence[str] = ("window_start", "window_end"),
) -> DataFrame:
    """The row with the largest ``value`` per window, ties to the smallest ``name``.

    Names compare in Unicode code point order (Spark compares UTF-8 bytes,
    which is the same order). The pick is an aggregate, ``min`` over
    ``(-value, name)``, so it combines partially before its shuffle: no task
    ever holds all of a window's rows.
    """
    best = F.min(F.struct((-F.col(value)).alias("neg"), F.col(name).alias("name"))).alias("best")
    picked = totals.groupBy(*by).agg(best)
    return picked.select(*by, F.col("best.name").alias(name), (-F.col("best.neg")).alias(value))


def rank_per_window(
    totals: DataFrame,
    value: str = "total_fare",
    name: str = "driver",
    by: Sequence[str] = ("window_start", "window_end"),
    rank: str = "rank",
) -> DataFrame:
    """Position of each row within its window: ``value`` descending, then ``name`` ascending.

    Ranks are dense positions 1, 2, 3 ... with no shared rank. Rows of a
    window are first counted per distinct ``value``, and these counts are summed
    up within bands of ``BAND`` consecutive values and over the bands. That says
    how many rows come before each value; only rows that tie are sorted
    together, by name. So no task receives all rows, or all distinct values, of
    a window. ``value`` may not be null.
    """
    def before(*group: str) -> WindowSpec:
        return Window.partitionBy(*by, *group).rowsBetween(Window.unboundedPreceding, -1)

    counts = totals.groupBy(*by, value).agg(F.count(F.lit(1)).alias("_rows")).withColumn("_band", F.floor(F.col(value) / BAND))
    bands = counts.groupBy(*by, "_band").agg(F.sum("_rows").alias("_rows"))
    bands = bands.select(*by, "_band", F.sum("_rows").over(before().orderBy(F.desc("_band"))).alias("_above"))
    places = counts.withColumn("_inside", F.sum("_rows").over(before("_band").orderBy(F.desc(value)))).join(bands, [*by, "_band"])
    places = places.select(*by, value, (F.coalesce("_above", F.lit(0)) + F.coalesce("_inside", F.lit(0))).alias("_before"))
    among_ties = F.row_number().over(Window.partitionBy(*by, value).orderBy(name))
    ranked = totals.join(places, [*by, value]).withColumn(rank, (F.col("_before") + among_ties).cast("int"))
    return ranked.select(*totals.columns, rank)


def first_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    fields: Sequence[str],
) -> DataFrame:
    """Per group, the ``fields`` of the row that is smallest in ``order``.

    An aggregate (``min`` over a struct whose leading members are the order
    columns), so it also combines partially before the shuffle.
    """
    packed = F.struct(*[F.col(c).alias(f"_o{i}") for i, c in enumerate(order)],
                      *[F.col(c).alias(c) for c in fields])
    first = df.groupBy(*keys).agg(F.min(packed).alias("_first"))
    return first.select(*keys, *[F.col(f"_first.{c}").alias(c) for c in fields])
