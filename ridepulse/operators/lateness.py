"""Late-data rules of an event-time job, evaluated on a table.

A streaming event-time job keeps a watermark: the largest event time it has
seen so far minus a fixed delay. A record whose window already ended behind the
watermark is dropped; with allowed lateness, a closed window still takes
records for a while and re-emits corrected results.

Here the job's rule is modelled with a watermark after every record: ordering
records by ``(arrival_ts, msg_id)``, a record's watermark is the largest event
time among the records *before* it, minus the delay (null for the first). A
record is

- ``on_time`` if the watermark is null or ``watermark < window_end - 1``,
- ``late_allowed`` if not, but ``watermark < window_end - 1 + lateness``,
- ``dropped`` otherwise.

The running maximum is a global prefix scan in arrival order, computed as a
blocked scan so that no task receives more than its share of records:

1. records are counted per millisecond of arrival, and running sums of the
   counts cut the arrival order into blocks of about equal size, several for
   each task; the boundaries (one value per block) become constants of the
   plan, so every retry assigns the same blocks;
2. the largest event time per block is aggregated (partially, before its
   shuffle) into a table of one row per block, and an exclusive running
   maximum over that table gives each block the maximum over all earlier
   blocks; it is broadcast, one row for some ten thousand records or more;
3. the records are shuffled once, on their block, and a window function ordered
   by ``(arrival_ts, msg_id)`` inside each block adds the records of the same
   block that came earlier. Copies of a record share their arrival time, so
   they meet in the same block and de-duplicate there. The number of tasks
   grows with the records, so that what one task holds does not.

Blocks split any busy stretch of arrival time, down to a single millisecond:
only records that arrive in the very same one are always in one block.
Correctness does not depend on the boundaries; only the balance of the blocks
does.

A job that only asks which records are dropped needs no watermark per record.
All records of a window become late at the same point of the arrival order:
after the first record whose event time, minus the delay, reaches the window's
end. ``window_closings`` finds these points with plain aggregates, and
``classify`` compares each record with that of its window, so the records are
neither shuffled nor sorted.
"""

from __future__ import annotations

import math

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.timecols import HOUR_MS
from ..functions.timecols import window_start as window_start_of

ON_TIME = "on_time"
LATE_ALLOWED = "late_allowed"
DROPPED = "dropped"

BLOCKS_PER_PARTITION = 8  # enough that hashing blocks to shuffle partitions fills them evenly
TASK_RECORDS = 400_000  # records for one task to order, about
SPAN_WINDOWS = 4_096  # most windows for one task to order

_BLOCK = "_block"
_PRIOR = "_prior"
_BEFORE = Window.unboundedPreceding


def arrival_blocks(df: DataFrame, order_ts: str = "arrival_ts", blocks: int | None = None) -> list[float]:
    """Boundaries cutting ``order_ts`` into about ``blocks`` equal parts (epoch microseconds).

    Without ``blocks`` there are several for each shuffle partition and for
    every ``TASK_RECORDS`` records.
    Records are counted per millisecond, partially before the shuffle. The
    counts are summed up within each hour, which has a bounded number of
    milliseconds, and over the hours. The driver receives one value per block.
    """
    return _blocks_and_records(df, order_ts, blocks)[0]


def _blocks_and_records(df: DataFrame, order_ts: str, blocks: int | None) -> tuple[list[float], int]:
    """The boundaries of ``arrival_blocks`` and the number of records that they divide."""
    least = BLOCKS_PER_PARTITION * int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    counts = df.where(F.col(order_ts).isNotNull()).groupBy(F.unix_millis(order_ts).alias("ms")).agg(F.count(F.lit(1)).alias("n"))
    counts = counts.withColumn("hour", F.floor(F.col("ms") / HOUR_MS))
    hours = counts.groupBy("hour").agg(F.sum("n").alias("hour_n"))
    everything = Window.orderBy("hour").rowsBetween(_BEFORE, Window.unboundedFollowing)
    hours = hours.select("hour", F.sum("hour_n").over(everything).alias("total"),
                         (F.sum("hour_n").over(Window.orderBy("hour").rowsBetween(_BEFORE, 0)) - F.col("hour_n")).alias("earlier"))
    within = F.sum("n").over(Window.partitionBy("hour").orderBy("ms").rowsBetween(_BEFORE, 0)) - F.col("n")
    before = counts.withColumn("within", within).join(hours, "hour")
    number = F.lit(blocks) if blocks else F.greatest(F.lit(least), F.ceil(F.col("total") / TASK_RECORDS * BLOCKS_PER_PARTITION))
    block = F.floor((F.col("earlier") + F.col("within")) / F.col("total") * number)
    first = before.groupBy(block.alias("block")).agg(F.min("ms").alias("ms"), F.max("total").alias("total")).collect()
    return sorted(row.ms * 1000.0 for row in first if row.block > 0), max((row.total for row in first), default=0)


def prior_max(
    df: DataFrame,
    value: str,
    out: str = "prior_max",
    order_ts: str = "arrival_ts",
    tiebreak: str = "msg_id",
    dedup: bool = True,
    blocks: int | None = None,
    bounds_from: DataFrame | None = None,
) -> DataFrame:
    """Add ``out``: the largest ``value`` over rows strictly before each row in ``(order_ts, tiebreak)`` order.

    ``out`` is null for the first row. With ``dedup`` repeated rows are
    dropped first: a record landed twice repeats every column, including its
    ``order_ts``, so copies meet in the same block and the de-duplication
    costs no shuffle of its own. Select only the columns needed before
    calling. Computing the block boundaries runs one job when called; pass
    ``bounds_from``, any DataFrame with the same ``order_ts`` column (the raw
    feed, say), to take them from a cheaper scan. Boundaries only steer how
    evenly the blocks fill, never the result.
    """
    bounds, records = _blocks_and_records(bounds_from if bounds_from is not None else df, order_ts, blocks)
    if bounds:
        bucketizer = Bucketizer(splits=[-math.inf, *bounds, math.inf], inputCol="_us", outputCol=_BLOCK,
                                handleInvalid="keep")
        rows = bucketizer.transform(df.withColumn("_us", F.unix_micros(order_ts).cast("double")))
        rows = rows.withColumn(_BLOCK, F.col(_BLOCK).cast("int")).drop("_us")
    else:
        rows = df.withColumn(_BLOCK, F.lit(0))

    # step 2: largest value per block, then the running maximum over earlier blocks
    per_block = rows.groupBy(_BLOCK).agg(F.max(value).alias("_m"))
    earlier = Window.orderBy(_BLOCK).rowsBetween(_BEFORE, -1)
    prefix = per_block.select(_BLOCK, F.max("_m").over(earlier).alias(_PRIOR))

    # step 3: one shuffle of the records, on their block
    if records > TASK_RECORDS:  # a fixed number, as small partitions would be merged by their bytes
        tasks = max(math.ceil(records / TASK_RECORDS), df.sparkSession.sparkContext.defaultParallelism)
        rows = rows.repartition(tasks, _BLOCK)
    else:
        rows = rows.repartition(_BLOCK)
    if dedup:
        rows = rows.distinct()
    same_block = Window.partitionBy(_BLOCK).orderBy(order_ts, tiebreak).rowsBetween(_BEFORE, -1)
    rows = rows.withColumn("_within", F.max(value).over(same_block))
    rows = rows.join(F.broadcast(prefix), _BLOCK)
    return rows.withColumn(out, F.greatest(_PRIOR, "_within")).drop(_BLOCK, _PRIOR, "_within")


def with_watermark(
    rides: DataFrame,
    time_ms: str,
    delay_ms: int,
    out: str = "watermark",
    dedup: bool = True,
    bounds_from: DataFrame | None = None,
    seen: int | None = None,
) -> DataFrame:
    """Add the per-record watermark: the largest earlier ``time_ms`` minus ``delay_ms``.

    ``seen`` is the largest ``time_ms`` of records before all of ``rides``, if
    any. A watermark below the smallest 64-bit value is null, which like it
    closes no window.
    """
    scanned = prior_max(rides, time_ms, out="_prior_time", dedup=dedup, bounds_from=bounds_from)
    if seen is not None:
        scanned = scanned.withColumn("_prior_time", F.greatest("_prior_time", F.lit(seen).cast("bigint")))
    return scanned.withColumn(out, F.try_subtract("_prior_time", F.lit(delay_ms).cast("bigint"))).drop("_prior_time")


def lateness_status(watermark: Column, window_end: Column, lateness_ms: int) -> Column:
    """``on_time``, ``late_allowed`` or ``dropped`` for a record's watermark and window end."""
    close = window_end - F.lit(1)  # null for a window that ends beyond 64 bits, which no watermark reaches
    return (
        F.when(watermark.isNull() | window_end.isNull() | (watermark < close), F.lit(ON_TIME))
        .when(F.coalesce(F.try_subtract(watermark, F.lit(lateness_ms).cast("bigint")) < close, F.lit(True)), F.lit(LATE_ALLOWED))
        .otherwise(F.lit(DROPPED))
    )


def _end_of_window(time_ms: str, size_ms: int) -> Column:
    size = F.lit(size_ms).cast("bigint")
    return F.try_add(F.col(time_ms), size - F.pmod(F.col(time_ms), size))  # fits even where the start does not


def window_closings(rides: DataFrame, time_ms: str, size_ms: int, delay_ms: int) -> DataFrame:
    """Where in the arrival order each window closes: ``(window_end, closed_ts, closed_id)``.

    That is the first record, in ``(arrival_ts, msg_id)`` order, whose watermark
    has reached the end of the window. Windows that no record of theirs
    follows are left out, as nothing in them is late. ``rides`` is read three
    times; only one row per window is shuffled by each task.
    """
    mark = F.try_subtract(F.col(time_ms), F.lit(delay_ms).cast("bigint"))
    last_closed = F.coalesce(window_start_of(F.try_add(mark, F.lit(1)), size_ms), window_start_of(mark, size_ms))
    marks = rides.select(last_closed.alias("window_end"), F.col("arrival_ts").alias("ts"), "msg_id").where("window_end is not null")
    # the first arrival, then the smallest id in it: numbers aggregate without sorting, pairs of them do not
    first = marks.groupBy("window_end").agg(F.min("ts").alias("ts"))
    first = marks.join(F.broadcast(first), ["window_end", "ts"]).groupBy("window_end", "ts").agg(F.min("msg_id").alias("id"))
    own = rides.groupBy(_end_of_window(time_ms, size_ms).alias("window_end")).agg(F.max("arrival_ts").alias("latest"))
    windows = own.where("window_end is not null").join(first, "window_end", "full")
    windows = windows.withColumn("at", F.when(F.col("ts").isNotNull(), F.struct("ts", "id")))

    # what closes a window closes all before it: the smallest position over this and all later windows
    windows = windows.withColumn("span", F.floor(F.col("window_end") / (size_ms * SPAN_WINDOWS)))
    spans = windows.groupBy("span").agg(F.min("at").alias("at"))
    spans = spans.select("span", F.min("at").over(Window.orderBy(F.desc("span")).rowsBetween(_BEFORE, -1)).alias("beyond"))
    within = F.min("at").over(Window.partitionBy("span").orderBy(F.desc("window_end")).rowsBetween(_BEFORE, 0))
    closed = windows.withColumn("at", within).join(spans, "span").withColumn("at", F.least("at", "beyond"))
    return closed.where("latest >= at.ts").select("window_end", F.col("at.ts").alias("closed_ts"), F.col("at.id").alias("closed_id"))


def classify(
    rides: DataFrame,
    time_ms: str,
    size_ms: int,
    delay_ms: int,
    lateness_ms: int = 0,
    dedup: bool = True,
    bounds_from: DataFrame | None = None,
    seen: int | None = None,
    closings: DataFrame | None = None,
) -> DataFrame:
    """Each distinct record with ``window_start``, ``window_end``, ``watermark`` and ``status``.

    With ``closings``, the ``window_closings`` of the same rides, the status comes
    from these: there is no ``watermark`` column, copies stay unless ``dedup``
    is set, and no lateness can be allowed.
    """
    start, end = window_start_of(F.col(time_ms), size_ms), _end_of_window(time_ms, size_ms)
    if closings is not None:
        if lateness_ms:
            raise ValueError("closings tell on-time from dropped records only, so lateness_ms has to be 0")
        rides = rides.distinct() if dedup else rides
        marked = rides.withColumn("window_start", start).withColumn("window_end", end).join(F.broadcast(closings), "window_end", "left")
        late = (F.col("arrival_ts") > F.col("closed_ts")) | (
            (F.col("arrival_ts") == F.col("closed_ts")) & (F.col("msg_id") > F.col("closed_id")))
        before = F.try_subtract(F.lit(seen).cast("bigint"), F.lit(delay_ms).cast("bigint"))
        late = F.coalesce(late, F.lit(False)) | (lateness_status(before, F.col("window_end"), 0) == DROPPED)
        status = F.when(late, F.lit(DROPPED)).otherwise(F.lit(ON_TIME))
        return marked.select(*rides.columns, "window_start", "window_end", status.alias("status"))
    marked = with_watermark(rides, time_ms, delay_ms, dedup=dedup, bounds_from=bounds_from, seen=seen)
    marked = marked.withColumn("window_start", start).withColumn("window_end", end)
    return marked.withColumn("status", lateness_status(F.col("watermark"), F.col("window_end"), lateness_ms))


def counted(
    rides: DataFrame,
    time_ms: str,
    size_ms: int,
    delay_ms: int,
    lateness_ms: int = 0,
    bounds_from: DataFrame | None = None,
) -> DataFrame:
    """The records an event-time window job counts: on time, or late within the allowed lateness."""
    kept = [ON_TIME] if lateness_ms == 0 else [ON_TIME, LATE_ALLOWED]
    marked = classify(rides, time_ms, size_ms, delay_ms, lateness_ms, bounds_from=bounds_from)
    return marked.where(F.col("status").isin(kept))
