"""Event-time and arrival-time window jobs as Structured Streaming queries.

The stream form of the window jobs: parse each micro-batch, put a watermark on
the event time, and aggregate per tumbling window. In append mode a window is
emitted once, when the watermark passes its end; in update mode every
micro-batch emits the windows it changed, so early partial values appear as
rides arrive and late rides within the delay correct them.

Spark keeps the watermark per micro-batch, not per record: the watermark used
while a batch runs is the largest event time of the earlier batches minus the
delay, and a window closes once the watermark reaches its end. The table jobs
(``ridepulse.plans``) evaluate the per-record rule exactly; on a stream the
two differ only for records that arrive in the same micro-batch as the record
that moves the watermark past their window.

A window is kept as Spark's ``window`` struct between chained aggregates and
only flattened to ``window_start, window_end`` (epoch milliseconds) at the end.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.layouts import Layout
from ..operators.ingest import valid_records, with_route
from ..operators.windows import rank_per_window, top_per_window, with_arrival_ms
from ..sources.sinks import BATCH_COLUMN, write_keyed_batch

# timestamps hold 64-bit microseconds; a day is left for the end of the window
_MAX_TIMESTAMP_MS = (2**63 - 1) // 1000 - 86_400_000

# how far a broker partition may lag behind the fastest one before its records miss their arrival window
ARRIVAL_DELAY_MS = 120_000


def parse_stream(feed_stream: DataFrame, layout: Layout, columns: Sequence[str] | None = None) -> DataFrame:
    """Valid records of a feed stream with the needed columns; invalid lines are skipped, never fatal.

    Invalid lines are quarantined by the landing stream; a window job reading
    the raw topic only needs to pass over them.
    """
    rows = valid_records(feed_stream, layout)
    if columns is not None:
        rows = rows.select("msg_id", *[c for c in columns if c != "msg_id"])
    return rows


def event_time(ms: str | Column) -> Column:
    """Timestamp of an epoch-millisecond column; values that no timestamp can hold become null instead of failing.

    Spark's windows pass over such rides; ``late_data`` keeps them in its side table.
    """
    t = F.col(ms) if isinstance(ms, str) else ms
    return F.when(t.between(-_MAX_TIMESTAMP_MS, _MAX_TIMESTAMP_MS), F.timestamp_millis(t))


def flatten_window(df: DataFrame, window_col: str = "window") -> DataFrame:
    """Replace Spark's ``window`` struct by ``window_start, window_end`` in epoch milliseconds."""
    rest = [c for c in df.columns if c != window_col]
    return df.select(
        F.unix_millis(F.col(f"{window_col}.start")).alias("window_start"),
        F.unix_millis(F.col(f"{window_col}.end")).alias("window_end"),
        *rest,
    )


def windowed(
    rows: DataFrame,
    time_ms: str,
    size_ms: int,
    keys: Sequence[str] = (),
    aggs: Sequence[Column] = (),
    delay_ms: int | None = None,
) -> DataFrame:
    """Aggregate a stream per tumbling window of ``time_ms`` and ``keys``.

    With ``delay_ms`` the window is on event time with a watermark of that
    delay; the result keeps the ``window`` struct. Rows should come from the
    landed stream, which has already folded landed copies: a de-duplication
    here would drop rows behind the watermark even while their window is open.
    """
    rows = rows.withColumn("_event_ts", event_time(time_ms))
    if delay_ms is not None:
        rows = rows.withWatermark("_event_ts", f"{delay_ms} milliseconds")
    return _per_window(rows, size_ms, keys, aggs)


def _per_window(rows: DataFrame, size_ms: int, keys: Sequence[str], aggs: Sequence[Column]) -> DataFrame:
    aggs = list(aggs) or [F.count(F.lit(1)).alias("rides")]
    return rows.groupBy(F.window("_event_ts", f"{size_ms} milliseconds").alias("window"), *keys).agg(*aggs)


def arrival_windowed(
    rows: DataFrame,
    size_ms: int,
    keys: Sequence[str] = (),
    aggs: Sequence[Column] = (),
    delay_ms: int = ARRIVAL_DELAY_MS,
    partitions: Sequence[int] = (),
) -> DataFrame:
    """Aggregate a stream per tumbling window of arrival time (the stand-in for processing time).

    Arrival times only grow within a broker partition. Name all ``partitions``
    of the topic and no ride is lost, however far one lags: each is followed
    with a watermark of its own, and Spark closes a window when the slowest has
    passed it. A partition that sends nothing holds windows open. The stream is
    read once per partition, which costs little for a landed table, since its
    folders are split by partition.

    Without ``partitions`` one watermark follows the fastest of them, and
    records that lag more than ``delay_ms`` behind it are lost.
    """
    rows = with_arrival_ms(rows)
    if not partitions:
        return windowed(rows, "arrival_ms", size_ms, keys, aggs, delay_ms)
    rows = rows.withColumn("_event_ts", event_time("arrival_ms"))
    followed = [rows.where(F.col("topic_partition") == p).withWatermark("_event_ts", "0 milliseconds") for p in partitions]
    return _per_window(reduce(DataFrame.unionByName, followed), size_ms, keys, aggs)


def top_per_window_stream(totals: DataFrame, value: str = "total_fare", name: str = "driver") -> DataFrame:
    """Second stage of the top-earner stream: the best total per window, ties to the smallest name.

    Chained after a windowed aggregate in append mode; groups on the
    ``window`` struct so the watermark carries through.
    """
    best = F.min(F.struct((-F.col(value)).alias("neg"), F.col(name).alias("name"))).alias("best")
    picked = totals.groupBy("window").agg(best)
    return picked.select("window", F.col("best.name").alias(name), (-F.col("best.neg")).alias(value))


def top_driver_stream(fares: DataFrame, time_ms: str = "pickup_ms", size_ms: int = 10_000,
                      delay_ms: int = 1_000) -> DataFrame:
    """The event-time top earner: fare totals per driver and window, then the best of each window."""
    totals = windowed(fares, time_ms, size_ms, ["driver"], [F.sum("fare").alias("total_fare")], delay_ms)
    return flatten_window(top_per_window_stream(totals))


def two_stage_top_driver_stream(fares: DataFrame, size_ms: int = 5_000, delay_ms: int = ARRIVAL_DELAY_MS,
                                partitions: Sequence[int] = ()) -> DataFrame:
    """The two-stage job: per-driver totals per arrival window, then the best total of each window."""
    totals = arrival_windowed(fares, size_ms, ["driver"], [F.sum("fare").alias("total_fare")], delay_ms, partitions)
    return flatten_window(top_per_window_stream(totals))


def total_rides_stream(trips: DataFrame, size_ms: int = 10_000, delay_ms: int = ARRIVAL_DELAY_MS,
                       partitions: Sequence[int] = ()) -> DataFrame:
    """Trips per arrival window, with the fields of the window's first trip (earliest arrival, then smallest msg_id)."""
    first = F.min(F.struct("arrival_ts", "msg_id", "event_ms", "pickup", "dropoff")).alias("first")
    totals = arrival_windowed(trips, size_ms, aggs=[F.count(F.lit(1)).alias("rides"), first], delay_ms=delay_ms,
                              partitions=partitions)
    return flatten_window(totals.select("window", "first.event_ms", "first.pickup", "first.dropoff", "rides"))


def route_counts_stream(trips: DataFrame, size_ms: int = 10_000, delay_ms: int = ARRIVAL_DELAY_MS,
                        partitions: Sequence[int] = ()) -> DataFrame:
    """Trips per concatenated route per arrival window."""
    return flatten_window(arrival_windowed(with_route(trips), size_ms, ["route"], delay_ms=delay_ms, partitions=partitions))


def event_route_counts_stream(trips: DataFrame, size_ms: int = 10_000, delay_ms: int = 2_000) -> DataFrame:
    """Trips per concatenated route per event-time window; trips behind the watermark are dropped."""
    return flatten_window(windowed(with_route(trips), "event_ms", size_ms, ["route"], delay_ms=delay_ms))


def pickup_counts_stream(rides: DataFrame, delay_ms: int = 2_000, lateness_ms: int = 0) -> DataFrame:
    """Pickups per location per 10-second pickup-time window.

    Allowed lateness has no separate switch in Spark: it is the watermark delay
    widened by the lateness. Run in update mode into a keyed table, the table
    then holds corrected counts for rides up to the lateness behind.
    """
    return flatten_window(windowed(rides, "pickup_ms", 10_000, ["pickup"], delay_ms=delay_ms + lateness_ms))


def driver_totals_stream(fares: DataFrame, time_ms: str = "pickup_ms", size_ms: int = 10_000,
                         delay_ms: int = 1_000) -> DataFrame:
    """Fare total per driver and window, flattened: final totals in append mode, running ones in update mode."""
    totals = windowed(fares, time_ms, size_ms, ["driver"], [F.sum("fare").alias("total_fare")], delay_ms)
    return flatten_window(totals)


def leaderboard_batch_writer(path: str):
    """A ``foreachBatch`` function ranking the drivers of the windows a micro-batch closed.

    In append mode a window's per-driver totals all arrive in the micro-batch
    that closes it, so each batch is ranked on its own with a batch window
    function (ranking is not available on a stream) and upserted into the
    keyed table at ``path``, keyed by (window, driver).
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()  # ranking reads it twice
        ranked = rank_per_window(batch).select("window_start", "window_end", "rank", "driver", "total_fare")
        write_keyed_batch(ranked, batch_id, path)
        batch.unpersist()

    return write


def two_stage_emission_stream(fares: DataFrame, size_ms: int = 5_000, delay_ms: int = ARRIVAL_DELAY_MS,
                              partitions: Sequence[int] = ()) -> DataFrame:
    """The two-stage job labelled by the window in which first-stage totals reach the second stage.

    First-stage totals are emitted when their arrival window ends, so they
    belong to the second-stage window that starts there. The second stage
    windows the first stage's own event time (``window_time``, one microsecond
    before the end), which keeps the watermark, on a grid shifted by one
    microsecond short of the size, so that moment opens the next window.
    """
    totals = arrival_windowed(fares, size_ms, ["driver"], [F.sum("fare").alias("total_fare")], delay_ms, partitions)
    shift = f"{size_ms * 1000 - 1} microseconds"
    best = F.min(F.struct((-F.col("total_fare")).alias("neg"), F.col("driver").alias("name"))).alias("best")
    picked = totals.groupBy(F.window(F.window_time("window"), f"{size_ms} milliseconds", startTime=shift)
                            .alias("emit")).agg(best)
    start = F.unix_micros(F.col("emit.start")) + F.lit(1)
    return picked.select(
        F.floor(start / 1000).cast("bigint").alias("window_start"),
        (F.floor(start / 1000).cast("bigint") + F.lit(size_ms)).alias("window_end"),
        F.col("best.name").alias("driver"),
        (-F.col("best.neg")).alias("total_fare"),
    )


def first_fare_stream(fares: DataFrame, size_ms: int = 10_000, delay_ms: int = 1_000) -> DataFrame:
    """Each driver's first fare per pickup-time window: smallest arrival time, then smallest msg_id.

    An aggregate (``min`` over a struct led by the order columns), so its
    state is one row per (window, driver).
    """
    first = F.min(F.struct("arrival_ts", "msg_id", "fare")).alias("first")
    picked = windowed(fares, "pickup_ms", size_ms, ["driver"], [first], delay_ms)
    return flatten_window(picked.select(
        "window", "driver", F.col("first.fare").alias("first_fare"), F.col("first.msg_id").alias("first_msg_id")
    ))


def corrected_winners_writer(totals_path: str, winners_path: str):
    """A ``foreachBatch`` function keeping the top earner of each window correct as late rides arrive.

    Feed it the update-mode stream of ``driver_totals_stream`` (with the
    allowed lateness in its delay). Each micro-batch upserts the changed
    (window, driver) totals, stored per window so that only the windows the
    batch touched are read back, then recomputes those windows' winners and
    upserts them keyed by window: a late ride that changes a winner re-emits
    the window with its new winner.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        touched = [r["window_start"] for r in batch.select("window_start").distinct().collect()]
        batch.write.mode("overwrite").partitionBy("window_start").parquet(
            f"{totals_path}/{BATCH_COLUMN}={batch_id}"
        )
        if not touched:
            return
        schema = T.StructType([*batch.schema.fields, T.StructField(BATCH_COLUMN, T.LongType())])
        stored = spark.read.schema(schema).parquet(totals_path)
        stored = stored.where(F.col("window_start").isin(touched))
        latest = stored.groupBy("window_start", "driver").agg(
            F.max(F.struct(BATCH_COLUMN, "window_end", "total_fare")).alias("_l")
        ).select("window_start", "_l.window_end", "driver", "_l.total_fare")
        winners = top_per_window(latest)
        write_keyed_batch(winners, batch_id, winners_path)

    return write
