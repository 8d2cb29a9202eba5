"""The six ride reports as restartable streams that fill one results table.

Every report is one streaming query. A micro-batch leaves out what was read
before, quarantines invalid lines, writes rides that come after their window
closed to a side table, adds the others to the totals of the open windows, and
writes the result of each window that has closed, once.

When a window closes:

- event-time reports keep a watermark after every single record, in order of
  ``(arrival_ts, msg_id)``, so it does not matter how records are dealt to
  micro-batches;
- arrival-time reports keep the progress of each broker partition and close a
  window when all partitions have passed its end. A partition may lag as far
  behind as it likes; no ride is lost.

What a report has to remember, the totals of its open windows, the position and
progress of each partition and the largest event time, is written per
micro-batch, the totals last. A micro-batch that was cut short starts again
from what the one before it had written and replaces its own files, so a stop at
any point neither loses nor repeats anything.

Records of one broker partition must reach the stream in order of their offsets,
as a broker delivers them: a record below its partition's position is taken for
a copy.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.layouts import FARE, RIDE, TRIP, Layout
from ..functions.timecols import window_end, window_start
from ..operators.ingest import rejects, valid_records
from ..operators.lateness import DROPPED, ON_TIME, classify, window_closings
from ..operators.windows import top_per_window, with_arrival_ms
from ..sources.feeds import FARE_FEED, RIDE_FEED, TRIP_FEED
from ..sources.sinks import BATCH_COLUMN, path_exists, remove_folder

FIRST, EACH, TOP = "first", "each", "top"
TOTALS = "window_start BIGINT, item STRING, value BIGINT, arrival_ts TIMESTAMP, msg_id BIGINT"
PROGRESS = "topic_partition INT, next_offset BIGINT, arrival_ms BIGINT, event_ms BIGINT"
RESULTS = "window_start BIGINT, window_end BIGINT, item STRING, value BIGINT"
_LEAST, _MOST = -(2**63), 2**63 - 1


@dataclass(frozen=True)
class Report:
    """What a report sums up, and which rows of a window it shows.

    ``item`` and ``value`` are SQL expressions over a typed ride. ``shows`` is
    ``each`` item with its total, the ``top`` item, or the ``first`` ride's item with
    the window's total. ``time_ms`` is an event time with a watermark
    ``delay_ms`` behind, or ``arrival_ms``. A report that starts ``from_earliest``
    reads the whole feed again at every start.
    """

    name: str
    feed: str
    layout: Layout
    item: str
    value: str = "1"
    shows: str = EACH
    size_ms: int = 10_000
    time_ms: str = "arrival_ms"
    delay_ms: int = 0
    from_earliest: bool = False

    @property
    def by_event(self) -> bool:
        return self.time_ms != "arrival_ms"


REPORTS = {r.name: r for r in (
    Report("total_rides", TRIP_FEED, TRIP, "concat_ws(',', event_ms, pickup, dropoff)", shows=FIRST, from_earliest=True),
    Report("routes", TRIP_FEED, TRIP, "concat(pickup, dropoff)"),
    Report("pickups", RIDE_FEED, RIDE, "pickup", time_ms="pickup_ms", delay_ms=2_000),
    Report("dropoffs", FARE_FEED, RIDE, "dropoff"),
    Report("top_driver", FARE_FEED, FARE, "driver", "fare", TOP, time_ms="pickup_ms", delay_ms=1_000),
    Report("top_driver_two_stage", FARE_FEED, FARE, "driver", "fare", TOP, size_ms=5_000),
)}


def _totals(report: Report, rows: DataFrame) -> DataFrame:
    """Sums up rides, earlier totals, or both."""
    if report.shows == FIRST:
        first = F.min(F.struct("arrival_ts", "msg_id", "item")).alias("first")
        out = rows.groupBy("window_start").agg(F.sum("value").alias("value"), first)
        return out.select("window_start", "first.item", "value", "first.arrival_ts", "first.msg_id")
    out = rows.groupBy("window_start", "item").agg(F.sum("value").alias("value"))
    return out.select("*", F.lit(None).cast("timestamp").alias("arrival_ts"), F.lit(None).cast("bigint").alias("msg_id"))


def _results(report: Report, totals: DataFrame) -> DataFrame:
    out = totals.select("window_start", window_end("window_start", report.size_ms).alias("window_end"), "item", "value")
    return top_per_window(out, "value", "item") if report.shows == TOP else out


def _folder(out_dir: str, kind: str, report: str, run: int, batch_id: int | None = None) -> str:
    folder = f"{out_dir.rstrip('/')}/{kind}/report={report}/run={run}"
    return folder if batch_id is None else f"{folder}/{BATCH_COLUMN}={batch_id}"


def _numbers(spark: SparkSession, folder: str, finished: bool = False) -> list[int]:
    """The numbers of the ``name=number`` folders in ``folder``, ascending."""
    if not path_exists(spark, folder):
        return []
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    names = [s.getPath().getName() for s in path.getFileSystem(spark._jsc.hadoopConfiguration()).listStatus(path)]
    numbers = sorted(int(name.split("=")[1]) for name in names if "=" in name)
    prefix = next((name.split("=")[0] for name in names if "=" in name), "")
    return [n for n in numbers if not finished or path_exists(spark, f"{folder}/{prefix}={n}/_SUCCESS")]


def _closed_before(report: Report, progress: dict[int, tuple], partitions: Sequence[int]) -> int:
    """Windows that end by this time take no more rides."""
    if report.by_event:
        seen = [p[2] for p in progress.values() if p[2] is not None]
        limit = max(seen) - report.delay_ms + 1 if seen else _LEAST
    else:
        limit = min((p[1] for p in progress.values()), default=_LEAST) if set(partitions) <= set(progress) else _LEAST
    return min(max(limit, _LEAST), _MOST)


def report_writer(report: Report, out_dir: str, run: int = 0, partitions: Sequence[int] = ()) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function taking micro-batches of the raw feed of ``report``.

    ``partitions`` are the broker partitions of the topic; arrival windows
    stay open until each of them has passed.
    """
    outdated: list[str] = []  # totals written by this function that a restart no longer needs

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession

        def place(kind: str, number: int = batch_id) -> str:
            return _folder(out_dir, kind, report.name, run, number)

        def store(rows: DataFrame, kind: str) -> None:
            rows.write.mode("overwrite").parquet(place(kind))

        progress: dict[int, tuple] = {}
        if batch_id:
            stored = spark.read.schema(PROGRESS).parquet(place("progress", batch_id - 1))
            progress = {row[0]: tuple(row)[1:] for row in stored.collect()}  # one row per broker partition
            known = F.broadcast(stored.select("topic_partition", "next_offset"))
            batch = batch.join(known, "topic_partition", "left").where("next_offset is null or msg_offset >= next_offset")
            batch = batch.drop("next_offset")
        held = []

        # copies are still present; they are dropped from the few columns that each output needs
        if report.by_event:
            rides = valid_records(batch, report.layout).persist()
            closings = window_closings(rides, report.time_ms, report.size_ms, report.delay_ms).persist()
            held += [rides, closings]
            earlier = max((p[2] for p in progress.values() if p[2] is not None), default=None)
            marked = classify(with_arrival_ms(rides), report.time_ms, report.size_ms, report.delay_ms, dedup=False,
                              seen=earlier, closings=closings).drop("window_end")
            late, counted = (marked.where(F.col("status") == status).drop("status") for status in (DROPPED, ON_TIME))
        else:
            start = window_start(F.unix_millis("arrival_ts"), report.size_ms)
            passed = window_end(start, report.size_ms) <= F.lit(_closed_before(report, progress, partitions))
            late, counted = (  # told apart before their lines are parsed
                with_arrival_ms(valid_records(batch.where(part), report.layout)).withColumn("window_start", start)
                for part in (passed, ~F.coalesce(passed, F.lit(False))))

        store(rejects(batch, report.layout, report.feed, keep_line=True), "quarantine")
        store(late.distinct(), "late")

        positions = batch.groupBy("topic_partition").agg(F.max("msg_offset") + 1, F.max(F.unix_millis("arrival_ts")))
        events = {}
        if report.by_event:
            events = {r[0]: r[1] for r in rides.groupBy("topic_partition").agg(F.max(report.time_ms)).collect()}
        for partition, offset, arrival in positions.collect():
            old = progress.get(partition, (None, None, None))
            times = [t for t in (old[2], events.get(partition)) if t is not None]
            progress[partition] = (offset, arrival, max(times, default=None))
        store(spark.createDataFrame([(k, *v) for k, v in progress.items()], PROGRESS).coalesce(1), "progress")

        totals = counted.select(
            "window_start", F.expr(report.item).alias("item"), F.expr(report.value).cast("bigint").alias("value"),
            "arrival_ts", "msg_id").distinct()
        if batch_id:
            totals = totals.unionByName(spark.read.schema(TOTALS).parquet(place("open", batch_id - 1)))
        totals = _totals(report, totals).persist()
        held.append(totals)
        closed = F.coalesce(window_end("window_start", report.size_ms) <= F.lit(_closed_before(report, progress, partitions)),
                            F.lit(False))
        store(_results(report, totals.where(closed)), "results")
        store(totals.where(~closed), "open")
        outdated.append(place("open"))
        while len(outdated) > 2:
            remove_folder(spark, outdated.pop(0))
        for table in held:
            table.unpersist()

    return write


def start_report(report: Report, feed_stream: DataFrame, out_dir: str, partitions: Sequence[int] = (),
                 trigger: dict | None = None):
    """Start ``report`` on a stream of its raw feed, or resume it where it stopped.

    Everything the report writes lies in ``out_dir``, which all reports can
    share. To take over from a consumer group at first start, pass
    ``from_positions(feed_stream, ...)``.
    """
    spark = feed_stream.sparkSession
    runs = _numbers(spark, _folder(out_dir, "checkpoints", report.name, 0).rsplit("/", 1)[0])
    run = (runs[-1] + report.from_earliest) if runs else 0
    writer = feed_stream.writeStream.queryName(f"{report.name}-{run}").foreachBatch(
        report_writer(report, out_dir, run, partitions)
    ).option("checkpointLocation", _folder(out_dir, "checkpoints", report.name, run))
    return (writer.trigger(**trigger) if trigger else writer).start()


def read_reports(spark: SparkSession, out_dir: str, ended: bool = False, reports: Sequence[str] = tuple(REPORTS)) -> DataFrame:
    """The results table: (report, window_start, window_end, item, value).

    With ``ended`` the feeds have no more records, so windows still open are
    closed and included.
    """
    tables = [spark.createDataFrame([], "report STRING, " + RESULTS)]
    for name in reports:
        for run in reversed(_numbers(spark, _folder(out_dir, "open", name, 0).rsplit("/", 1)[0])):
            done = _numbers(spark, _folder(out_dir, "open", name, run), finished=True)
            if done:
                rows = spark.read.schema(f"{RESULTS}, {BATCH_COLUMN} BIGINT").parquet(_folder(out_dir, "results", name, run))
                rows = rows.where(F.col(BATCH_COLUMN) <= done[-1]).drop(BATCH_COLUMN)
                if ended:
                    still_open = spark.read.schema(TOTALS).parquet(_folder(out_dir, "open", name, run, done[-1]))
                    rows = rows.unionByName(_results(REPORTS[name], still_open))
                tables.append(rows.select(F.lit(name).alias("report"), "*"))
                break
    return reduce(DataFrame.unionByName, tables)
