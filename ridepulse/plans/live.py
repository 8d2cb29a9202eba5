"""Running the reports as streams over recorded feeds.

The recorded feeds are replayed in arrival order through the same streams that
follow a live topic, each in several micro-batches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import job_folder
from ..sources.compaction import CorrectedTable
from ..sources.feeds import read_feed
from ..sources.replay import read_replay, stage_replay
from ..streaming.reports import REPORTS, read_reports, start_report
from .custom import pickups_running_counts
from .pickups import LATENESS_MS, pickups_per_location_all_rides, pickups_per_location_event_window

BATCHES = 2
CORRECTION_BATCHES = 12
FOLD_EVERY = 4
COUNTS = "window_start BIGINT, window_end BIGINT, pickup STRING, rides BIGINT, last_slice BIGINT"


def replay_reports(spark: SparkSession, data_dir: str, out_dir: str, reports: list[str], batches: int = BATCHES) -> DataFrame:
    """Run ``reports`` over the recorded feeds until these end; returns the results table."""
    staged = {}
    for feed in sorted({REPORTS[name].feed for name in reports}):
        records = read_feed(spark, data_dir, feed)
        partitions = [row[0] for row in records.select("topic_partition").distinct().collect()]
        folder = f"{out_dir}/replay/{feed}"
        staged[feed] = folder, stage_replay(records, folder), partitions
    running = []
    for name in reports:
        folder, files, partitions = staged[REPORTS[name].feed]
        stream = read_replay(spark, folder, files, batches)
        running.append(start_report(REPORTS[name], stream, out_dir, partitions, {"availableNow": True}))
    for query in running:
        query.awaitTermination()
    return read_reports(spark, out_dir, ended=True, reports=reports)


def live_ride_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """All six reports, run as streams over the recorded feeds, in one results table."""
    return replay_reports(spark, data_dir, job_folder(spark, "live_ride_reports"), list(REPORTS))


def stream_matches_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The pickup report's stream beside its table form: rides per window and location counted each way.

    ``all_rides`` counts late rides too, so a stream that keeps or drops the
    wrong ones shows as ``stream_rides`` outside of ``table_rides`` to ``all_rides``.
    """
    stream = replay_reports(spark, data_dir, job_folder(spark, "stream_matches_table"), ["pickups"])
    key = ["window_start", "pickup"]
    sides = [(pickups_per_location_all_rides(spark, data_dir), "rides", "all_rides"),
             (pickups_per_location_event_window(spark, data_dir), "rides", "table_rides"),
             (stream.withColumnRenamed("item", "pickup"), "value", "stream_rides")]
    names = ["table_rides", "stream_rides", "all_rides"]
    counts = None
    for df, rides, name in sides:  # one aggregate rather than two joins; null windows meet as well
        own = df.select(*key, "window_end", *[(F.col(rides) if n == name else F.lit(0)).cast("bigint").alias(n) for n in names])
        counts = own if counts is None else counts.unionByName(own)
    out = counts.groupBy("window_start", "window_end", "pickup").agg(*[F.sum(n).alias(n) for n in names])
    return out.select("window_start", "window_end", "pickup", *names)


def compact_corrected_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pickup counts that a stream corrects again and again, kept as one current row per window and location.

    The running counts of each second, late corrections included, are streamed
    into a table that is folded while the stream runs.
    """
    folder = job_folder(spark, "compact_corrected_results")
    counts = pickups_running_counts(spark, data_dir, lateness_ms=LATENESS_MS)
    counts = counts.select("window_start", "window_end", "pickup", "rides", F.col("batch_start").alias("last_slice"))
    files = stage_replay(counts, f"{folder}/replay", CORRECTION_BATCHES, order=["last_slice"])
    stream = read_replay(spark, f"{folder}/replay", files, CORRECTION_BATCHES, COUNTS)
    table = CorrectedTable(spark, f"{folder}/counts", COUNTS, ["window_start", "window_end", "pickup"], "last_slice", FOLD_EVERY)
    writer = stream.writeStream.foreachBatch(table.write).option("checkpointLocation", f"{folder}/checkpoint")
    writer.trigger(availableNow=True).start().awaitTermination()
    return table.read()
