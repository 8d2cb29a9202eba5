"""Valid rides at the limits of 64-bit times, new partitions and repeated text output are not lost."""

from datetime import datetime, timedelta, timezone

from pyspark.sql import functions as F

from ridepulse.operators.lateness import classify
from ridepulse.plans import pickups, trips
from ridepulse.session import job_folder
from ridepulse.sources.feeds import FEED_SCHEMA
from ridepulse.streaming.positions import from_positions

LOW, HIGH = -(2**63), 2**63 - 1


def test_times_at_both_limits_get_a_status(spark):
    rows = [(1, 1, LOW), (2, 2, 1_000), (3, 3, HIGH), (4, 4, LOW), (5, 5, HIGH)]
    rides = spark.createDataFrame(rows, "msg_id long, s long, t long").withColumn("arrival_ts", F.timestamp_seconds("s")).drop("s")
    found = {r["msg_id"]: r["status"] for r in classify(rides, "t", 10_000, 2_000, 10_000).select("msg_id", "status").collect()}
    assert found == {1: "on_time", 2: "on_time", 3: "on_time", 4: "dropped", 5: "on_time"}


def test_partitions_without_a_position_are_read_from_their_start(spark):
    feed = spark.createDataFrame([(0, 4), (0, 5), (1, 0)], "topic_partition int, msg_offset long")
    positions = spark.createDataFrame([(0, 5)], "topic_partition int, resume_offset long")
    assert sorted(map(tuple, from_positions(feed, positions).collect())) == [(0, 5), (1, 0)]
    assert from_positions(feed, positions.limit(0)).count() == 3


def test_text_output_is_replaced(spark, small_dir):
    first, again = (trips.write_route_counts_text(spark, small_dir) for _ in range(2))
    written = spark.read.text(job_folder(spark, "route_counts_text", "latest"), lineSep="\n")
    assert sorted(written.collect()) == sorted(again.collect()) == sorted(first.collect())
    assert again.count() == trips.route_counts_per_arrival_window(spark, small_dir).count()


def test_a_ride_dropped_at_the_lower_limit_has_the_largest_gap_that_fits(spark, tmp_path):
    start = datetime(2025, 3, 3, tzinfo=timezone.utc)
    lines = [f"d,7,{1_740_960_000_000},8,2,3", f"d,7,{LOW + 20_000},8,2,3", "d,7,5,8,2,3"]
    rows = [(i, 0, i, start + timedelta(seconds=i), line) for i, line in enumerate(lines)]
    spark.createDataFrame(rows, FEED_SCHEMA).write.parquet(str(tmp_path / "ride_feed.parquet"))
    late = pickups.late_rides_per_window(spark, str(tmp_path)).orderBy("window_start").collect()
    assert [row["max_watermark_gap_ms"] for row in late] == [2**63 - 1, 1_740_960_000_000 - 2_000 - 10_000 + 1]
