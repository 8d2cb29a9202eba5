"""The report streams fill one table with the same rows as the table jobs, wherever they are stopped."""

from datetime import datetime, timedelta, timezone

import pytest
from pyspark.errors import StreamingQueryException

from ridepulse.plans import dropoffs, earnings, live, pickups, trips
from ridepulse.sources.feeds import FEED_SCHEMA, read_feed
from ridepulse.sources.replay import read_replay, stage_replay
from ridepulse.streaming import reports as r

TRIP_ITEM = "concat_ws(',', event_ms, pickup, dropoff)"


def table_rows(spark, data_dir):
    jobs = [("total_rides", trips.total_rides_per_arrival_window, TRIP_ITEM, "rides"),
            ("routes", trips.route_counts_per_arrival_window, "route", "rides"),
            ("pickups", pickups.pickups_per_location_event_window, "pickup", "rides"),
            ("dropoffs", dropoffs.dropoffs_per_location_arrival_window, "dropoff", "rides"),
            ("top_driver", earnings.top_driver_per_event_window, "driver", "total_fare"),
            ("top_driver_two_stage", earnings.top_driver_two_stage_arrival, "driver", "total_fare")]
    return {name: sorted(map(str, (tuple(row) for row in job(spark, data_dir).selectExpr("window_start", "window_end", item, value).collect())))
            for name, job, item, value in jobs}


def stream_rows(df):
    out = {name: [] for name in r.REPORTS}
    for name, *row in df.collect():
        out[name].append(str(tuple(row)))
    return {name: sorted(rows) for name, rows in out.items()}


@pytest.mark.parametrize("dataset", ["small_dir", "odd_dir"])
def test_streams_equal_the_table_jobs(spark, dataset, request):
    data_dir = request.getfixturevalue(dataset)
    assert stream_rows(live.live_ride_reports(spark, data_dir)) == table_rows(spark, data_dir)


@pytest.mark.parametrize("name", ["total_rides", "top_driver"])
def test_a_stop_at_any_point_changes_nothing(spark, small_dir, tmp_path, monkeypatch, name):
    report, out, feed = r.REPORTS[name], str(tmp_path / "out"), str(tmp_path / "feed")
    files = stage_replay(read_feed(spark, small_dir, r.REPORTS[name].feed), feed, 4)
    partitions = [row[0] for row in read_feed(spark, small_dir, report.feed).select("topic_partition").distinct().collect()]
    whole, calls = r._totals, []

    def start():
        return r.start_report(report, read_replay(spark, feed, files, 4), out, partitions, {"availableNow": True})

    def failing(*args):
        calls.append(1)
        if len(calls) in (2, 4):  # after late and invalid records of that batch were written
            raise RuntimeError("stopped")
        return whole(*args)

    monkeypatch.setattr(r, "_totals", failing)
    stops = 0
    while True:
        try:
            start().awaitTermination()
            break
        except StreamingQueryException:
            stops += 1
    assert stops == 2
    rows = r.read_reports(spark, out, ended=True, reports=[name])
    assert stream_rows(rows)[name] == table_rows(spark, small_dir)[name]
    if not report.from_earliest:
        late = spark.read.parquet(f"{out}/late/report={name}/run=0")
        assert sorted(x[0] for x in late.select("msg_id").collect()) == sorted(
            x[0] for x in earnings.late_rides_quarantine(spark, small_dir).select("msg_id").collect())
        start().awaitTermination()  # nothing new
        assert stream_rows(r.read_reports(spark, out, True, [name]))[name] == table_rows(spark, small_dir)[name]


def test_a_partition_far_behind_loses_no_ride(spark, tmp_path):
    # trips made up for the test: partition 1 arrives in the last batch, ten minutes behind
    start = datetime(2025, 3, 3, 7, tzinfo=timezone.utc)

    def rows(partition, first_id):
        return [(first_id + i, partition, i, start + timedelta(seconds=i), f"{i},a,b") for i in range(0, 600, 5)]

    out, report = str(tmp_path), r.REPORTS["routes"]
    write = r.report_writer(report, out, partitions=[0, 1])
    for number, batch in enumerate([rows(0, 0), rows(0, 0), rows(1, 1000)]):  # the second repeats the first
        write(spark.createDataFrame(batch, FEED_SCHEMA), number)
        emitted = r.read_reports(spark, out, reports=["routes"]).collect()
        assert (len(emitted) > 0) == (number == 2)
    final = r.read_reports(spark, out, ended=True, reports=["routes"]).collect()
    assert len(final) == 60 and {row["value"] for row in final} == {4}


def test_stream_lies_between_the_strict_and_the_full_count(spark, odd_dir):
    rows = live.stream_matches_table(spark, odd_dir).collect()
    assert rows and all(row["table_rides"] <= row["stream_rides"] <= row["all_rides"] for row in rows)
    assert len(rows) == pickups.pickups_per_location_all_rides(spark, odd_dir).count()


def test_empty_feeds_give_no_results(spark, tmp_path):
    for feed in ("trip_feed", "ride_feed", "fare_feed"):
        spark.createDataFrame([], FEED_SCHEMA).write.parquet(str(tmp_path / f"{feed}.parquet"))
    assert live.live_ride_reports(spark, str(tmp_path)).collect() == []
    assert live.stream_matches_table(spark, str(tmp_path)).collect() == []
