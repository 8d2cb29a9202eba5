"""Streaming jobs on small made-up feeds: landing, watermarks, chained windows, wall-clock windows."""

import datetime as dt
import os
import tempfile
import time

from pyspark.sql import functions as F

from ridepulse.functions.layouts import FARE, RIDE
from ridepulse.sources.feeds import FEED_SCHEMA, read_feed_stream
from ridepulse.sources.sinks import keyed_table_writer, read_keyed_table
from ridepulse.streaming.landing import land_stream
from ridepulse.streaming.wallclock import wall_clock_counts
from ridepulse.streaming.windows import parse_stream, pickup_counts_stream, top_driver_stream

BASE_MS = 1_704_067_200_000
T0 = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)


def _scratch():
    return tempfile.mkdtemp(prefix="ridepulse-stream-")


def _write_file(spark, folder, name, rows):
    """One landed feed file; rows are (msg_id, offset, arrival seconds, line)."""
    data = [(m, 0, off, T0 + dt.timedelta(seconds=sec), line) for m, off, sec, line in rows]
    df = spark.createDataFrame(data, FEED_SCHEMA).coalesce(1)
    tmp = os.path.join(folder, "_tmp_" + name)
    df.write.mode("overwrite").parquet(tmp)
    part = [f for f in os.listdir(tmp) if f.endswith(".parquet")][0]
    os.rename(os.path.join(tmp, part), os.path.join(folder, f"fare_feed-{name}.parquet"))
    time.sleep(0.05)


def _fare_line(driver, pickup_s, fare, pickup="A"):
    ms = BASE_MS + round(pickup_s * 1000)
    return f"{driver},{pickup},{ms},B,{ms + 500},{ms + 550},{fare}"


def test_landing_resumes_without_losing_or_repeating_records(spark):
    root = _scratch()
    feed_dir, out_dir, ckpt = (os.path.join(root, d) for d in ("feed", "out", "ckpt"))
    os.makedirs(feed_dir)
    # made-up fare messages, a landed copy (msg 2 twice), a re-sent line (msg 3) and damaged lines
    _write_file(spark, feed_dir, "a", [(1, 1, 1, _fare_line("ann", 1, 5)), (2, 2, 1, _fare_line("bob", 1, 7)),
                                       (2, 2, 1, _fare_line("bob", 1, 7)), (4, 4, 1, "bob,A,1,B,2")])
    q = land_stream(read_feed_stream(spark, feed_dir, "fare_feed"), FARE, out_dir, ckpt, "fare_feed",
                    {"availableNow": True})
    q.awaitTermination()
    _write_file(spark, feed_dir, "b", [(3, 3, 2, _fare_line("bob", 1, 7)), (2, 2, 1, _fare_line("bob", 1, 7)),
                                       (5, 5, 2, None)])
    q = land_stream(read_feed_stream(spark, feed_dir, "fare_feed"), FARE, out_dir, ckpt, "fare_feed",
                    {"availableNow": True})
    q.awaitTermination()
    rides = spark.read.parquet(os.path.join(out_dir, "rides"))
    assert sorted(r.msg_id for r in rides.collect()) == [1, 2, 3]
    quarantine = {r.msg_id: r.reason for r in spark.read.parquet(os.path.join(out_dir, "quarantine")).collect()}
    assert quarantine == {4: "too_few_fields", 5: "null_value"}


def test_replayed_batch_adds_nothing(spark):
    from ridepulse.streaming.landing import landing_batch_writer

    root = _scratch()
    feed = spark.createDataFrame([(1, 0, 1, T0, _fare_line("ann", 1, 5)), (2, 0, 2, T0, "x")], FEED_SCHEMA)
    write = landing_batch_writer(FARE, os.path.join(root, "rides"), os.path.join(root, "quarantine"))
    write(feed, 0)
    write(feed, 0)
    assert spark.read.parquet(os.path.join(root, "rides")).count() == 1
    assert spark.read.parquet(os.path.join(root, "quarantine")).count() == 1


def _run_batches(spark, batches, build, mode="append", keyed=None):
    """Feed each bracket of event times as one file, one micro-batch per file."""
    root = _scratch()
    feed_dir = os.path.join(root, "feed")
    os.makedirs(feed_dir)
    msg = 0
    for i, times in enumerate(batches):
        rows = []
        for t in times:
            msg += 1
            rows.append((msg, msg, i, _fare_line("ann", t / 1000, 1)))
        _write_file(spark, feed_dir, f"{i:03d}", rows)
    stream = parse_stream(read_feed_stream(spark, feed_dir, "fare_feed", max_files_per_trigger=1), FARE)
    out = build(stream)
    if keyed is not None:
        table = os.path.join(root, "table")
        q = (out.writeStream.outputMode(mode).foreachBatch(keyed_table_writer(table))
             .option("checkpointLocation", os.path.join(root, "ckpt")).trigger(availableNow=True).start())
        q.awaitTermination()
        return read_keyed_table(spark, table, keyed)
    name = f"out_{abs(hash(root))}"
    q = (out.writeStream.outputMode(mode).format("memory").queryName(name)
         .option("checkpointLocation", os.path.join(root, "ckpt")).trigger(availableNow=True).start())
    q.awaitTermination()
    return spark.table(name)


def _window0(df):
    return [r.rides for r in df.where(F.col("window_start") == BASE_MS).collect()]


def test_window_is_emitted_once_when_the_watermark_passes_its_end(spark):
    count = lambda s: pickup_counts_stream(s)
    assert _window0(_run_batches(spark, [[1000], [11999]], count)) == []
    assert _window0(_run_batches(spark, [[1000], [12000]], count)) == [1]
    assert _window0(_run_batches(spark, [[9000], [9500], [1000], [30000]], count)) == [3]
    assert _window0(_run_batches(spark, [[1000], [12000], [2000], [30000]], count)) == [2]
    assert _window0(_run_batches(spark, [[1000], [12000], [12500], [2000, 2001, 2002], [30000]], count)) == [1]


def test_allowed_lateness_corrects_results_in_a_keyed_table(spark):
    count = lambda s: pickup_counts_stream(s, delay_ms=2_000, lateness_ms=10_000)
    batches = [[1000], [12000], [12500], [2000], [30000], [30001], [3000]]
    final = _run_batches(spark, batches, count, mode="update", keyed=["window_start", "pickup"])
    assert _window0(final) == [2]


def test_top_driver_stream_chains_two_aggregates(spark):
    root = _scratch()
    feed_dir = os.path.join(root, "feed")
    os.makedirs(feed_dir)
    # made-up rides: bob and cy tie in the first window; a far-future ride closes it
    _write_file(spark, feed_dir, "a", [(1, 1, 0, _fare_line("cy", 1, 30)), (2, 2, 0, _fare_line("bob", 2, 20)),
                                       (3, 3, 0, _fare_line("bob", 3, 10))])
    _write_file(spark, feed_dir, "b", [(4, 4, 1, _fare_line("ann", 25, 1))])
    _write_file(spark, feed_dir, "c", [(5, 5, 2, _fare_line("ann", 60, 1))])
    stream = parse_stream(read_feed_stream(spark, feed_dir, "fare_feed", max_files_per_trigger=1), FARE)
    q = (top_driver_stream(stream).writeStream.outputMode("append").format("memory").queryName("top_stream")
         .option("checkpointLocation", os.path.join(root, "ckpt")).trigger(availableNow=True).start())
    q.awaitTermination()
    got = sorted((r.window_start - BASE_MS, r.driver, r.total_fare) for r in spark.table("top_stream").collect())
    assert got[0] == (0, "bob", 30)


def test_wall_clock_windows_close_while_idle(spark):
    root = _scratch()
    feed_dir = os.path.join(root, "feed")
    os.makedirs(feed_dir)
    _write_file(spark, feed_dir, "a", [(1, 1, 0, _fare_line("ann", 1, 5)), (2, 2, 0, _fare_line("bob", 1, 5))])
    rides = parse_stream(read_feed_stream(spark, feed_dir, "fare_feed"), RIDE)
    q = (wall_clock_counts(rides, "dropoff", size_ms=1_000).writeStream.outputMode("append").format("memory")
         .queryName("wall_clock").option("checkpointLocation", os.path.join(root, "ckpt"))
         .trigger(processingTime="500 milliseconds").start())
    try:
        deadline = time.time() + 60
        while time.time() < deadline and spark.table("wall_clock").count() == 0:
            time.sleep(0.5)
    finally:
        q.stop()
    rows = spark.table("wall_clock").collect()
    assert [(r.key, r.rides) for r in rows] == [("B", 2)]


def _replay_in_arrival_order(spark, data_dir, feed, slices):
    """Write a feed as files of consecutive arrival-time slices, oldest first."""
    from ridepulse.sources.feeds import read_feed

    root = _scratch()
    folder = os.path.join(root, "feed")
    os.makedirs(folder)
    rows = read_feed(spark, data_dir, feed)
    bounds = rows.agg(F.min("arrival_ts"), F.max("arrival_ts")).first()
    lo, hi = bounds[0].timestamp(), bounds[1].timestamp()
    step = (hi - lo) / slices
    for i in range(slices):
        start, end = lo + i * step, (lo + (i + 1) * step if i < slices - 1 else hi + 1)
        part = rows.where((F.unix_micros("arrival_ts") >= int(start * 1e6)) & (F.unix_micros("arrival_ts") < int(end * 1e6)))
        tmp = os.path.join(root, f"tmp{i}")
        part.coalesce(1).write.parquet(tmp)
        for name in os.listdir(tmp):
            if name.endswith(".parquet"):
                os.rename(os.path.join(tmp, name), os.path.join(folder, f"{feed}-{i:04d}.parquet"))
        time.sleep(0.05)
    return root, folder


def test_two_stage_stream_equals_table(spark, small_dir):
    from ridepulse.plans.earnings import top_driver_two_stage_arrival
    from ridepulse.sources.feeds import read_landed_stream
    from ridepulse.streaming.windows import two_stage_top_driver_stream

    root, folder = _replay_in_arrival_order(spark, small_dir, "fare_feed", 6)
    landed_dir = os.path.join(root, "landed")
    q = land_stream(read_feed_stream(spark, folder, "fare_feed", max_files_per_trigger=1), FARE, landed_dir,
                    os.path.join(root, "ckpt-land"), "fare_feed", {"availableNow": True})
    q.awaitTermination()
    # landed rides as a stream, arrival windows closed by the replay's own later arrivals
    fares = read_landed_stream(spark, os.path.join(landed_dir, "rides"), FARE.ddl())
    q = (two_stage_top_driver_stream(fares, delay_ms=0).writeStream.outputMode("append").format("memory")
         .queryName("two_stage").option("checkpointLocation", os.path.join(root, "ckpt-top"))
         .trigger(availableNow=True).start())
    q.awaitTermination()
    streamed = {(r.window_start, r.driver, r.total_fare) for r in spark.table("two_stage").collect()}
    table = {(r.window_start, r.driver, r.total_fare) for r in top_driver_two_stage_arrival(spark, small_dir).collect()}
    # the newest windows stay open at the end of a finite stream; everything emitted matches
    assert streamed and streamed <= table
    assert len(streamed) >= len(table) - 2


def test_stream_starts_at_the_groups_committed_position(spark):
    from ridepulse.streaming.positions import from_positions, kafka_starting_offsets

    positions = spark.createDataFrame([("fare-events", 0, 3), ("fare-events", 1, 0)],
                                      "topic STRING, topic_partition INT, resume_offset BIGINT")
    assert kafka_starting_offsets(positions) == '{"fare-events": {"0": 3, "1": 0}}'
    root = _scratch()
    folder = os.path.join(root, "feed")
    os.makedirs(folder)
    data = [(m, p, off, T0, _fare_line("ann", 1, 1)) for m, (p, off) in enumerate([(0, 1), (0, 3), (0, 4), (1, 0)])]
    df = spark.createDataFrame(data, FEED_SCHEMA).coalesce(1)
    df.write.parquet(os.path.join(root, "tmp"))
    for name in os.listdir(os.path.join(root, "tmp")):
        if name.endswith(".parquet"):
            os.rename(os.path.join(root, "tmp", name), os.path.join(folder, "fare_feed-0.parquet"))
    stream = from_positions(read_feed_stream(spark, folder, "fare_feed"), positions)
    q = (stream.writeStream.format("memory").queryName("resumed").option("checkpointLocation", os.path.join(root, "c"))
         .trigger(availableNow=True).start())
    q.awaitTermination()
    assert sorted((r.topic_partition, r.msg_offset) for r in spark.table("resumed").collect()) == [(0, 3), (0, 4), (1, 0)]


def test_leaderboard_stream_ranks_closed_windows(spark):
    from ridepulse.streaming.windows import driver_totals_stream, leaderboard_batch_writer

    root = _scratch()
    feed_dir = os.path.join(root, "feed")
    os.makedirs(feed_dir)
    # made-up rides: three drivers in the first window, bob and cy tied; a later ride closes it
    _write_file(spark, feed_dir, "a", [(1, 1, 0, _fare_line("cy", 1, 30)), (2, 2, 0, _fare_line("bob", 2, 20)),
                                       (3, 3, 0, _fare_line("bob", 3, 10)), (4, 4, 0, _fare_line("ann", 4, 5))])
    _write_file(spark, feed_dir, "b", [(5, 5, 1, _fare_line("ann", 25, 1))])
    _write_file(spark, feed_dir, "c", [(6, 6, 2, _fare_line("ann", 60, 1))])
    stream = parse_stream(read_feed_stream(spark, feed_dir, "fare_feed", max_files_per_trigger=1), FARE)
    table = os.path.join(root, "board")
    q = (driver_totals_stream(stream).writeStream.outputMode("append").foreachBatch(leaderboard_batch_writer(table))
         .option("checkpointLocation", os.path.join(root, "ckpt")).trigger(availableNow=True).start())
    q.awaitTermination()
    board = read_keyed_table(spark, table, ["window_start", "driver"]).where(F.col("window_start") == BASE_MS)
    assert sorted((r.rank, r.driver, r.total_fare) for r in board.collect()) == [
        (1, "bob", 30), (2, "cy", 30), (3, "ann", 5)]


def test_emission_window_stream_labels_the_next_window(spark, small_dir):
    from ridepulse.plans.earnings import top_driver_two_stage_emission_window
    from ridepulse.sources.feeds import read_landed_stream
    from ridepulse.streaming.windows import two_stage_emission_stream

    root, folder = _replay_in_arrival_order(spark, small_dir, "fare_feed", 4)
    landed_dir = os.path.join(root, "landed")
    land_stream(read_feed_stream(spark, folder, "fare_feed", max_files_per_trigger=1), FARE, landed_dir,
                os.path.join(root, "ckpt-land"), "fare_feed", {"availableNow": True}).awaitTermination()
    fares = read_landed_stream(spark, os.path.join(landed_dir, "rides"), FARE.ddl())
    q = (two_stage_emission_stream(fares, delay_ms=0).writeStream.outputMode("append").format("memory").queryName("emission")
         .option("checkpointLocation", os.path.join(root, "ckpt")).trigger(availableNow=True).start())
    q.awaitTermination()
    streamed = {(r.window_start, r.driver, r.total_fare) for r in spark.table("emission").collect()}
    table = {(r.window_start, r.driver, r.total_fare)
             for r in top_driver_two_stage_emission_window(spark, small_dir).collect()}
    assert streamed and streamed <= table
    assert len(streamed) >= len(table) - 3


def test_pickup_stream_lies_between_the_table_rules(spark, small_dir):
    from ridepulse.plans.pickups import pickups_per_location_all_rides, pickups_per_location_event_window
    from ridepulse.sources.feeds import read_landed_stream

    root, folder = _replay_in_arrival_order(spark, small_dir, "ride_feed", 8)
    landed_dir = os.path.join(root, "landed")
    land_stream(read_feed_stream(spark, folder, "ride_feed", max_files_per_trigger=1), RIDE, landed_dir,
                os.path.join(root, "ckpt-land"), "ride_feed", {"availableNow": True}).awaitTermination()
    rides = read_landed_stream(spark, os.path.join(landed_dir, "rides"), RIDE.ddl())
    q = (pickup_counts_stream(rides).writeStream.outputMode("append").format("memory").queryName("pickup_stream")
         .option("checkpointLocation", os.path.join(root, "ckpt")).trigger(availableNow=True).start())
    q.awaitTermination()
    streamed = {(r.window_start, r.pickup): r.rides for r in spark.table("pickup_stream").collect()}
    strict = {(r.window_start, r.pickup): r.rides for r in pickups_per_location_event_window(spark, small_dir).collect()}
    every = {(r.window_start, r.pickup): r.rides for r in pickups_per_location_all_rides(spark, small_dir).collect()}
    assert streamed
    for key, n in streamed.items():
        assert strict.get(key, 0) <= n <= every[key]


def test_landing_takes_batches_without_rejects(spark):
    from ridepulse.streaming.landing import landing_batch_writer

    root = _scratch()
    write = landing_batch_writer(FARE, os.path.join(root, "rides"), os.path.join(root, "quarantine"))
    write(spark.createDataFrame([(1, 0, 1, T0, _fare_line("ann", 1, 5))], FEED_SCHEMA), 0)
    write(spark.createDataFrame([(2, 0, 2, T0, _fare_line("bob", 1, 5)), (3, 0, 3, T0, "x")], FEED_SCHEMA), 1)
    assert spark.read.parquet(os.path.join(root, "rides")).count() == 2
    assert [r.msg_id for r in spark.read.parquet(os.path.join(root, "quarantine")).collect()] == [3]


def test_window_stream_restarts_without_losing_or_repeating_windows(spark):
    root = _scratch()
    feed_dir, out_dir, ckpt = (os.path.join(root, d) for d in ("feed", "out", "ckpt"))
    os.makedirs(feed_dir)

    def run():
        rides = parse_stream(read_feed_stream(spark, feed_dir, "fare_feed", max_files_per_trigger=1), RIDE)
        q = (pickup_counts_stream(rides).writeStream.outputMode("append").format("parquet")
             .option("path", out_dir).option("checkpointLocation", ckpt).trigger(availableNow=True).start())
        q.awaitTermination()

    # made-up pickups: one per second, windows of 10 s close as later files arrive
    for i in range(3):
        _write_file(spark, feed_dir, f"{i}", [(10 * i + k, 10 * i + k, i, _fare_line("ann", 10 * i + k, 1))
                                              for k in range(10)])
    run()
    first = spark.read.parquet(out_dir).count()
    for i in range(3, 6):
        _write_file(spark, feed_dir, f"{i}", [(10 * i + k, 10 * i + k, i, _fare_line("ann", 10 * i + k, 1))
                                              for k in range(10)])
    run()
    out = spark.read.parquet(out_dir)
    windows = [(r.window_start - BASE_MS, r.rides) for r in out.orderBy("window_start").collect()]
    assert first >= 1
    assert windows == [(w * 10_000, 10) for w in range(len(windows))]
    assert len(windows) >= 4


def _late_records(spark, batches):
    from ridepulse.streaming.late_data import late_records_writer

    root = _scratch()
    feed_dir = os.path.join(root, "feed")
    os.makedirs(feed_dir)
    msg = 0
    for i, times in enumerate(batches):
        rows = []
        for t in times:
            msg += 1
            rows.append((msg, msg, i, _fare_line("ann", t / 1000, 1)))
        _write_file(spark, feed_dir, f"{i:03d}", rows)
    stream = parse_stream(read_feed_stream(spark, feed_dir, "fare_feed", max_files_per_trigger=1), RIDE)
    side, log = os.path.join(root, "late"), os.path.join(root, "log")
    q = (stream.writeStream.foreachBatch(late_records_writer("pickup_ms", 10_000, 2_000, side, log))
         .option("checkpointLocation", os.path.join(root, "ckpt")).trigger(availableNow=True).start())
    q.awaitTermination()
    if not os.path.isdir(side):
        return []
    return sorted(r.pickup_ms - BASE_MS for r in spark.read.parquet(side).collect())


def test_late_records_go_to_a_side_table(spark):
    assert _late_records(spark, [[1000], [12000], [2000], [30000]]) == []
    assert _late_records(spark, [[1000], [12000], [12500], [2000, 2001, 2002], [30000]]) == [2000, 2001, 2002]


def test_times_beyond_any_timestamp_are_kept_and_make_no_other_ride_late(spark):
    far = 2**62  # the line also holds times a little later
    late, unplaced = _late_records(spark, [[1000], [far, 12000], [12500], [11000], [2000]])
    assert late == 2000 and unplaced > 2**61


def test_side_table_matches_what_the_window_job_drops(spark):
    batches = [[1000, 4000], [9000], [15000], [3000, 21000], [8000], [26000, 14000], [40000], [60000]]
    late = _late_records(spark, batches)
    counted = _run_batches(spark, batches, lambda s: pickup_counts_stream(s))
    total = sum(len(b) for b in batches)
    emitted = sum(r.rides for r in counted.collect())
    open_windows = {t - t % 10_000 for b in batches for t in b if t - t % 10_000 >= 50_000}
    still_open = sum(1 for b in batches for t in b if t - t % 10_000 in open_windows)
    assert emitted + len(late) + still_open == total


def test_console_sink_runs_a_stream(spark):
    from ridepulse.sources.sinks import to_console

    root = _scratch()
    feed_dir = os.path.join(root, "feed")
    os.makedirs(feed_dir)
    _write_file(spark, feed_dir, "a", [(1, 1, 0, _fare_line("ann", 1, 5))])
    rides = parse_stream(read_feed_stream(spark, feed_dir, "fare_feed"), FARE)
    q = to_console(rides.select("msg_id", "driver", "fare"), os.path.join(root, "ckpt"), trigger={"availableNow": True})
    q.awaitTermination()
    assert q.lastProgress["numInputRows"] == 1


def test_first_fare_stream(spark):
    from ridepulse.streaming.windows import first_fare_stream

    root = _scratch()
    feed_dir = os.path.join(root, "feed")
    os.makedirs(feed_dir)
    # made-up rides: bob's second-arriving fare is his earlier pickup; a later ride closes the window
    _write_file(spark, feed_dir, "a", [(1, 1, 0, _fare_line("bob", 5, 30)), (2, 2, 1, _fare_line("bob", 2, 20)),
                                       (3, 3, 2, _fare_line("ann", 4, 7))])
    _write_file(spark, feed_dir, "b", [(4, 4, 3, _fare_line("ann", 40, 1))])
    stream = parse_stream(read_feed_stream(spark, feed_dir, "fare_feed", max_files_per_trigger=1), FARE)
    q = (first_fare_stream(stream).writeStream.outputMode("append").format("memory").queryName("first_fare")
         .option("checkpointLocation", os.path.join(root, "ckpt")).trigger(availableNow=True).start())
    q.awaitTermination()
    got = sorted((r.driver, r.first_fare, r.first_msg_id) for r in spark.table("first_fare").collect())
    assert got == [("ann", 7, 3), ("bob", 30, 1)]


def test_late_ride_corrects_the_winner(spark):
    from ridepulse.sources.sinks import read_keyed_history
    from ridepulse.streaming.windows import corrected_winners_writer, driver_totals_stream

    root = _scratch()
    feed_dir = os.path.join(root, "feed")
    os.makedirs(feed_dir)
    # made-up rides: bob leads window 0, then a late ride of ann's (within the allowed lateness) overtakes him
    _write_file(spark, feed_dir, "a", [(1, 1, 0, _fare_line("ann", 1, 30)), (2, 2, 0, _fare_line("bob", 2, 50))])
    _write_file(spark, feed_dir, "b", [(3, 3, 1, _fare_line("cy", 12, 1))])
    _write_file(spark, feed_dir, "c", [(4, 4, 2, _fare_line("cy", 13, 1))])
    _write_file(spark, feed_dir, "d", [(5, 5, 3, _fare_line("ann", 3, 25))])
    stream = parse_stream(read_feed_stream(spark, feed_dir, "fare_feed", max_files_per_trigger=1), FARE)
    totals_path, winners_path = os.path.join(root, "totals"), os.path.join(root, "winners")
    q = (driver_totals_stream(stream, delay_ms=1_000 + 10_000).writeStream.outputMode("update")
         .foreachBatch(corrected_winners_writer(totals_path, winners_path))
         .option("checkpointLocation", os.path.join(root, "ckpt")).trigger(availableNow=True).start())
    q.awaitTermination()
    final = read_keyed_table(spark, winners_path, ["window_start"]).where(F.col("window_start") == BASE_MS).collect()
    assert [(r.driver, r.total_fare) for r in final] == [("ann", 55)]
    history = read_keyed_history(spark, winners_path).where(F.col("window_start") == BASE_MS)
    assert sorted((r.batch_id, r.driver) for r in history.collect())[0][1] == "bob"


def test_arrival_windows_wait_for_a_partition_that_lags_by_a_minute(spark):
    from ridepulse.streaming.windows import two_stage_top_driver_stream

    root = _scratch()
    feed_dir = os.path.join(root, "feed")
    os.makedirs(feed_dir)
    # made-up rides: the second file holds what a slower partition received a minute before the first file's rides
    _write_file(spark, feed_dir, "a", [(1, 1, 1, _fare_line("ann", 1, 5)), (2, 2, 62, _fare_line("ann", 60, 1))])
    _write_file(spark, feed_dir, "b", [(3, 1, 2, _fare_line("bob", 1, 300))])
    _write_file(spark, feed_dir, "c", [(4, 3, 400, _fare_line("ann", 400, 1))])
    stream = parse_stream(read_feed_stream(spark, feed_dir, "fare_feed", max_files_per_trigger=1), FARE)
    q = (two_stage_top_driver_stream(stream).writeStream.outputMode("append").format("memory").queryName("lagging")
         .option("checkpointLocation", os.path.join(root, "ckpt")).trigger(availableNow=True).start())
    q.awaitTermination()
    winners = {r.window_start: (r.driver, r.total_fare) for r in spark.table("lagging").collect()}
    assert winners == {BASE_MS: ("bob", 300), BASE_MS + 60_000: ("ann", 1)}


def test_arrival_windows_wait_for_every_named_partition(spark):
    from ridepulse.streaming.windows import route_counts_stream, two_stage_emission_stream, two_stage_top_driver_stream

    root = _scratch()
    # made-up rides: partition 1 lags more than ten minutes behind partition 0
    batches = [[(1, 0, 1, "ann", 5), (2, 0, 700, "ann", 1)], [(3, 0, 900, "ann", 1)], [(4, 0, 950, "ann", 1)],
               [(5, 1, 2, "bob", 300)], [(6, 1, 701, "bob", 7)], [(7, 1, 1000, "bob", 1), (8, 0, 1000, "ann", 1)], [(9, 0, 1001, "ann", 1)]]
    schema = "msg_id BIGINT, topic_partition INT, arrival_ts TIMESTAMP, driver STRING, fare INT, pickup STRING, dropoff STRING"
    for n, rows in enumerate(batches):
        rows = [(m, p, T0 + dt.timedelta(seconds=sec), driver, fare, "A", "B") for m, p, sec, driver, fare in rows]
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(os.path.join(root, "feed", f"n={n}"))
        time.sleep(0.05)

    def emitted(build, name):
        rides = spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(os.path.join(root, "feed", "n=*"))
        (build(rides).writeStream.outputMode("append").format("memory").queryName(name)
         .option("checkpointLocation", os.path.join(root, name)).trigger(availableNow=True).start().awaitTermination())
        return {((r[0] - BASE_MS) // 1000, *r[2:]) for r in spark.table(name).collect()}

    winners = {(0, "bob", 300), (700, "bob", 7), (900, "ann", 1), (950, "ann", 1)}
    assert emitted(lambda s: two_stage_top_driver_stream(s, partitions=[0, 1]), "patient") == winners
    assert emitted(lambda s: two_stage_emission_stream(s, partitions=[0, 1]), "patient_emission") >= {
        (start + 5, *rest) for start, *rest in winners if start < 950}
    assert emitted(lambda s: route_counts_stream(s, partitions=[0, 1]), "patient_routes") == {
        (0, "AB", 2), (700, "AB", 2), (900, "AB", 1), (950, "AB", 1)}


def test_trip_streams_equal_their_table_jobs(spark, small_dir):
    from ridepulse.functions.layouts import TRIP
    from ridepulse.plans import trips as jobs
    from ridepulse.sources.feeds import read_landed_stream
    from ridepulse.streaming.windows import event_route_counts_stream, route_counts_stream, total_rides_stream

    root, folder = _replay_in_arrival_order(spark, small_dir, "trip_feed", 3)
    landed_dir = os.path.join(root, "landed")
    land_stream(read_feed_stream(spark, folder, "trip_feed", max_files_per_trigger=1), TRIP, landed_dir,
                os.path.join(root, "ckpt-land"), "trip_feed", {"availableNow": True}).awaitTermination()

    def emitted(build, name):
        trips = read_landed_stream(spark, os.path.join(landed_dir, "rides"), TRIP.ddl())
        (build(trips).writeStream.outputMode("append").format("memory").queryName(name)
         .option("checkpointLocation", os.path.join(root, name)).trigger(availableNow=True).start().awaitTermination())
        return {tuple(r) for r in spark.table(name).collect()}

    # the newest windows stay open at the end of a finite stream; everything emitted matches
    totals = {tuple(r) for r in jobs.total_rides_per_arrival_window(spark, small_dir).collect()}
    streamed = emitted(lambda trips: total_rides_stream(trips, delay_ms=0), "total_rides")
    assert streamed <= totals and len(streamed) >= len(totals) - 2
    routes = {tuple(r) for r in jobs.route_counts_per_arrival_window(spark, small_dir).collect()}
    last = max(r[0] for r in routes)
    streamed = emitted(lambda trips: route_counts_stream(trips, delay_ms=0), "route_counts")
    assert streamed <= routes and streamed >= {r for r in routes if r[0] < last - 10_000}
    # the landed table is read as one micro-batch here, so no trip is behind the watermark
    every = {tuple(r) for r in jobs.route_counts(jobs.landed(spark, small_dir, "trip_feed"), "event_ms").collect()}
    streamed = emitted(event_route_counts_stream, "event_routes")
    assert streamed and streamed <= every
