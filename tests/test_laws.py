"""Relations that must hold between the jobs' results on the shared tables."""

from collections import Counter

from pyspark.sql import functions as F

from ridepulse.functions.layouts import RIDE
from ridepulse.operators.ingest import land
from ridepulse.plans import dropoffs, earnings, feeds, monitoring, pickups, trips


def rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_route_counts_add_up_to_window_totals(spark, odd_dir):
    routes = trips.route_counts_per_arrival_window(spark, odd_dir).groupBy("window_start").agg(F.sum("rides").alias("n"))
    totals = trips.total_rides_per_arrival_window(spark, odd_dir).select("window_start", F.col("rides").alias("n"))
    assert rows(routes) == rows(totals)
    pairs = trips.rides_per_location_pair(spark, odd_dir)
    by_route = pairs.groupBy("window_start", F.concat("pickup", "dropoff").alias("route")).agg(F.sum("rides").alias("n"))
    routes = trips.route_counts_per_arrival_window(spark, odd_dir).select("window_start", "route", F.col("rides").alias("n"))
    assert rows(by_route) == rows(routes)


def test_event_window_total_is_sum_over_routes(spark, odd_dir):
    per_route = trips.route_counts_per_event_window(spark, odd_dir).groupBy("window_start").agg(F.sum("rides").alias("n"))
    total = trips.rides_per_event_window(spark, odd_dir).select("window_start", F.col("rides").alias("n"))
    assert rows(per_route) == rows(total)


def test_top_driver_is_rank_one_of_leaderboard(spark, odd_dir):
    board = earnings.driver_leaderboard(spark, odd_dir).where("rank = 1").select(
        "window_start", "window_end", "driver", "total_fare")
    assert rows(board) == rows(earnings.top_driver_all_rides(spark, odd_dir))
    stage = earnings.driver_earnings_per_arrival_window(spark, odd_dir)
    from ridepulse.operators.windows import top_per_window
    assert rows(top_per_window(stage)) == rows(earnings.top_driver_two_stage_arrival(spark, odd_dir))


def test_counted_plus_dropped_is_everything(spark, odd_dir):
    counted = pickups.pickups_per_location_event_window(spark, odd_dir)
    late = pickups.late_rides_per_window(spark, odd_dir)
    everything = pickups.pickups_per_location_all_rides(spark, odd_dir)
    joined = (everything.join(counted.withColumnRenamed("rides", "c"), ["window_start", "pickup"], "left")
              .join(late.select("window_start", "pickup", "dropped_rides"), ["window_start", "pickup"], "left"))
    bad = joined.where(F.coalesce("c", F.lit(0)) + F.coalesce("dropped_rides", F.lit(0)) != F.col("rides"))
    assert bad.count() == 0
    allowed = pickups.pickups_with_allowed_lateness(spark, odd_dir).withColumnRenamed("rides", "a")
    assert allowed.join(counted, ["window_start", "pickup"]).where("a < rides").count() == 0
    members = pickups.window_members(spark, odd_dir).groupBy("window_start", "pickup").count()
    assert rows(members) == rows(counted.select("window_start", "pickup", "rides"))


def test_every_record_is_landed_or_rejected_once(spark, odd_dir):
    rejected = feeds.reject_bad_lines(spark, odd_dir).where("feed = 'ride_feed'").select("msg_id")
    landed = feeds.land_ride_feed(spark, odd_dir).select("msg_id")
    ids = Counter(r.msg_id for r in rejected.union(landed).collect())
    assert max(ids.values()) == 1
    raw = spark.read.parquet(f"{odd_dir}/ride_feed.parquet").select("msg_id").distinct().count()
    assert len(ids) == raw


def test_export_then_land_is_identity_on_the_feed(spark, odd_dir):
    exported = feeds.export_ride_lines(spark, odd_dir)
    meta = feeds.land_ride_feed(spark, odd_dir).select("msg_id", "topic_partition", "msg_offset", "arrival_ts")
    again = land(exported.join(meta, "msg_id"), RIDE)
    assert rows(again) == rows(feeds.land_ride_feed(spark, odd_dir))


def test_flow_balance_sides_match_the_counts(spark, odd_dir):
    flow = dropoffs.location_flow_balance(spark, odd_dir)
    drops = dropoffs.dropoffs_per_location_dropoff_window(spark, odd_dir)
    got = flow.where("dropoffs > 0").select("window_start", F.col("location").alias("dropoff"), F.col("dropoffs").alias("rides"))
    assert rows(got) == rows(drops.select("window_start", "dropoff", "rides"))


def test_window_sequence_numbers_rows_in_order(spark, odd_dir):
    seq = [r.seq for r in pickups.window_sequence(spark, odd_dir).orderBy("window_start", "pickup").collect()]
    assert seq == list(range(1, len(seq) + 1))


def test_results_do_not_depend_on_session_time_zone(spark, small_dir):
    before = rows(feeds.reject_rate_per_partition(spark, small_dir))
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        after_rate = rows(feeds.reject_rate_per_partition(spark, small_dir))
        after_top = rows(earnings.top_driver_two_stage_arrival(spark, small_dir))
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert after_rate == before
    assert after_top == rows(earnings.top_driver_two_stage_arrival(spark, small_dir))


def test_approximate_jobs_stay_within_their_error(spark, odd_dir):
    exact = earnings.driver_earnings_per_event_window(spark, odd_dir).groupBy("window_start").agg(
        F.count(F.lit(1)).alias("exact"), F.sum("rides").alias("n"))
    approx = monitoring.approx_distinct_drivers_per_window(spark, odd_dir)
    for r in approx.join(exact, "window_start").collect():
        assert r.rides == r.n
        assert abs(r.distinct_drivers - r.exact) <= max(0.1 * r.exact, 2 if r.exact < 20 else 0)
    lags = monitoring._lags(spark, odd_dir).select("pickup_ms", "lag_ms")
    per_window = {}
    for r in lags.collect():
        per_window.setdefault(r.pickup_ms - r.pickup_ms % 10_000, []).append(r.lag_ms)
    for r in monitoring.approx_lag_quantiles_per_window(spark, odd_dir).collect():
        values = sorted(per_window[r.window_start])
        n = len(values)
        assert r.rides == n
        for q, got in ((0.5, r.p50_lag_ms), (0.99, r.p99_lag_ms)):
            target = -(-int(q * n * 1_000_000) // 1_000_000)
            tolerance = -(-n // 100)
            positions = [i + 1 for i, v in enumerate(values) if v == got]
            assert positions and min(abs(p - target) for p in positions) <= tolerance


def test_user_window_code_matches_the_declarative_jobs(spark, odd_dir):
    from ridepulse.plans import custom

    assert rows(custom.apply_global_window(spark, odd_dir)) == rows(earnings.top_driver_all_rides(spark, odd_dir))
    keyed = custom.apply_keyed_window(spark, odd_dir).select("window_start", "pickup", "rides")
    assert rows(keyed) == rows(pickups.pickups_per_location_all_rides(spark, odd_dir).select(
        "window_start", "pickup", "rides"))
    profile = custom.apply_keyed_window(spark, odd_dir).orderBy(F.desc("drivers")).first()
    assert profile.drivers >= 1 and profile.top_driver is not None


def test_running_counts_end_at_the_final_counts(spark, odd_dir):
    from ridepulse.plans import custom

    changes = custom.pickups_running_counts(spark, odd_dir)
    last = changes.groupBy("window_start", "pickup").agg(F.max(F.struct("batch_start", "rides")).alias("l"))
    final = last.select("window_start", "pickup", F.col("l.rides").alias("rides"))
    assert rows(final) == rows(pickups.pickups_per_location_event_window(spark, odd_dir).select(
        "window_start", "pickup", "rides"))
    assert changes.where("batch_start >= window_end").count() > 0


def test_wall_clock_replay_counts_arrival_windows(spark, odd_dir):
    from ridepulse.plans import custom

    wall = custom.dropoffs_per_location_wall_clock(spark, odd_dir).drop("emitted_ms")
    assert rows(wall) == rows(dropoffs.dropoffs_per_location_arrival_window(spark, odd_dir))


def test_route_text_replaces_earlier_output(spark, small_dir, tmp_path):
    folder = str(tmp_path / "routes")
    first = trips.write_route_counts_text(spark, small_dir, folder)
    second = trips.write_route_counts_text(spark, small_dir, folder)
    written = sorted(r.value for r in spark.read.text(folder).collect())
    assert written == sorted(r.value for r in second.collect()) == sorted(r.value for r in first.collect())
    assert all(v.startswith("(") and v.endswith(")") for v in written)
