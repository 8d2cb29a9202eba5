"""Every job runs on empty feeds and an empty commit log."""

from ridepulse.plans import custom, dropoffs, earnings, feeds, monitoring, pickups, trips
from ridepulse.sources.feeds import COMMIT_SCHEMA, FEED_SCHEMA, FEEDS, GROUP_COMMITS

HELPERS = {"route_count_lines", "commit_midpoint", "driver_earnings", "counted_fares", "counted_rides",
           "counted_trips", "ride_lateness", "route_counts", "dropoff_rides", "pickup_profile", "best_earner",
           "arrival_times"}


def test_jobs_run_on_empty_tables(spark, tmp_path):
    for name in FEEDS:
        spark.createDataFrame([], FEED_SCHEMA).write.parquet(str(tmp_path / f"{name}.parquet"))
    spark.createDataFrame([], COMMIT_SCHEMA).write.parquet(str(tmp_path / f"{GROUP_COMMITS}.parquet"))
    ran = 0
    for module in (custom, dropoffs, earnings, feeds, monitoring, pickups, trips):
        for name in dir(module):
            job = getattr(module, name)
            if name.startswith("_") or name in HELPERS or not callable(job) or job.__module__ != module.__name__:
                continue
            if name == "write_route_counts_text":
                out = job(spark, str(tmp_path), str(tmp_path / "routes"))
            else:
                out = job(spark, str(tmp_path))
            rows = len(earnings.DELAYS_MS) if name == "rides_lost_per_watermark_delay" else 0  # one per delay, all zero
            assert out.count() == rows, name
            ran += 1
    assert ran >= 45
