"""Plan shapes that keep the jobs scalable: no pair-producing joins, no Python outside user code."""

import pytest

from ridepulse.plans import custom, dropoffs, earnings, feeds, monitoring, pickups, trips

JOBS = {
    name: getattr(module, name)
    for module in (custom, dropoffs, earnings, feeds, monitoring, pickups, trips)
    for name in dir(module)
    if not name.startswith("_") and callable(getattr(module, name)) and getattr(module, name).__module__ == module.__name__
    and name not in {"route_count_lines", "commit_midpoint", "driver_earnings", "counted_fares", "counted_rides",
                     "counted_trips", "ride_lateness", "route_counts", "dropoff_rides", "pickup_profile",
                     "best_earner", "write_route_counts_text", "rides_per_driver", "fares_per_driver"}
}
USER_CODE = {"apply_keyed_window", "apply_global_window"}
UNICODE_FORMS = {"name_spellings"}  # Spark cannot normalize or case-fold text
PAIR_JOINS = ("CartesianProduct", "BroadcastNestedLoopJoin")
PYTHON = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "FlatMapCoGroupsInPandas")


@pytest.fixture(scope="module")
def plans(spark, small_dir):
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        return {name: job(spark, small_dir)._jdf.queryExecution().executedPlan().toString() for name, job in JOBS.items()}
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")


def test_every_job_is_checked():
    assert len(JOBS) >= 45


def test_no_job_pairs_rows(plans):
    for name, plan in plans.items():
        assert not any(op in plan for op in PAIR_JOINS), name


def test_python_runs_only_in_user_code(plans):
    for name, plan in plans.items():
        if name not in USER_CODE | UNICODE_FORMS:
            assert not any(op in plan for op in PYTHON), name


def test_scans_read_only_what_jobs_use(plans):
    # the offset of a record matters only to landing and to consumer positions
    uses_offsets = {"land_trip_feed", "land_ride_feed", "land_fare_feed", "resume_offsets_after_stop",
                    "consumer_lag_per_partition", "earnings_counted_twice", "recover_rejected_fares"}
    for name, plan in plans.items():
        if name not in uses_offsets:
            assert "msg_offset" not in plan, name


def test_lateness_jobs_shuffle_the_records_once(plans):
    lateness_jobs = ["lateness_status_per_ride", "pickups_per_location_event_window", "top_driver_per_event_window",
                     "rides_per_event_window", "late_rides_quarantine", "window_members"]
    for name in lateness_jobs:
        assert plans[name].count("REPARTITION_BY_COL") == 1, name
        assert "BroadcastExchange" in plans[name], name
