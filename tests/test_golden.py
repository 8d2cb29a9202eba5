"""Nine hand-built rides with results worked out by hand: window edges, collisions, ties, lateness."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from ridepulse.operators.ingest import with_route
from ridepulse.operators.lateness import classify, counted
from ridepulse.operators.windows import first_per_group, top_per_window, tumble, with_arrival_ms

BASE = 1_704_067_200_000

# made-up rides: ride_id, driver, pickup, pickup_ms, dropoff, dropoff_ms, final_ms, fare, arrival_ms (offsets)
RIDES = [
    (1, "ann", "A", 1000, "BC", 2000, 2050, 30, 2100),
    (2, "bob", "AB", 2000, "C", 3000, 3050, 50, 3100),
    (3, "ann", "A", 9999, "C", 10400, 10450, 25, 10500),
    (4, "cy", "A", 10000, "BC", 10900, 10950, 40, 11000),
    (5, "bob", "AB", 3000, "C", 4000, 4050, 4, 11500),
    (6, "bob", "AB", 13000, "BC", 14000, 14050, 40, 14100),
    (7, "bob", "A", 4000, "C", 5000, 5050, 10, 16000),
    (8, "ann", "A", 35000, "C", 36000, 36050, 7, 36100),
    (9, "cy", "AB", 5000, "BC", 6000, 6050, 99, 37000),
]


@pytest.fixture(scope="module")
def rides(spark):
    rows = [(i, d, p, BASE + pm, q, BASE + dm, BASE + fm, fare,
             dt.datetime.fromtimestamp((BASE + am) / 1000, dt.timezone.utc)) for i, d, p, pm, q, dm, fm, fare, am in RIDES]
    df = spark.createDataFrame(rows, "msg_id BIGINT, driver STRING, pickup STRING, pickup_ms BIGINT, dropoff STRING, "
                                     "dropoff_ms BIGINT, final_ms BIGINT, fare INT, arrival_ts TIMESTAMP")
    return with_arrival_ms(df)


def by_window(df, *cols):
    out = {}
    for r in df.collect():
        out.setdefault(r.window_start - BASE, set()).add(tuple(r[c] for c in cols))
    return out


def test_arrival_window_totals_and_first_ride(rides):
    first = first_per_group(rides.withColumn("window_start", F.col("arrival_ms") - F.pmod("arrival_ms", F.lit(10000))),
                            ["window_start"], ["arrival_ts", "msg_id"], ["msg_id"])
    counts = tumble(rides, "arrival_ms", 10_000)
    assert by_window(counts, "rides") == {0: {(2,)}, 10000: {(5,)}, 30000: {(2,)}}
    assert by_window(first, "msg_id") == {0: {(1,)}, 10000: {(3,)}, 30000: {(8,)}}


def test_routes_collide(rides):
    routes = tumble(with_route(rides), "arrival_ms", 10_000, ["route"])
    assert by_window(routes, "route", "rides") == {
        0: {("ABC", 2)}, 10000: {("ABBC", 1), ("ABC", 2), ("AC", 2)}, 30000: {("ABBC", 1), ("AC", 1)}}


def test_pickups_under_each_lateness_rule(rides):
    every = tumble(rides, "pickup_ms", 10_000, ["pickup"])
    assert by_window(every, "pickup", "rides") == {
        0: {("A", 3), ("AB", 3)}, 10000: {("A", 1), ("AB", 1)}, 30000: {("A", 1)}}
    dropped_late = tumble(counted(rides, "pickup_ms", 10_000, 2_000), "pickup_ms", 10_000, ["pickup"])
    assert by_window(dropped_late, "pickup", "rides")[0] == {("A", 2), ("AB", 2)}
    allowed = tumble(counted(rides, "pickup_ms", 10_000, 2_000, 10_000), "pickup_ms", 10_000, ["pickup"])
    assert by_window(allowed, "pickup", "rides")[0] == {("A", 3), ("AB", 2)}
    status = {r.msg_id: r.status for r in classify(rides, "pickup_ms", 10_000, 2_000, 10_000).collect()}
    assert status[7] == "late_allowed" and status[9] == "dropped" and status[5] == "on_time"


def test_top_earner_under_each_lateness_rule(rides):
    def top(df):
        totals = tumble(df, "pickup_ms", 10_000, ["driver"], [F.sum("fare").alias("total_fare")])
        return by_window(top_per_window(totals), "driver", "total_fare")

    assert top(rides) == {0: {("cy", 99)}, 10000: {("bob", 40)}, 30000: {("ann", 7)}}
    assert top(counted(rides, "pickup_ms", 10_000, 2_000))[0] == {("ann", 55)}
    assert top(counted(rides, "pickup_ms", 10_000, 2_000, 10_000))[0] == {("bob", 64)}


def test_two_stage_by_arrival(rides):
    totals = tumble(rides, "arrival_ms", 5_000, ["driver"], [F.sum("fare").alias("total_fare")])
    assert by_window(top_per_window(totals), "driver", "total_fare") == {
        0: {("bob", 50)}, 10000: {("bob", 44)}, 15000: {("bob", 10)}, 35000: {("cy", 99)}}


def test_keys_can_be_computed(rides):
    zone_size = F.length("pickup").alias("zone_size")
    got = by_window(tumble(rides, "pickup_ms", 10_000, [zone_size]), "zone_size", "rides")
    assert got[0] == {(1, 3), (2, 3)}


def test_times_at_the_64_bit_limit_do_not_fail(spark):
    df = spark.createDataFrame([(1, 2**63 - 1), (2, -(2**63)), (3, 5)], "msg_id BIGINT, t BIGINT")
    got = {r.window_start: r.rides for r in tumble(df, "t", 10_000).collect()}
    assert got[0] == 1 and sum(got.values()) == 3
