"""Shifts, overlapping rides and offsets read again, against brute force over many slices and borders."""

import random
from collections import Counter, defaultdict

import pytest

from ridepulse.operators.offsets import read_again
from ridepulse.operators.spells import most_at_once, overlapping, shifts, with_next

LIMITS = [-(2**63), -(2**63) + 1, 2**63 - 1, -1, 0, 1]


def made_rides(seed):
    rng = random.Random(seed)
    rides = []
    for driver in ["busy"] * 8 + ["", "a", "A "]:
        for _ in range(25):
            start = rng.choice([rng.randrange(-300, 300), rng.randrange(-3000, 3000)])
            rides.append((driver, start, start + rng.choice([1, 5, 40, 700]), rng.randrange(-5, 50)))
    return rides


@pytest.mark.parametrize("seed", [1, 2])
def test_shifts(spark, seed):
    rides = made_rides(seed) + [("limits", t, 0, 1) for t in LIMITS]
    table = spark.createDataFrame(rides, "driver string, pickup_ms long, dropoff_ms long, fare int")
    want, of = [], defaultdict(list)
    for driver, start, _, fare in sorted(rides):
        if not of[driver] or start - of[driver][-1][1] > 20:
            of[driver].append([start, start, 0, 0])
        shift = of[driver][-1]
        shift[1:] = [start, shift[2] + 1, shift[3] + fare]
    want = sorted((driver, *shift) for driver, found in of.items() for shift in found)
    assert sorted(map(tuple, shifts(table, 20).collect())) == want


@pytest.mark.parametrize("seed,slice_ms", [(1, 10), (2, 100), (3, 100_000)])
def test_rides_at_once(spark, seed, slice_ms):
    rides = made_rides(seed)
    table = spark.createDataFrame(rides, "driver string, s long, e long, fare int")
    want = {}
    for driver in {r[0] for r in rides}:
        own = [r[1:3] for r in rides if r[0] == driver]
        shared = [any(i != j and a < d and c < b for j, (c, d) in enumerate(own)) for i, (a, b) in enumerate(own)]
        want[driver] = (len(own), sum(shared), max(sum(c <= a < d for c, d in own) for a, _ in own))
    most = dict(map(tuple, most_at_once(table, "driver", "s", "e", slice_ms).collect()))
    assert {d: (n, k, most[d]) for d, n, k in overlapping(table, "driver", "s", "e", slice_ms).collect()} == want


def test_overlapping_steps_back(spark, monkeypatch):
    monkeypatch.setattr("ridepulse.operators.offsets.OFFSET_BUCKET_BITS", 3)
    rng = random.Random(4)
    commits = [(p, i // 2, i, rng.randrange(100, 200)) for p in range(3) for i in range(12)]
    want = Counter()
    for (p, _, _, before), (q, _, _, now) in zip(commits, commits[1:]):
        if p == q:
            want.update((p, offset) for offset in range(now, before))
    records = spark.createDataFrame([(p, o) for p in range(4) for o in range(90, 210)], "topic_partition int, msg_offset long")
    table = spark.createDataFrame(commits, "topic_partition int, commit_ts long, commit_id long, next_offset long")
    assert {(p, o): n for p, o, n in read_again(records, table).collect()} == dict(want)


def test_next_ride_across_slices_and_ties(spark):
    draw = random.Random(5)
    # made-up rides: few distinct times, so that many tie, and gaps around the limit of 100
    rows = [(i, draw.choice("ab"), draw.choice([-250, -100, -1, 0, 99, 100, 101, 200, 350, 451, 2**63 - 1, -2**63]), str(i)) for i in range(40)]
    rides = spark.createDataFrame(rows, "msg_id bigint, driver string, t bigint, zone string")
    got = {r.msg_id: r.next and r.next.zone for r in with_next(rides, "driver", "t", ["zone"], 100).collect()}
    want = {}
    for driver in "ab":
        own = sorted((t, i, zone) for i, d, t, zone in rows if d == driver)
        for ride, after in zip(own, [*own[1:], None]):
            want[ride[1]] = after[2] if after and after[0] - ride[0] <= 100 else None
    assert got == want
