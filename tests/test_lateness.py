"""The per-record watermark scan against a sequential brute force."""

import datetime as dt
import random

from pyspark.sql import functions as F

from ridepulse.operators import lateness
from ridepulse.operators.lateness import arrival_blocks, classify, prior_max, window_closings

EPOCH = dt.datetime(2025, 3, 3, 7, 59, 58, tzinfo=dt.timezone.utc)


def _rows(seed: int, n: int):
    """Made-up records: (msg_id, arrival time, pickup time), with landed copies and broken clocks."""
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        # arrivals bunch into a few milliseconds and straddle an hour boundary
        micros = rnd.choice([0, 1, 999, 1000, 1001, 2_000_000, 2_000_500, 3_600_000_000]) + rnd.randrange(0, 4_000_000)
        arrival = EPOCH + dt.timedelta(microseconds=micros)
        pickup = 1_740_988_800_000 + rnd.randrange(-30_000, 30_000)
        if rnd.random() < 0.05:
            pickup = rnd.randrange(0, 1000)  # a broken clock near 1970
        rows.append((rnd.randrange(0, 50) * n + i, arrival, pickup))
    # landed copies: same record twice
    rows += rows[: n // 10]
    return rows


def _brute(rows, delay, size, lateness):
    distinct = sorted({r[0]: r for r in rows}.values(), key=lambda r: (r[1], r[0]))
    out, best = {}, None
    for msg_id, _, pickup in distinct:
        wm = None if best is None else best - delay
        end = pickup - pickup % size + size
        if wm is None or wm < end - 1:
            status = "on_time"
        elif wm < end - 1 + lateness:
            status = "late_allowed"
        else:
            status = "dropped"
        out[msg_id] = (wm, end, status)
        best = pickup if best is None else max(best, pickup)
    return out


def test_prior_max_matches_sequential_scan(spark):
    for seed in range(3):
        rows = _rows(seed, 400)
        df = spark.createDataFrame(rows, "msg_id BIGINT, arrival_ts TIMESTAMP, pickup_ms BIGINT")
        got = {r.msg_id: (r.watermark, r.window_end, r.status)
               for r in classify(df, "pickup_ms", 10_000, 2_000, 10_000).collect()}
        assert got == _brute(rows, 2_000, 10_000, 10_000)


def test_prior_max_ignores_nothing_and_keeps_every_record(spark):
    rows = _rows(7, 300)
    df = spark.createDataFrame(rows, "msg_id BIGINT, arrival_ts TIMESTAMP, pickup_ms BIGINT")
    scanned = prior_max(df, "pickup_ms", "m")
    assert scanned.count() == len({r[0] for r in rows})
    assert scanned.where(F.col("m").isNull()).count() == 1


def test_result_does_not_depend_on_partitioning(spark):
    rows = _rows(11, 300)
    df = spark.createDataFrame(rows, "msg_id BIGINT, arrival_ts TIMESTAMP, pickup_ms BIGINT")
    a = sorted(classify(df.repartition(1), "pickup_ms", 10_000, 1_000).collect())
    b = sorted(classify(df.repartition(13), "pickup_ms", 10_000, 1_000).collect())
    assert a == b


def test_block_boundaries_never_change_the_result(spark):
    rows = _rows(3, 300)
    df = spark.createDataFrame(rows, "msg_id BIGINT, arrival_ts TIMESTAMP, pickup_ms BIGINT")
    # made-up arrival times unrelated to the records, so the blocks are badly placed
    other = spark.createDataFrame([(EPOCH + dt.timedelta(hours=h),) for h in (-5, 0, 0, 7)], "arrival_ts TIMESTAMP")
    want = _brute(rows, 2_000, 10_000, 10_000)
    for source, blocks in ((other, 5), (df, 1), (df, 37)):
        from ridepulse.operators.lateness import prior_max

        scanned = prior_max(df, "pickup_ms", "m", blocks=blocks, bounds_from=source)
        got = {r.msg_id: None if r.m is None else r.m - 2_000 for r in scanned.collect()}
        assert got == {k: v[0] for k, v in want.items()}


def test_blocks_fill_evenly_whatever_the_spread_of_arrivals(spark):
    # made-up arrivals: most in one busy second, the rest over two days
    busy = [(EPOCH + dt.timedelta(milliseconds=i % 1000),) for i in range(8_000)]
    calm = [(EPOCH + dt.timedelta(minutes=i),) for i in range(2_000)]
    times = spark.createDataFrame(busy + calm, "arrival_ts TIMESTAMP")
    bounds = arrival_blocks(times, blocks=20)
    assert len(bounds) == 19
    micros = [(t - dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)) // dt.timedelta(microseconds=1) for t, in busy + calm]
    sizes = [sum(a <= m < b for m in micros) for a, b in zip([float("-inf"), *bounds], [*bounds, float("inf")])]
    assert sum(sizes) == 10_000 and max(sizes) <= 520


def test_more_records_make_more_tasks_not_larger_ones(spark, monkeypatch):
    monkeypatch.setattr(lateness, "TASK_RECORDS", 100, raising=False)
    for n in (2_000, 8_000):
        df = spark.range(n).selectExpr("id AS msg_id", "timestamp_millis(id * 7) AS arrival_ts", "id % 1000 AS pickup_ms")
        held = prior_max(df, "pickup_ms", "m").groupBy(F.spark_partition_id()).count().collect()
        assert sum(row["count"] for row in held) == n and max(row["count"] for row in held) <= 400


def test_closings_tell_late_records_without_moving_them(spark):
    for seed, delay, seen, size in [(1, 0, None, 1_000), (2, 2_000, None, 10_000), (3, 1_000, 1_740_988_790_000, 10_000)]:
        rows = _rows(seed, 400)
        # records made up for the test: ties in arrival time, and times at both ends of 64 bits
        rows += [(10**6 + i, rows[0][1], t) for i, t in enumerate([-(2**63), -(2**63) + 1, 1_740_988_830_000, 5])]
        rows += [(10**7, EPOCH + dt.timedelta(hours=2), 2**63 - 1), (10**7 + 1, EPOCH + dt.timedelta(hours=2), 2**63 - 2)]
        df = spark.createDataFrame(rows, "msg_id BIGINT, arrival_ts TIMESTAMP, pickup_ms BIGINT")
        closings = window_closings(df, "pickup_ms", size, delay)
        closings = spark.createDataFrame(closings.collect(), closings.schema)
        marked = classify(df, "pickup_ms", size, delay, dedup=False, seen=seen, closings=closings)
        scanned = classify(df, "pickup_ms", size, delay, dedup=False, seen=seen).drop("watermark")
        assert sorted(map(str, marked.collect())) == sorted(map(str, scanned.select(marked.columns).collect()))
        assert {row.status for row in marked.collect()} == {"on_time", "dropped"}
        plan = marked._jdf.queryExecution().executedPlan().toString()
        assert "hashpartitioning" not in plan and "Sort" not in plan and "Window " not in plan
