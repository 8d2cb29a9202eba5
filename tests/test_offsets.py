"""Consumer positions against brute force on made-up commits and records."""

import datetime as dt
import random

from pyspark.sql import functions as F

from ridepulse.operators.offsets import OFFSET_BUCKET_BITS, consumer_lag, records_from, resume_positions

T0 = dt.datetime(2025, 3, 3, 7, tzinfo=dt.timezone.utc)


def _records(rnd):
    # made-up records: three broker partitions with sparse offsets over several buckets
    rows, msg = [], 0
    for part in range(3):
        start = rnd.randrange(0, 5) << OFFSET_BUCKET_BITS
        offsets = sorted(rnd.sample(range(start, start + (3 << OFFSET_BUCKET_BITS)), 400))
        for i, off in enumerate(offsets):
            msg += 1
            rows.append(("t", part, off, msg, T0 + dt.timedelta(seconds=i)))
            if rnd.random() < 0.1:
                rows.append(("t", part, off, msg, T0 + dt.timedelta(seconds=i)))  # a landed copy
    return rows


def test_records_from_matches_brute_force(spark):
    rnd = random.Random(5)
    rows = _records(rnd)
    records = spark.createDataFrame(rows, "topic STRING, topic_partition INT, msg_offset BIGINT, msg_id BIGINT, "
                                          "arrival_ts TIMESTAMP")
    positions = []
    for part in range(3):
        offs = [r[2] for r in rows if r[1] == part]
        for k in range(6):
            positions.append((f"g{k}", "t", part, rnd.choice(offs) + rnd.choice([-1, 0, 1])))
        positions.append(("edge", "t", part, (max(offs) >> OFFSET_BUCKET_BITS) << OFFSET_BUCKET_BITS))
    pos = spark.createDataFrame(positions, "group_id STRING, topic STRING, topic_partition INT, resume BIGINT")
    got = {(r.group_id, r.topic_partition): r.pending_records
           for r in records_from(records, pos, "resume", ["group_id", "topic_partition"]).collect()}
    distinct = {(r[1], r[2], r[3]) for r in rows}
    for g, _, part, start in positions:
        want = len({m for p, off, m in distinct if p == part and off >= start})
        assert got[(g, part)] == want


def test_resume_and_lag_follow_the_latest_commit(spark):
    # made-up commits of one group, including a rewind that ties on time with a forward commit
    commits = spark.createDataFrame([
        (1, "g", "t", 0, 10, T0 + dt.timedelta(seconds=5), None),
        (2, "g", "t", 0, 20, T0 + dt.timedelta(seconds=8), None),
        (3, "g", "t", 0, 15, T0 + dt.timedelta(seconds=8), "reset-to-checkpoint"),
        (4, "g", "t", 0, 40, T0 + dt.timedelta(seconds=30), None),
    ], "commit_id BIGINT, group_id STRING, topic STRING, topic_partition INT, next_offset BIGINT, "
       "commit_ts TIMESTAMP, metadata STRING")
    records = spark.createDataFrame(
        [("t", p, off, p * 100 + off, T0 + dt.timedelta(seconds=off)) for p in (0, 1) for off in range(5, 30)],
        "topic STRING, topic_partition INT, msg_offset BIGINT, msg_id BIGINT, arrival_ts TIMESTAMP")
    at = F.lit(T0 + dt.timedelta(seconds=12))
    resume = {r.topic_partition: r for r in resume_positions(commits, records, at).collect()}
    # the rewound commit wins the tie on time by its larger id
    assert (resume[0].resume_offset, resume[0].from_commit, resume[0].pending_records) == (15, True, 15)
    # no commit for partition 1: start at the newest record appended by then
    assert (resume[1].resume_offset, resume[1].from_commit, resume[1].pending_records) == (13, False, 17)
    lag = consumer_lag(commits, records, at).collect()
    assert [(r.topic_partition, r.committed_offset, r.end_offset, r.lag) for r in lag] == [(0, 15, 13, -2)]
