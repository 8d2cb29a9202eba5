"""Damaged lines are recovered only where nothing has to be guessed."""

from datetime import datetime, timezone

from ridepulse.functions.layouts import FARE
from ridepulse.operators.repair import recovered, unrecovered
from ridepulse.plans import feeds
from ridepulse.sources.feeds import FEED_SCHEMA, read_feed
from ridepulse.streaming.landing import landing_batch_writer, recover_quarantined

# lines damaged on purpose for the test
GOOD = {
    '{"f0":"a, b","f1":"7","f2":" 1","f3":"8","f4":"2","f5":"3\\t","f6":"-4","f7":9}': ("a, b", "7", 1, "8", 2, 3, -4),
    '"x, jr",7,1,8,2,3,4,,': ("x, jr", "7", 1, "8", 2, 3, 4),
    '"x","y",7,1,8,2,3': ("x", '"y"', 7, "1", 8, 2, 3),  # the driver ends at the first quote before a comma
    '"x "y", z,1,8,2,3,4': ('x "y', " z", 1, "8", 2, 3, 4),
    '"",7,1,8,2,3,4,note': ("", "7", 1, "8", 2, 3, 4),
    'd , 7, 1,8 ,2\t,3,4\r': ("d ", " 7", 1, "8 ", 2, 3, 4),
    'd,7,1,8,2,3,٣ ': ("d", "7", 1, "8", 2, 3, 3),
}
BAD = [None, "", "d,7,1,8,2,3", "d,7,1,8,2,3,12.5", "d,7,1,8,2,3,2147483648 ", "d,7,1,8,2,3, 4", '{"f0":"a"}',
       '{"f0":"a","f1":"7","f2":1,"f3":"8","f4":"2","f5":"3","f6":"4"}', '"x,7,1,8,2,3',
       '{"f0":"a","f1":"7","f2":"1","f3":"8","f4":"2","f5":"3","f6":"4"} x']


def test_only_readable_damage_is_undone(spark):
    lines = [*GOOD, *BAD]
    rows = [(i, 0, i, datetime(2025, 3, 3, tzinfo=timezone.utc), line) for i, line in enumerate(lines)]
    rejected = spark.createDataFrame(rows + rows[:3], FEED_SCHEMA)
    got = {r["msg_id"]: tuple(r)[4:] for r in recovered(rejected, FARE).collect()}
    assert got == {i: fields for i, fields in enumerate(GOOD.values())}
    assert {r["msg_id"] for r in unrecovered(rejected, FARE).collect()} == set(range(len(lines))) - set(got)


def test_recovery_adds_to_the_landed_rides_once(spark, odd_dir, tmp_path):
    out = str(tmp_path)
    landing_batch_writer(FARE, f"{out}/rides", f"{out}/quarantine")(read_feed(spark, odd_dir, "fare_feed"), 0)
    before = spark.read.parquet(f"{out}/rides").count()
    fixed = {r["msg_id"] for r in feeds.recover_rejected_fares(spark, odd_dir).collect()}
    assert fixed and not fixed & {r["msg_id"] for r in feeds.land_fare_feed(spark, odd_dir).collect()}
    for _ in range(2):
        left = recover_quarantined(spark, out, FARE)
        assert spark.read.parquet(f"{out}/rides").count() == before + len(fixed)
        assert left.where("reason is null").isEmpty() and not fixed & {r["msg_id"] for r in left.collect()}
