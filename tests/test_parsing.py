"""Parsing and validation of feed lines: the rules of the trip, ride and fare layouts."""

import pytest
from pyspark.sql import functions as F

from ridepulse.functions.layouts import FARE, RIDE, TRIP
from ridepulse.operators.ingest import land, parse, rejects, to_line

SCHEMA = "msg_id BIGINT, topic_partition INT, msg_offset BIGINT, arrival_ts TIMESTAMP, line STRING"

# made-up lines for the test: each one exercises one rule of the fare layout
FARE_CASES = [
    ("ann,A,1,B,2,3,30,extra", None, None),
    (",A,1,B,2,3,30", None, None),
    ("ann, A,1,B,2,3,30", None, None),
    ("ann,A,+1,B,2,3,-5", None, None),
    ("ann,A,1,B,2,3,٣٠", None, None),
    ("ann,A,１,B,2,3,0", None, None),
    ("ann,A,1,B,2,3", "too_few_fields", None),
    ("ann,A,1,B,2,3,", "too_few_fields", None),
    ("ann,A,1,B,2,3,,,", "too_few_fields", None),
    ("ann,A, 1,B,2,3,30", "not_integer", 2),
    ("ann,A,1,B,2,3,12.5", "not_integer", 6),
    ("ann,A,1,B,2,3,2147483648", "out_of_range", 6),
    ("ann,A,1,B,2,3,-2147483648", None, None),
    ("ann,A,1,B,9223372036854775808,3,30", "out_of_range", 4),
    ("ann,A,1,B,2,3,30\r", "not_integer", 6),
    ('"ann,jr",A,1,B,2,3,30', "not_integer", 2),
    ('{"driver": "ann", "fare": 3}', "too_few_fields", None),
    ("", "too_few_fields", None),
    (None, "null_value", None),
    ("ann,A,x,B,y,3,z", "not_integer", 2),
    ("ann,A,1,B,2,+,30", "not_integer", 5),
]


def _feed(spark, lines):
    rows = [(i, 0, i, None, line) for i, line in enumerate(lines)]
    return spark.createDataFrame(rows, SCHEMA)


def test_fare_layout_reasons(spark):
    feed = _feed(spark, [c[0] for c in FARE_CASES])
    got = {r.msg_id: (r.reject_reason, r.reject_field) for r in parse(feed, FARE).collect()}
    for i, (line, reason, field) in enumerate(FARE_CASES):
        assert got[i] == (reason, field), line


def test_fare_values_are_read_by_digit_value(spark):
    feed = _feed(spark, ["ann,A,+1,B,2,3,-5", "ann,A,1,B,2,3,٣٠", "ann, A,0001,B,2,3,0"])
    rows = {r.msg_id: r for r in land(feed, FARE).collect()}
    assert rows[0].pickup_ms == 1 and rows[0].fare == -5
    assert rows[1].fare == 30
    assert rows[2].pickup == " A" and rows[2].pickup_ms == 1


def test_ride_layout_ignores_a_broken_seventh_field(spark):
    feed = _feed(spark, ["ann,A,1,B,2,3,12.5", "ann,A,1,B,2,3", "ann,A,1,B,2,3,30\r"])
    assert land(feed, RIDE).count() == 3
    assert land(feed, FARE).count() == 0


def test_trip_layout(spark):
    # made-up trip lines: a valid one, a space in the time, a trailing empty drop-off, extra fields
    feed = _feed(spark, ["1000,1,23", " 1000,1,23", "1000,1,", "1000,1,23,cash,x", "1000,,23"])
    got = {r.msg_id: (r.reject_reason, r.reject_field) for r in parse(feed, TRIP).collect()}
    assert got == {
        0: (None, None),
        1: ("not_integer", 0),
        2: ("too_few_fields", None),
        3: (None, None),
        4: (None, None),
    }
    empty_pickup = land(feed, TRIP).where("msg_id = 4").first()
    assert empty_pickup.pickup == "" and empty_pickup.dropoff == "23"


def test_landed_copies_collapse_and_resent_lines_count(spark):
    rows = [(1, 0, 10, None, "ann,A,1,B,2,3,5"), (1, 0, 10, None, "ann,A,1,B,2,3,5"),
            (2, 0, 11, None, "ann,A,1,B,2,3,5"), (3, 0, 12, None, "bad")]
    feed = spark.createDataFrame(rows, SCHEMA)
    assert sorted(r.msg_id for r in land(feed, FARE).collect()) == [1, 2]
    bad = rejects(feed, FARE, "fare_feed").collect()
    assert [(r.feed, r.msg_id, r.reason) for r in bad] == [("fare_feed", 3, "too_few_fields")]


@pytest.mark.parametrize("line", ["ann,A,+01,B,-2,3", "é́,A B,٣,x,0,-0", "ann,A,1,B,2,3,extra"])
def test_export_then_land_is_identity(spark, line):
    feed = _feed(spark, [line])
    landed = land(feed, RIDE)
    exported = landed.select("msg_id", "topic_partition", "msg_offset", "arrival_ts", to_line(RIDE))
    again = land(exported, RIDE)
    assert sorted(landed.collect()) == sorted(again.collect())
    text = exported.first().line
    assert "+" not in text.split(",")[2]


def test_fast_validity_agrees_with_reasons(spark, odd_dir):
    from ridepulse.functions.layouts import LAYOUTS, is_valid
    from ridepulse.sources.feeds import read_feed

    made_up = _feed(spark, [c[0] for c in FARE_CASES] + ["1,a,b", "٣,a,b", "99999999999999999999,a,b",
                                                        "ann,A,0000000000000000000001,B,2,3,4"])
    feeds = [made_up] + [read_feed(spark, odd_dir, f) for f in ("trip_feed", "ride_feed", "fare_feed")]
    for feed in feeds:
        for layout in LAYOUTS.values():
            checked = parse(feed, layout).select(
                is_valid(F.col("line"), layout).alias("fast"), F.col("reject_reason").isNull().alias("exact"))
            assert checked.where("fast <> exact").count() == 0


def test_strict_landing_fails_on_the_first_bad_line(spark):
    from pyspark.errors import PySparkException
    from py4j.protocol import Py4JJavaError

    good = _feed(spark, ["ann,A,1,B,2,3,5"])
    assert land(good, FARE, on_error="fail").count() == 1
    bad = _feed(spark, ["ann,A,1,B,2,3,5", "ann,A,1,B,2,3,12.5"])
    with pytest.raises((PySparkException, Py4JJavaError), match="not_integer"):
        land(bad, FARE, on_error="fail").collect()
