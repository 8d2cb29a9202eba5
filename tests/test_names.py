"""Names written in several ways, and the spelling that they are merged under."""

from collections import Counter

from ridepulse.operators.names import common_form, spellings
from ridepulse.plans import feeds


def test_case_accents_and_white_space_make_no_other_name():
    assert common_form(" Straße\u3000") == common_form("STRASSE") == "strasse"
    assert common_form("Café") == common_form("CAFÉ\x85")
    assert common_form("a b") != common_form("ab")
    assert common_form("\x1fann") != common_form("ann")  # a separator that is not white space
    assert common_form(" ") == common_form("") == ""


def test_main_spelling_has_most_uses_then_the_smallest_text(spark):
    # made-up names
    rows = [("driver", "ann", 2), ("driver", "Ann", 2), ("driver", "ANN ", 1), ("driver", "bob", 9),
            ("location", "bob", 1), ("location", "BOB", 3), ("location", "", 1), ("location", " ", 2), ("location", None, 5)]
    got = spellings(spark.createDataFrame(rows, "kind string, spelling string, uses bigint"))
    assert {tuple(r) for r in got.collect()} == {
        ("driver", "ann", "Ann", 2), ("driver", "Ann", "Ann", 2), ("driver", "ANN ", "Ann", 1),
        ("location", "bob", "BOB", 1), ("location", "BOB", "BOB", 3), ("location", "", " ", 1), ("location", " ", " ", 2)}


def test_spellings_in_the_feeds_equal_a_plain_count(spark, odd_dir):
    uses = Counter()
    for land in (feeds.land_trip_feed, feeds.land_ride_feed, feeds.land_fare_feed):
        for row in land(spark, odd_dir).collect():
            uses.update([("driver", row["driver"])] if "driver" in row else [])
            uses.update([("location", row["pickup"]), ("location", row["dropoff"])])
    names = {}
    for (kind, text), n in uses.items():
        names.setdefault((kind, common_form(text)), []).append((-n, text))
    want = {(kind, text, min(own)[1], -n) for (kind, _), own in names.items() if len(own) > 1 for n, text in own}
    assert want
    assert {tuple(r) for r in feeds.name_spellings(spark, odd_dir).collect()} == want
