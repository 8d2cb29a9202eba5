"""Turning raw feed records into typed, de-duplicated ride tables.

``parse`` types every record and says why a bad one fails; ``land`` keeps the
valid records once per ``msg_id``; ``rejects`` keeps the others with their
reason; ``to_line`` writes rides back as canonical lines.

De-duplication is by ``msg_id``: a record landed twice carries the same
``msg_id`` and identical values, while a line re-sent by its producer is a new
record with its own ``msg_id`` and counts again. Because copies agree in every
column, a ``distinct`` over any selection that includes ``msg_id`` is that
de-duplication; it plans as a hash aggregate with map-side combining, its
shuffle is hash-partitioned on columns that include ``msg_id`` (so it spreads
evenly however skewed the ride keys are), and it runs after validation and
column pruning so that only the needed columns of valid records move.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.layouts import Layout, field_columns, is_valid, parse_columns, reject_columns

FEED_META = ["msg_id", "topic_partition", "msg_offset", "arrival_ts"]


def parse(feed: DataFrame, layout: Layout, line_col: str = "line") -> DataFrame:
    """Every record of ``feed`` with its typed fields and a reject reason (null when valid)."""
    cols = parse_columns(F.col(line_col), layout)
    return feed.select("*", *[c.alias(name) for name, c in cols.items()])


def valid_records(feed: DataFrame, layout: Layout, line_col: str = "line") -> DataFrame:
    """Valid records with feed metadata and typed fields; landed copies are still present."""
    line = F.col(line_col)
    fields = field_columns(line, layout, valid=True)
    return feed.where(is_valid(line, layout)).select(*FEED_META, *[c.alias(n) for n, c in fields.items()])


def land(feed: DataFrame, layout: Layout, on_error: str = "skip") -> DataFrame:
    """One typed row per distinct valid ``msg_id``.

    Landed copies repeat a record in every column, so ``distinct`` is the
    de-duplication by ``msg_id``; it plans as a hash aggregate. Invalid lines
    are left out (``on_error="skip"``, the companion of ``rejects``) or stop
    the job at the first one (``on_error="fail"``), naming its ``msg_id`` and
    reason.
    """
    if on_error == "fail":
        line = F.col("line")
        reasons = reject_columns(line, layout)
        message = F.concat(F.lit(f"invalid {layout.name} line in record "), F.col("msg_id").cast("string"),
                           F.lit(": "), reasons["reject_reason"])
        feed = feed.where(F.when(is_valid(line, layout), F.lit(True)).otherwise(F.raise_error(message)))
    elif on_error != "skip":
        raise ValueError(f"on_error must be 'skip' or 'fail', not {on_error!r}")
    return valid_records(feed, layout).distinct()


def rejects(feed: DataFrame, layout: Layout, feed_name: str | None = None, keep_line: bool = False) -> DataFrame:
    """One row per distinct invalid ``msg_id`` with the first reason it fails.

    With ``keep_line`` the raw line and record metadata travel along, which is
    what a quarantine table stores.
    """
    line = F.col("line")
    parsed = feed.where(~is_valid(line, layout)).select(
        "*", *[c.alias(n) for n, c in reject_columns(line, layout).items()]
    )
    cols: list[Column | str] = []
    if feed_name is not None:
        cols.append(F.lit(feed_name).alias("feed"))
    cols += ["msg_id", F.col("reject_reason").alias("reason"), F.col("reject_field").alias("field")]
    if keep_line:
        cols += ["topic_partition", "msg_offset", "arrival_ts", "line"]
    return parsed.select(*cols).distinct()


def with_route(df: DataFrame, pickup: str = "pickup", dropoff: str = "dropoff", name: str = "route") -> DataFrame:
    """Route key as pickup immediately followed by drop-off, with no separator.

    Zone codes are prefixes of each other, so different pairs can share a
    route (1 + 23 and 12 + 3 both give 123); that merging is intended here.
    """
    return df.withColumn(name, F.concat(F.col(pickup), F.col(dropoff)))


def to_line(layout: Layout, name: str = "line") -> Column:
    """Canonical line of a typed row: fields joined by single commas, numbers in plain decimal.

    Strings are written exactly as parsed, so landing the line again gives back
    the same values.
    """
    parts = [F.col(f.name).cast("string") if f.numeric else F.col(f.name) for f in layout.fields]
    return F.concat_ws(",", *parts).alias(name)
