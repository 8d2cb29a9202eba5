"""Shared inputs of the named jobs: each feed landed with the layout a job reads it with."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from ..functions.layouts import FARE, RIDE, TRIP, Layout
from ..operators.ingest import valid_records
from ..operators.windows import with_arrival_ms
from ..sources.feeds import FARE_FEED, RIDE_FEED, TRIP_FEED, read_feed

LAYOUT_OF_FEED: dict[str, Layout] = {TRIP_FEED: TRIP, RIDE_FEED: RIDE, FARE_FEED: FARE}


def landed(spark: SparkSession, data_dir: str, feed: str, layout: Layout | None = None,
           columns: Sequence[str] | None = None) -> DataFrame:
    """Distinct valid records of ``feed`` with ``arrival_ms``; the layout defaults to the feed's own.

    ``columns`` names the record columns a job needs (``msg_id`` is always
    kept). Landed copies repeat a record in every column, so a ``distinct``
    over just those columns de-duplicates by ``msg_id`` as a hash aggregate
    and shuffles nothing the job does not read.
    """
    rows = valid(spark, data_dir, feed, layout, columns).distinct()
    return with_arrival_ms(rows) if "arrival_ts" in rows.columns else rows


def arrival_times(spark: SparkSession, data_dir: str, feed: str) -> DataFrame:
    """The arrival time of every record of ``feed``, valid or not: a one-column scan, no parsing.

    Enough to place the block boundaries of a late-data scan, which only need
    to follow how arrivals spread over time.
    """
    return read_feed(spark, data_dir, feed).select("arrival_ts")


def valid(spark: SparkSession, data_dir: str, feed: str, layout: Layout | None = None,
          columns: Sequence[str] | None = None) -> DataFrame:
    """Valid records of ``feed`` before de-duplication (for jobs that de-duplicate in their own shuffle)."""
    rows = valid_records(read_feed(spark, data_dir, feed), layout or LAYOUT_OF_FEED[feed])
    if columns is None:
        return rows
    return rows.select("msg_id", *[c for c in columns if c != "msg_id"])
