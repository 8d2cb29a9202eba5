"""Reference SQL of the named jobs, for checking them against an independent engine.

Each ``<job>.sql`` beside this module states what the job returns as DuckDB SQL
over views named after the tables (``trip_feed``, ``ride_feed``, ``fare_feed``,
``group_commits``). The landing rules shared by all jobs are in
``landed_feeds.sql`` and are put in front of every job's SQL.
"""

from __future__ import annotations

from pathlib import Path

from ..functions.layouts import ASCII_DIGIT_VALUES, UNICODE_DIGITS

HERE = Path(__file__).parent
LANDING = "landed_feeds"


def available() -> list[str]:
    return sorted(p.stem for p in HERE.glob("*.sql") if p.stem != LANDING)


def reference_sql(name: str) -> str:
    """The full DuckDB statement for job ``name``: landing rules followed by the job's query."""
    landing = (HERE / f"{LANDING}.sql").read_text()
    landing = landing.replace("{digits}", UNICODE_DIGITS).replace("{values}", ASCII_DIGIT_VALUES)
    body = (HERE / f"{name}.sql").read_text()
    return landing.rstrip() + "\n" + body
