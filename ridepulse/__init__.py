"""Windowed analytics over ride-message feeds, on Spark.

Raw broker records become typed, de-duplicated ride tables (``operators.ingest``)
and time-windowed results: totals, routes, pickups and drop-offs, driver earnings
and top earners, under event-time watermarks and allowed lateness
(``operators.windows``, ``operators.lateness``). The named jobs live in
``plans``; their streaming forms in ``streaming``; readers and sinks in
``sources``; column expressions in ``functions``.
"""

__version__ = "0.1.0"
