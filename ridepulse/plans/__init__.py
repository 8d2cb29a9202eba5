"""The named jobs, each a function ``(spark, data_dir) -> DataFrame`` over the feed tables.

``feeds`` lands and checks the feeds, ``trips`` counts trips and routes,
``pickups`` counts pickups under the late-data rules, ``earnings`` sums fares
and picks top earners, ``dropoffs`` counts drop-offs, ``monitoring`` watches
lags and consumer positions, and ``custom`` runs user window code and replays
the stream-only jobs. Most jobs have DuckDB SQL beside them (``<job>.sql``)
that states the same result for checking.
"""
