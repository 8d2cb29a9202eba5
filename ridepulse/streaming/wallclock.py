"""Windows of the job's own wall clock, closed on time even when the stream is idle.

Spark has no processing-time window: a window aggregate needs a time column,
and in append mode only new data moves the watermark, so an idle stream never
emits its last window. This job keeps the counts in per-key state with
``applyInPandasWithState`` and a processing-time timeout. Each micro-batch
stamps its rows with the batch's wall-clock time; the state of a key counts
rows per wall-clock window; when a window's end has passed, its count is
emitted and dropped from the state, on a timer if no rows come.

State per key is one count per open window (normally one or two), so it stays
small however many rows arrive. The grouped function only sees the rows of one
key in one micro-batch.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import ship_with_functions

ship_with_functions(__name__)

OUTPUT_SCHEMA = "window_start BIGINT, window_end BIGINT, key STRING, rides BIGINT"
STATE_SCHEMA = "starts ARRAY<BIGINT>, counts ARRAY<BIGINT>"


def _close_windows(size_ms: int):
    def step(keys, batches: Iterator[pd.DataFrame], state):
        (name,) = keys
        now = state.getCurrentProcessingTimeMs()
        counts: dict[int, int] = {}
        if state.exists:
            starts, values = state.get
            counts = dict(zip(starts, values))
        if not state.hasTimedOut:
            for batch in batches:
                starts = batch["wall_ms"] - batch["wall_ms"] % size_ms
                for start, n in starts.value_counts().items():
                    counts[int(start)] = counts.get(int(start), 0) + int(n)
        closed = sorted(s for s in counts if s + size_ms <= now)
        if closed:
            yield pd.DataFrame({
                "window_start": closed,
                "window_end": [s + size_ms for s in closed],
                "key": [name] * len(closed),
                "rides": [counts.pop(s) for s in closed],
            })
        if counts:
            state.update((list(counts), list(counts.values())))
            state.setTimeoutDuration(max(1, min(counts) + size_ms - now))
        else:
            state.remove()

    return step


def wall_clock_counts(rows: DataFrame, key: str, size_ms: int = 10_000) -> DataFrame:
    """Rows per ``key`` per wall-clock window of ``size_ms``, each window emitted once it has ended.

    Run in append mode; the output key column is named ``key``.
    """
    stamped = rows.select(F.col(key).alias("key"), F.unix_millis(F.current_timestamp()).alias("wall_ms"))
    return stamped.groupBy("key").applyInPandasWithState(
        _close_windows(size_ms), OUTPUT_SCHEMA, STATE_SCHEMA, "append", "ProcessingTimeTimeout"
    )
