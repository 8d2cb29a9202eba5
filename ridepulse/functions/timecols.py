"""Time helpers on epoch milliseconds.

Windows are tumbling and epoch-aligned: a time ``t`` belongs to
``[floor(t / size) * size, that + size)``. The arithmetic stays in 64-bit
integers (no floating point), so it is exact for any epoch-millisecond value.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SECOND_MS = 1_000
HOUR_MS = 3_600_000


def epoch_ms(ts: Column | str) -> Column:
    """Epoch milliseconds of a timestamp (microseconds are truncated)."""
    return F.unix_millis(F.col(ts) if isinstance(ts, str) else ts)


def window_start(t_ms: Column | str, size_ms: int) -> Column:
    """Start of the tumbling window of ``size_ms`` holding ``t_ms`` (floor, also below zero).

    A time so close to the 64-bit limit that its window does not fit gives a
    null window instead of failing the job.
    """
    t = F.col(t_ms) if isinstance(t_ms, str) else t_ms
    return F.try_subtract(t, F.pmod(t, F.lit(size_ms).cast("bigint")))


def window_end(start: Column | str, size_ms: int) -> Column:
    s = F.col(start) if isinstance(start, str) else start
    return F.try_add(s, F.lit(size_ms).cast("bigint"))


def minute_start(ts: Column | str) -> Column:
    return F.date_trunc("minute", F.col(ts) if isinstance(ts, str) else ts)
