"""Time arithmetic on wall-clock (UTC) timestamps, independent of the session zone.

Event times are stored without a zone (``TIMESTAMP_NTZ``). Truncating them
with ``date_trunc`` would pass through the session time zone; counting whole
hours from the epoch keeps the arithmetic on the stored wall clock.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

EPOCH = dt.datetime(1970, 1, 1)


def _epoch() -> Column:
    return F.lit(EPOCH).cast("timestamp_ntz")


def hour_start(ts: Column) -> Column:
    """Start of the clock hour containing ``ts``."""
    return F.timestamp_add("HOUR", F.timestamp_diff("HOUR", _epoch(), ts), _epoch())


def plus_hours(ts: Column, hours: int) -> Column:
    return F.timestamp_add("HOUR", F.lit(hours), ts)


def micros_between(start: Column, end: Column) -> Column:
    """``end - start`` in microseconds."""
    return F.timestamp_diff("MICROSECOND", start, end)
