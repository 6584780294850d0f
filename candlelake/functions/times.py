"""Epoch and wall-clock conversions that do not depend on the session time zone.

Silver keeps event times as instants (``timestamp``), because a watermark
needs them.  Local calendar values - the partition date and hour, and the
gold tables' wall-clock times - come from the instant's epoch offset, moved
into the zone by ``convert_timezone``.  The zone keeps its historical offsets
(Asia/Ho_Chi_Minh was UTC+8 at the epoch), so no fixed offset is assumed.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Seconds of 0001-01-01 and 9999-12-31 23:59:59 UTC: the timestamp range.
_MIN_SECONDS = -62135596800
_MAX_SECONDS = 253402300799


def _epoch_ntz() -> Column:
    return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")


def epoch_ms_to_instant(ms: Column) -> Column:
    """Epoch milliseconds as an instant, floored to whole seconds.

    ``:59.999`` becomes ``:59`` and negative values round down.  Values
    outside the timestamp range give null.
    """
    whole = ms - F.pmod(ms, F.lit(1000))
    seconds = F.when(
        (ms >= F.lit(_MIN_SECONDS * 1000)) & (ms <= F.lit(_MAX_SECONDS * 1000 + 999)),
        (whole / F.lit(1000)).cast("long"),
    )
    return F.timestamp_seconds(seconds)


def instant_to_local_ntz(ts: Column, tz: str) -> Column:
    """Wall-clock time of an instant in ``tz``, as ``timestamp_ntz``."""
    utc_wall = F.timestamp_add("MICROSECOND", F.unix_micros(ts), _epoch_ntz())
    return F.convert_timezone(F.lit("UTC"), F.lit(tz), utc_wall)


def local_ntz_to_instant(wall: Column, tz: str) -> Column:
    """The instant at which clocks in ``tz`` show the given wall-clock time."""
    utc_wall = F.convert_timezone(F.lit(tz), F.lit("UTC"), wall)
    return F.timestamp_micros(F.timestamp_diff("MICROSECOND", _epoch_ntz(), utc_wall))


def local_date(ts: Column, tz: str) -> Column:
    """Calendar date of an instant in ``tz``."""
    return F.to_date(instant_to_local_ntz(ts, tz))


def local_hour(ts: Column, tz: str) -> Column:
    """Hour (0-23) of an instant on the clocks of ``tz``."""
    return F.hour(instant_to_local_ntz(ts, tz))
