"""Arithmetic on wall-clock timestamps (``timestamp_ntz``).

``date_trunc``, ``date_format``, ``timestampdiff`` and ``window`` convert through the session time
zone, which shifts timestamps that fall in a daylight saving gap. These functions avoid that
conversion, so results are independent of the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tripwright.functions.parsing import as_column

SECONDS_PER_MINUTE = 60
SECONDS_PER_HOUR = 3_600
SECONDS_PER_DAY = 86_400
MICROS_PER_SECOND = 1_000_000

_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"


def timestamp_ntz_literal(text: str) -> Column:
    """Return a ``timestamp_ntz`` literal from ``yyyy-MM-dd`` with an optional time of day."""
    return F.lit(text).cast("timestamp_ntz")


def is_in_time_range(time: str | None, start: str | None, end: str | None) -> Column:
    """Check whether the column ``time`` is in ``[start, end)``. Either bound may be ``None``."""
    after_start = F.col(time) >= timestamp_ntz_literal(start) if start else F.lit(True)
    return (
        after_start & (F.col(time) < timestamp_ntz_literal(end)) if end else after_start
    )


def to_utc_ntz(instant: Column | str) -> Column:
    """Convert a ``timestamp`` to a ``timestamp_ntz`` in UTC."""
    return from_epoch_micros(F.unix_micros(instant))


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the whole seconds from ``start`` to ``end``, negative if ``end`` is earlier."""
    return (as_column(end) - as_column(start)).cast("long")


def to_epoch_seconds(time: Column | str) -> Column:
    """Convert a timestamp with no fractional seconds to seconds since the Unix epoch."""
    return seconds_between(F.expr(_EPOCH), time)


def to_epoch_micros(time: Column | str) -> Column:
    """Convert a timestamp to microseconds since the Unix epoch."""
    seconds = (as_column(time) - F.expr(_EPOCH)).cast("decimal(20, 6)")
    return (seconds * MICROS_PER_SECOND).cast("long")


def from_epoch_seconds(seconds: Column | str) -> Column:
    """Convert epoch seconds to a timestamp; the inverse of :func:`to_epoch_seconds`."""
    return F.expr(_EPOCH) + F.expr("INTERVAL 1 SECOND") * as_column(seconds)


def from_epoch_micros(micros: Column | str) -> Column:
    """Convert epoch microseconds to a timestamp; the inverse of :func:`to_epoch_micros`."""
    return F.expr(_EPOCH) + F.expr("INTERVAL 1 MICROSECOND") * as_column(micros)


def floor_div(value: Column | str, divisor: int) -> Column:
    """Divide integers, rounding towards negative infinity, without casting to double."""
    value = as_column(value)
    divisor_col = F.lit(divisor)
    return F.call_function("div", value - F.pmod(value, divisor_col), divisor_col)


def time_bucket_index(time: Column | str, bucket_seconds: int) -> Column:
    """Return the index of the time bucket containing ``time``; bucket 0 starts at the epoch."""
    return floor_div(to_epoch_micros(time), bucket_seconds * MICROS_PER_SECOND)


def time_bucket_start(time: Column | str, bucket_seconds: int) -> Column:
    """Return the start of the time bucket containing ``time``."""
    return from_epoch_seconds(time_bucket_index(time, bucket_seconds) * bucket_seconds)


def millisecond_text(time: Column | str) -> Column:
    """Format a timestamp as ``yyyy-MM-dd HH:mm:ss.SSS``, truncating to milliseconds."""
    text = as_column(time).cast("string")
    return F.concat(text.substr(1, 19), F.lit("."), F.rpad(text.substr(21, 3), 3, "0"))
