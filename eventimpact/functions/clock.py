"""Exact arithmetic on UTC timestamps (``timestamp_ntz``).

Spark's epoch functions convert through the session time zone, which shifts timestamps that fall in a
daylight-saving gap. Timestamp subtraction is unaffected, so these helpers are built on it.

Epoch values are microseconds since 1970. Arguments are column names or SQL expressions.
"""

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

SECOND = 1_000_000
MINUTE = 60 * SECOND
HOUR = 60 * MINUTE
DAY = 24 * HOUR

_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"


def timestamp_ntz_literal(timestamp: datetime) -> Column:
    """Return a ``timestamp_ntz`` literal; ``lit`` would shift the value by the system time zone."""
    return F.expr(f"TIMESTAMP_NTZ '{timestamp.isoformat(sep=' ')}'")


def micros_between(start: str, end: str) -> Column:
    """Return the microseconds from ``start`` to ``end``, negative if ``end`` is earlier."""
    elapsed = f"(({end}) - ({start}))"
    seconds = f"CAST({elapsed} AS BIGINT)"
    fraction = f"({elapsed} - CAST({seconds} AS INTERVAL SECOND))"
    return F.expr(f"{seconds} * {SECOND} + CAST({fraction} * {SECOND} AS BIGINT)")


def minutes_between(start: str, end: str) -> Column:
    """Return the minutes from ``start`` to ``end``, including the fractional part."""
    return micros_between(start, end) / MINUTE


def to_epoch_micros(timestamp: str) -> Column:
    """Convert a timestamp to epoch microseconds."""
    return micros_between(_EPOCH, timestamp)


def from_epoch_micros(epoch_micros: str) -> Column:
    """Convert epoch microseconds to a timestamp."""
    return F.expr(f"{_EPOCH} + INTERVAL '0.000001' SECOND * ({epoch_micros})")


def time_bin_sql(epoch_micros: str, width: int | str) -> str:
    """Return SQL for the index of the ``width``-sized bin containing ``epoch_micros``, floored even before 1970."""
    return f"((({epoch_micros}) - pmod({epoch_micros}, {width})) DIV {width})"


def time_bin(epoch_micros: str, width: int) -> Column:
    """Return the index of the ``width``-sized bin containing ``epoch_micros``."""
    return F.expr(time_bin_sql(epoch_micros, width))


def month_start(timestamp: str) -> Column:
    """Return the first day of the timestamp's month."""
    return F.expr(f"trunc(CAST({timestamp} AS DATE), 'month')")


def is_weekend(timestamp: str) -> Column:
    """Check whether the timestamp falls on a Saturday or Sunday."""
    return F.expr(f"weekday(CAST({timestamp} AS DATE)) >= 5")
