"""Shared predicates and column expressions for traffic reports."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from eventimpact.functions.time_zones import to_local_time

IS_ACCIDENT = "type = 'Accident'"
IS_CONGESTION = "type = 'Congestion'"

# A traffic or weather report is timely if it arrives within this many hours of the event's start time.
LATENESS_THRESHOLD_HOURS = 24
IS_LATE = f"reported_at - start_time > INTERVAL {LATENESS_THRESHOLD_HOURS} HOURS"
IS_TIMELY = (
    f"abs(reported_at - start_time) <= INTERVAL {LATENESS_THRESHOLD_HOURS} HOURS"
)

# Start hours of the morning rush, midday, evening rush and evening.
_DAY_PART_STARTS = (6, 10, 15, 19)


def road_class() -> Column:
    """Extract the road class from the last word of the street name, e.g. Fwy or Ave."""
    return F.substring_index(F.trim("street"), " ", -1)


def local_start_time() -> Column:
    """Convert ``start_time`` to local time, falling back to UTC if the time zone is unknown."""
    return F.coalesce(to_local_time("start_time", "time_zone"), "start_time")


def day_part(local_time_col: str) -> Column:
    """Return the time-of-day bucket of a local timestamp, numbered from 0 (night)."""
    return F.expr(
        " + ".join(
            f"IF(hour({local_time_col}) >= {hour}, 1, 0)" for hour in _DAY_PART_STARTS
        )
    )
