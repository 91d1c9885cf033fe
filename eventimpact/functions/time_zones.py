"""Convert UTC timestamps to local time, tolerating invalid time zone names."""

import zoneinfo
from functools import cache

from pyspark.sql import Column
from pyspark.sql import functions as F

# Files in the system zoneinfo directory that are not time zones.
_EXCLUDED_ZONE_NAMES = {"localtime", "posixrules"}


@cache
def _zone_names_sql() -> str:
    names = sorted(zoneinfo.available_timezones() - _EXCLUDED_ZONE_NAMES)
    if not names:
        raise RuntimeError("No time zone database found; install the tzdata package.")
    return ", ".join(f"'{name}'" for name in names)


def to_local_time(timestamp_col: str, tz_col: str) -> Column:
    """Convert a UTC timestamp to the time zone in ``tz_col``, returning null unless that is an exact IANA name.

    Without this check, Spark would also accept offsets and abbreviations such as ``PST``, and fail on other text.
    """
    # ROC is the only IANA alias that Java does not support.
    tz_name = F.when(F.col(tz_col) == "ROC", "Asia/Taipei").when(
        F.expr(f"`{tz_col}` IN ({_zone_names_sql()})"), F.col(tz_col)
    )
    is_supported_by_java = F.try_make_timestamp(
        *map(F.lit, (2000, 1, 1, 0, 0, 0)), tz_name
    ).isNotNull()
    return F.when(
        is_supported_by_java, F.convert_timezone(F.lit("UTC"), tz_name, timestamp_col)
    )
