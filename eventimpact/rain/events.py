"""Rain reports and their intensity."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventimpact.functions.columns import translate
from eventimpact.operators.spans import to_spans

# The weather type that counts as rain, and the label for traffic with no matching weather event.
RAIN = "Rain"
NO_WEATHER = "No Weather Event"

# The intensity code of each rain severity. Unrecognised or null severities map to code 0.
RAIN_CODES = {"Light": 1, "Moderate": 2, "Heavy": 3}
UNKNOWN_CODE = 0

# Rain reported to last longer than this is attributed to a stuck sensor.
STUCK_SENSOR_HOURS = 24
IS_STUCK = f"(end_time - start_time > INTERVAL {STUCK_SENSOR_HOURS} HOURS)"

# The column name and SQL predicate used to count the active rain rows for each code.
_CODE_COLUMNS = {code: f"code_{code}" for code in (UNKNOWN_CODE, *RAIN_CODES.values())}
CODE_COUNTS = {name: f"rain_code = {code}" for code, name in _CODE_COLUMNS.items()}


def rain_code(severity_col: str = "severity") -> Column:
    """Map a weather severity to its intensity code. The result is never null."""
    return F.coalesce(translate(severity_col, RAIN_CODES), F.lit(UNKNOWN_CODE))


def max_active_rain_code(get_count: Callable[[str], Column] = F.col) -> Column:
    """Return the highest active rain code, or null. ``get_count`` maps a ``CODE_COUNTS`` column name to its count."""
    return F.greatest(
        *(F.when(get_count(name) > 0, code) for code, name in _CODE_COLUMNS.items())
    )


def select_rain_with_codes(weather: DataFrame) -> DataFrame:
    """Select all rain rows, including invalid ones, and add ``rain_code``."""
    return weather.filter(F.col("type") == RAIN).withColumn("rain_code", rain_code())


def build_rain_spans(weather: DataFrame, location_col: str = "city") -> DataFrame:
    """Build spans from the joinable rain rows: those with a non-null ``location_col`` and a valid interval."""
    return to_spans(
        select_rain_with_codes(weather).filter(f"{location_col} IS NOT NULL")
    )


def build_labelled_rain_spans(weather: DataFrame) -> DataFrame:
    """Build each city's rain spans with only the labels added to traffic: ``weather_event_id`` and ``rain_code``."""
    return build_rain_spans(weather).selectExpr(
        "city", "span_start", "span_end", "event_id AS weather_event_id", "rain_code"
    )
