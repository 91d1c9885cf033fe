"""Report scope configuration and filters for cities and traffic types."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Default cities and traffic types, in display order, and default cities for the rain-intensity report.
STANDARD_CITIES = (
    "Los Angeles",
    "San Francisco",
    "Dallas",
    "Houston",
    "Boston",
    "Chicago",
    "New York",
    "Miami",
    "Atlanta",
    "Seattle",
)
STANDARD_TYPES = (
    "Accident",
    "Broken-Vehicle",
    "Congestion",
    "Construction",
    "Event",
    "Lane-Blocked",
    "Flow-Incident",
)
STANDARD_IMPACT_CITIES = ("Chicago", "Houston", "Los Angeles", "San Francisco")

# Join keys between rain and traffic for each matching mode.
MATCH_KEYS = {"city": ("city",), "city_state": ("city", "state")}


@dataclass(frozen=True)
class ReportScope:
    """The cities and types to report on, in display order, and the ``MATCH_KEYS`` mode for joining rain to traffic.

    The names become literals in the query plans, so the city filter is pushed down to the Parquet scans.
    """

    cities: tuple[str, ...] = STANDARD_CITIES
    types: tuple[str, ...] = STANDARD_TYPES
    impact_cities: tuple[str, ...] = STANDARD_IMPACT_CITIES
    match_on: str = "city"

    def __post_init__(self) -> None:
        for names in (self.cities, self.types, self.impact_cities):
            if len(set(names)) != len(names):
                raise ValueError(f"A name is listed twice in {names}.")

    @property
    def match_keys(self) -> tuple[str, ...]:
        """The join keys between rain and traffic."""
        return MATCH_KEYS[self.match_on]

    @property
    def all_cities(self) -> tuple[str, ...]:
        """The distinct cities across all reports."""
        return tuple(dict.fromkeys((*self.cities, *self.impact_cities)))


def filter_by_cities(events_df: DataFrame, cities: Sequence[str]) -> DataFrame:
    """Filter events to the given cities."""
    return events_df.filter(F.col("city").isin(list(cities)))


def filter_by_types(events_df: DataFrame, types: Sequence[str]) -> DataFrame:
    """Filter events to the given types."""
    return events_df.filter(F.col("type").isin(list(types)))
