"""Run a single report on tables that have already been landed."""

from pyspark.sql import DataFrame, SparkSession

from eventimpact.reports import severity
from eventimpact.reports.tally import build_report_grid
from eventimpact.scope import ReportScope
from eventimpact.sources.feeds import TRAFFIC_FEED, WEATHER_FEED
from eventimpact.sources.landing import landed_path, read_landed

MAIN_REPORTS = ("city_report", "rain_severity_impact", "rain_proportions")


def build_landed_report(
    spark: SparkSession, work_dir: str, name: str, scope: ReportScope = ReportScope()
) -> DataFrame:
    """Build one of the ``MAIN_REPORTS`` from the landed tables under ``work_dir``, without modifying them.

    ``scope`` sets the rain join keys and the cities and types to include. The proportions report covers all cities.
    """
    traffic, weather = (
        read_landed(spark, feed, landed_path(work_dir, feed))
        for feed in (TRAFFIC_FEED, WEATHER_FEED)
    )
    types, join_keys = scope.types, scope.match_keys
    match name:
        case "city_report":
            return severity.city_report(
                build_report_grid(traffic, weather, scope.cities, types, join_keys)
            )
        case "rain_severity_impact":
            return severity.compute_intensity_impact(
                build_report_grid(
                    traffic, weather, scope.impact_cities, types, join_keys
                )
            )
        case "rain_proportions":
            return severity.rain_proportions(traffic, weather, types, join_keys)
    raise ValueError(
        f"There is no report {name!r}; choose from {', '.join(MAIN_REPORTS)}."
    )
