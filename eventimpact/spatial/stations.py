"""Match traffic to rain by weather station instead of by city name."""

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventimpact.functions.geo import HAS_VALID_COORDINATES
from eventimpact.operators.nearest import find_nearest_sites
from eventimpact.operators.revisions import get_latest_reports
from eventimpact.rain.matching import with_coverage_flag, build_rain_coverage

STATION_RADIUS_KM = 50


def match_nearest_station_rain(
    traffic: DataFrame, weather: DataFrame, radius_km: float = STATION_RADIUS_KM
) -> DataFrame:
    """Find the nearest station for each event's latest report, and flag rain at the nearest and assigned stations.

    Every location that a station has reported counts as a candidate. Each flag is null if its station is missing.
    """
    events = get_latest_reports(traffic, ["start_time", "lat", "lng", "station_id"])
    sites = weather.filter(
        f"station_id IS NOT NULL AND {HAS_VALID_COORDINATES}"
    ).selectExpr("station_id AS site_id", "lat", "lng")
    points = events.filter(HAS_VALID_COORDINATES).withColumnRenamed(
        "event_id", "point_id"
    )
    nearest_stations = find_nearest_sites(points, sites, radius_km).toDF(
        "event_id", "nearest_station_id", "distance_km"
    )

    assigned_coverage = build_rain_coverage(weather, "station_id")
    nearest_coverage = replace(
        assigned_coverage,
        segments=assigned_coverage.segments.withColumnRenamed(
            "station_id", "nearest_station_id"
        ),
        keys=["nearest_station_id"],
    )
    flagged_events = with_coverage_flag(
        events.join(nearest_stations, "event_id", "left"),
        assigned_coverage,
        name="wet_assigned",
        distinct=True,
    )
    return with_coverage_flag(
        flagged_events, nearest_coverage, name="wet_nearest", distinct=True
    ).select(
        "event_id",
        "nearest_station_id",
        "distance_km",
        F.expr("IF(nearest_station_id IS NULL, NULL, wet_nearest) AS rain_at_nearest"),
        F.expr("IF(station_id IS NULL, NULL, wet_assigned) AS rain_at_assigned"),
    )
