"""Identify related traffic events by spatial and temporal proximity."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventimpact.functions.clock import MINUTE, to_epoch_micros
from eventimpact.functions.columns import all_not_null
from eventimpact.functions.geo import HAS_VALID_COORDINATES, to_cartesian
from eventimpact.operators.chaining import cluster_by_single_linkage
from eventimpact.operators.followers import sum_subsequent_neighbours
from eventimpact.operators.revisions import get_latest_reports
from eventimpact.rain.matching import with_wet_flag
from eventimpact.scratch import materialize
from eventimpact.traffic import IS_ACCIDENT

NEAR_METRES = 500
NEAR_MINUTES = 30


def incident_clusters(
    traffic_df: DataFrame,
    max_metres: float = NEAR_METRES,
    max_minutes: int = NEAR_MINUTES,
) -> DataFrame:
    """Cluster each city's nearby events by single linkage, so that a crash and its congestion form one incident."""
    clusters_df = cluster_by_single_linkage(
        _get_geolocated_events(traffic_df), ["city"], max_metres, max_minutes * MINUTE
    )
    return clusters_df.withColumnRenamed("point_id", "event_id")


def count_secondary_incidents(
    traffic_df: DataFrame,
    weather_df: DataFrame,
    max_metres: float = NEAR_METRES,
    max_minutes: int = NEAR_MINUTES,
) -> DataFrame:
    """Flag whether each accident began in rain, and count later events and accidents within the distance and time limits."""
    events_df = materialize(_get_geolocated_events(traffic_df), "events")
    count_cols = {
        "followers": F.expr("1L"),
        "follower_accidents": F.expr(f"IF({IS_ACCIDENT}, 1L, 0L)"),
    }
    secondary_counts_df = sum_subsequent_neighbours(
        events_df.withColumns(count_cols),
        ["city"],
        IS_ACCIDENT,
        list(count_cols),
        max_metres,
        max_minutes * MINUTE,
    )
    return (
        with_wet_flag(events_df.filter(IS_ACCIDENT), weather_df, distinct=True)
        .join(secondary_counts_df, "point_id", "left")
        .selectExpr("point_id AS event_id", "wet", *count_cols)
        .fillna(0, list(count_cols))
    )


def _get_geolocated_events(traffic_df: DataFrame) -> DataFrame:
    """Return the latest report of each event, keeping those with a city, valid coordinates and a start time."""
    return (
        get_latest_reports(traffic_df, ["type", "city", "start_time", "lat", "lng"])
        .filter(HAS_VALID_COORDINATES)
        .filter(all_not_null("city", "start_time"))
        .withColumnRenamed("event_id", "point_id")
        .select(
            "point_id",
            "type",
            "city",
            "start_time",
            to_epoch_micros("start_time").alias("at"),
            *to_cartesian(),
        )
    )
