"""Distributions of traffic rows by type, severity and city."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventimpact.operators.ranking import with_row_number
from eventimpact.rain.events import select_rain_with_codes


def type_distribution(traffic: DataFrame) -> DataFrame:
    """Count rows per type, ranked by descending frequency. Null is counted as a separate type."""
    counts = traffic.groupBy("type").agg(F.count("*").alias("event_count"))
    return with_row_number(counts, [F.desc("event_count"), F.asc_nulls_last("type")])


def severity_distribution(traffic: DataFrame) -> DataFrame:
    """Count rows per severity, numbered by ascending severity with nulls first."""
    counts = traffic.groupBy("severity").agg(F.count("*").alias("event_count"))
    return with_row_number(counts, [F.asc_nulls_first("severity")])


def count_rows_per_city(traffic: DataFrame, weather: DataFrame) -> DataFrame:
    """Count ``traffic_rows`` and ``weather_rows`` for every city name in either table."""
    city_rows = traffic.selectExpr("city", "true AS is_traffic").union(
        weather.selectExpr("city", "false")
    )
    return (
        city_rows.filter("city IS NOT NULL")
        .groupBy("city")
        .agg(
            F.expr("count_if(is_traffic) AS traffic_rows"),
            F.expr("count_if(NOT is_traffic) AS weather_rows"),
        )
    )


def rank_cities_by_volume(traffic: DataFrame, weather: DataFrame) -> DataFrame:
    """Count traffic and rain rows for every city with traffic, ranked by descending traffic count."""
    totals = (
        count_rows_per_city(traffic, select_rain_with_codes(weather))
        .filter("traffic_rows > 0")
        .selectExpr(
            "city", "traffic_rows AS traffic_events", "weather_rows AS weather_events"
        )
    )
    return with_row_number(totals, [F.desc("traffic_events"), "city"])
