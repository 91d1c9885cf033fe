"""Tabular reports comparing traffic severity with and without rain."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventimpact.functions.clock import to_epoch_micros
from eventimpact.functions.columns import all_not_null
from eventimpact.operators.spans import to_spans
from eventimpact.operators.timeline import build_count_timeline
from eventimpact.rain.events import NO_WEATHER
from eventimpact.reports.tally import (
    ALL_BANDS,
    INTENSITIES,
    RAIN_BANDS,
    band_aggregates,
    band_mean_severity,
    rain_comparison_columns,
    build_rain_count_timeline,
    aggregate_by_band,
)
from eventimpact.scope import ReportScope, filter_by_cities, filter_by_types

# Threshold beyond which a difference in mean severity is labelled an increase or a decrease.
NOTICEABLE_DIFFERENCE = 0.1

IMPACT_BANDS = ("no_weather", *INTENSITIES)


def city_report(grid_df: DataFrame, *, zero_is_missing: bool = True) -> DataFrame:
    """Compare severity with and without rain by city and type, for the cities in the report grid that have traffic.

    A feed sends severity 0 for every event of a type it does not rate, so by default a mean of 0 is reported as null.
    """
    display_order = F.row_number().over(Window.orderBy("city_no", "type_no"))
    return grid_df.filter("type IS NOT NULL AND traffic_events > 0").select(
        "city",
        "type",
        *rain_comparison_columns(zero_is_missing=zero_is_missing),
        display_order.alias("row_no"),
    )


def compute_intensity_impact(grid_df: DataFrame) -> DataFrame:
    """Compute mean severity without rain and at each rain intensity, for each city and type in the report grid."""
    mean_cols = [band_mean_severity(band).alias(f"{band}_avg") for band in IMPACT_BANDS]
    return grid_df.filter("type IS NOT NULL").select("city", "type", *mean_cols)


def rain_proportions(
    traffic_df: DataFrame,
    weather_df: DataFrame,
    types: Sequence[str],
    keys: Sequence[str] = ("city",),
) -> DataFrame:
    """Compute each intensity's percentage of all joined rows and of rain-matched rows, by city and requested type."""
    denominators = {"all": "all_rows", "rain": "rain_rows"}
    percentage_exprs = [
        f"try_divide(100D * {band}_count, {denominator}) AS {band}_pct_{suffix}"
        for suffix, denominator in denominators.items()
        for band in INTENSITIES
    ]
    return (
        _aggregate_all_cities(traffic_df, weather_df, types, keys)
        .selectExpr(
            "*", "no_weather_count + rain_count AS all_rows", "rain_count AS rain_rows"
        )
        .selectExpr("city", "type", *denominators.values(), *percentage_exprs)
    )


def direction(difference: Column, up: str = "up", down: str = "down") -> Column:
    """Label a mean severity difference ``up`` or ``down``, or with an empty string if null or within the threshold."""
    return (
        F.when(difference > NOTICEABLE_DIFFERENCE, up)
        .when(difference < -NOTICEABLE_DIFFERENCE, down)
        .otherwise("")
    )


def classify_severity_direction(
    traffic_df: DataFrame, weather_df: DataFrame, types: Sequence[str]
) -> DataFrame:
    """Classify whether mean severity increases or decreases in rain, by city and requested type."""
    return (
        _aggregate_all_cities(traffic_df, weather_df, types)
        .select("city", "type", *rain_comparison_columns(zero_is_missing=True))
        .select(
            "city",
            "type",
            "severity_difference",
            direction(F.col("severity_difference")).alias("direction"),
        )
    )


def build_state_rollup(
    traffic_df: DataFrame, weather_df: DataFrame, types: Sequence[str]
) -> DataFrame:
    """Compare severity per city, per state and overall. The join key includes state to separate same-named cities."""
    location_keys = ["state", "city"]
    filtered_df = filter_by_types(traffic_df, types).filter(
        all_not_null(*location_keys)
    )
    city_df = aggregate_by_band(
        filtered_df,
        build_rain_count_timeline(weather_df, keys=location_keys),
        ["type", *location_keys],
        RAIN_BANDS,
    )
    sum_cols = [
        F.sum(name).alias(name) for name in city_df.drop("type", *location_keys).columns
    ]
    level = F.expr(
        "CASE WHEN state IS NULL THEN 'all' WHEN city IS NULL THEN 'state' ELSE 'city' END AS level"
    )
    return (
        city_df.groupingSets(
            [["type", "state", "city"], ["type", "state"], ["type"]],
            "type",
            *location_keys,
        )
        .agg(*sum_cols)
        .select(
            level,
            *location_keys,
            "type",
            *rain_comparison_columns(zero_is_missing=False),
        )
    )


def severity_by_weather(
    traffic_df: DataFrame,
    weather_df: DataFrame,
    weather_types: Sequence[str] | None = None,
    keys: Sequence[str] = ("city",),
) -> DataFrame:
    """Compute the row count and mean severity by city, traffic type and weather type.

    A row that matches several weather types is counted under each. If ``weather_types`` is given,
    all other types are treated as no weather.
    """
    filtered_weather_df = (
        weather_df
        if weather_types is None
        else filter_by_types(weather_df, weather_types)
    )
    spans_df = to_spans(
        filtered_weather_df.filter(all_not_null("city", "type"))
    ).withColumnRenamed("type", "weather_type")
    return (
        build_count_timeline(spans_df, keys, "matches", {}, split_by=["weather_type"])
        .look_up(
            traffic_df.filter(all_not_null("city", "type")),
            to_epoch_micros("start_time"),
        )
        .fillna(NO_WEATHER, "weather_type")
        .groupBy("city", "type", "weather_type")
        .agg(*band_aggregates({"joined": "coalesce(matches, 1)"}))
        .select(
            "city",
            "type",
            "weather_type",
            F.col("joined_count").alias("joined_rows"),
            band_mean_severity("joined").alias("avg_severity"),
        )
    )


def scoped_severity_by_weather(
    traffic_df: DataFrame, weather_df: DataFrame, scope: ReportScope
) -> DataFrame:
    """Run ``severity_by_weather`` for the cities and traffic types in ``scope``, across all weather types."""
    scoped_traffic_df = filter_by_types(
        filter_by_cities(traffic_df, scope.cities), scope.types
    )
    return severity_by_weather(
        scoped_traffic_df,
        filter_by_cities(weather_df, scope.cities),
        keys=scope.match_keys,
    )


def _aggregate_all_cities(
    traffic_df: DataFrame,
    weather_df: DataFrame,
    types: Sequence[str],
    keys: Sequence[str] = ("city",),
) -> DataFrame:
    filtered_df = filter_by_types(traffic_df, types).filter("city IS NOT NULL")
    return aggregate_by_band(
        filtered_df,
        build_rain_count_timeline(weather_df, keys),
        ["city", "type"],
        ALL_BANDS,
    )
