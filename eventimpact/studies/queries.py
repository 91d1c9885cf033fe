"""Query entry points that run each study on the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from eventimpact.sources.tables import Tables
from eventimpact.studies import (
    bootstrap,
    daily,
    durations,
    frequency,
    load,
    sampling,
    sensitivity,
    significance,
    streets,
    timing,
)


def severity_difference_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run Welch's t-test on wet versus dry mean severity for each city and type."""
    tables = Tables(spark, data_dir)
    return significance.welch_test(tables.traffic, tables.weather)


def bootstrap_difference_interval(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a 95% bootstrap confidence interval for the wet-minus-dry severity difference per city and type."""
    tables = Tables(spark, data_dir)
    return bootstrap.bootstrap_difference_intervals(tables.traffic, tables.weather)


def severity_intensity_association(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the association between each type's severity distribution and rain intensity."""
    tables = Tables(spark, data_dir)
    return significance.compute_intensity_association(tables.traffic, tables.weather)


def mix_adjusted_difference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the rain effect on severity per city, with and without adjusting for the event type mix."""
    tables = Tables(spark, data_dir)
    return significance.mix_adjusted_difference(tables.traffic, tables.weather)


def report_sensitivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recheck each reported rain effect without duplicates, stale reports, city name collisions or stuck sensors."""
    tables = Tables(spark, data_dir)
    return sensitivity.report_sensitivity(
        tables.traffic, tables.weather, tables.report_types()
    )


def rain_exposure_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare events per rainy hour with events per dry hour for each city and report type."""
    tables = Tables(spark, data_dir)
    return frequency.compute_exposure_rates(
        tables.traffic, tables.weather, tables.report_types()
    )


def first_rain_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute accidents per hour of rain in each city, by length of the preceding dry period."""
    tables = Tables(spark, data_dir)
    return frequency.first_rain_effect(tables.traffic, tables.weather)


def matched_week_control(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the rain odds ratio for each type, using the same time one week earlier as the control."""
    tables = Tables(spark, data_dir)
    return frequency.matched_week_control(tables.traffic, tables.weather)


def time_since_rain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute event counts and mean severity by time since the city's last rain."""
    tables = Tables(spark, data_dir)
    return timing.time_since_rain(tables.traffic, tables.weather)


def rain_onset_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an hourly profile of each report type, from six hours before rain onset to six hours after."""
    tables = Tables(spark, data_dir)
    return timing.compute_onset_profile(
        tables.traffic, tables.weather, tables.report_types()
    )


def monthly_rain_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the rain effect on severity per city and month."""
    tables = Tables(spark, data_dir)
    return timing.compute_monthly_impact(tables.traffic, tables.weather)


def local_hour_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate wet and dry traffic by local weekday and hour, to separate rush-hour effects from weather."""
    tables = Tables(spark, data_dir)
    return timing.local_hour_profile(tables.traffic, tables.weather)


def daily_city_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a daily panel per city with event counts, rain hours and a 7-day moving average."""
    tables = Tables(spark, data_dir)
    return daily.build_daily_panel(tables.traffic, tables.weather)


def peak_open_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each city's peak concurrent event count and whether it was raining at the time."""
    tables = Tables(spark, data_dir)
    return load.find_peak_concurrent_events(tables.traffic, tables.weather)


def duration_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact duration percentiles and mean affected road length by type and rain intensity."""
    tables = Tables(spark, data_dir)
    return durations.compute_duration_percentiles(tables.traffic, tables.weather)


def approx_duration_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate p50, p90 and p99 durations of wet and dry events for each city and type."""
    tables = Tables(spark, data_dir)
    return durations.estimate_duration_quantiles(tables.traffic, tables.weather)


def rain_accident_streets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each city's top five streets by number of accidents in rain."""
    tables = Tables(spark, data_dir)
    return streets.find_top_accident_streets(tables.traffic, tables.weather)


def approx_affected_streets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct streets with events in rain per state, by month and overall."""
    tables = Tables(spark, data_dir)
    return streets.estimate_affected_streets(tables.traffic, tables.weather)


def frequent_rain_streets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the streets that account for at least 0.1% of all events in rain."""
    tables = Tables(spark, data_dir)
    return streets.find_frequent_streets(tables.traffic, tables.weather)


def stratified_traffic_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draw a deterministic, weighted stratified sample that covers rare cities, rare types and wet events."""
    tables = Tables(spark, data_dir)
    return sampling.stratified_sample(tables.traffic, tables.weather)
