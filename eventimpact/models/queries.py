"""Query entry points that run the models on the tables in a data directory."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from eventimpact.models import (
    accident_odds,
    causal,
    city_clusters,
    event_models,
    forecast,
    severity_effects,
)
from eventimpact.sources.tables import Tables

# Predictive models are trained on events that start before this date and evaluated on the rest.
HOLDOUT_START = date(2020, 12, 1)


def severity_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the effect of each rain intensity on severity, with a fixed effect per (city, type) pair."""
    tables = Tables(spark, data_dir)
    return severity_effects.estimate_intensity_effects(tables.traffic, tables.weather)


def causal_rain_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the effect of rain on severity per city, with uncertainty, adjusted for road, hour, season and type."""
    tables = Tables(spark, data_dir)
    return causal.estimate_rain_effect(tables.traffic, tables.weather)


def accident_odds_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate how rain intensity and weekends change the odds that an event is an accident, per state."""
    tables = Tables(spark, data_dir)
    return accident_odds.compute_odds_ratios(tables.traffic, tables.weather)


def city_profile_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster cities by their distribution of traffic event types and their exposure to rain."""
    tables = Tables(spark, data_dir)
    return city_clusters.cluster_cities(
        tables.traffic, tables.weather, tables.report_types()
    )


def severe_event_classifier(
    spark: SparkSession, data_dir: str, holdout_start: date = HOLDOUT_START
) -> DataFrame:
    """Predict the probability that each holdout event is severe, training on earlier events."""
    tables = Tables(spark, data_dir)
    return event_models.predict_severe(tables.traffic, tables.weather, holdout_start)


def clearance_time_model(
    spark: SparkSession, data_dir: str, holdout_start: date = HOLDOUT_START
) -> DataFrame:
    """Predict the duration of each holdout event, training on earlier events."""
    tables = Tables(spark, data_dir)
    return event_models.predict_duration(tables.traffic, tables.weather, holdout_start)


def daily_volume_forecast(
    spark: SparkSession, data_dir: str, holdout_start: date = HOLDOUT_START
) -> DataFrame:
    """Forecast each city's daily event counts for the holdout month from its history and that month's rain."""
    tables = Tables(spark, data_dir)
    return forecast.forecast_month(tables.traffic, tables.weather, holdout_start)
