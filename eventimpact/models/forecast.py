"""Forecast daily traffic event counts per city.

Daily counts are modelled as Poisson with mean ``city level x weekday factor x rain factor``. The factors
are pooled across cities, because small towns have too little data to estimate their own weekly seasonality.
"""

import math
from datetime import date

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventimpact.models.glm import fit_glm, poisson
from eventimpact.scratch import materialize
from eventimpact.studies.daily import count_daily_events, fill_missing_days

MIN_ACTIVE_DAYS = 14
LEVEL_HALF_LIFE_DAYS = 365


def forecast_month(
    traffic: DataFrame, weather: DataFrame, first_day: date
) -> DataFrame:
    """Return actual and predicted daily counts from ``first_day`` to month end, for each city with enough history.

    The model is trained only on earlier traffic; the month's observed rain is a proxy for a weather forecast.
    The prediction is the median count, which minimises the expected absolute error.
    """
    is_history = F.col("event_date") < first_day
    daily_counts = count_daily_events(traffic)
    date_ranges = (
        daily_counts.filter(is_history)
        .groupBy("city")
        .agg(F.min("event_date").alias("first_date"), F.count("*").alias("active_days"))
        .filter(f"active_days >= {MIN_ACTIVE_DAYS}")
        .withColumn("last_date", F.last_day(F.lit(first_day)))
    )
    city_days = materialize(
        fill_missing_days(date_ranges, daily_counts, weather), "city-days"
    )
    age_days = F.date_diff(F.lit(first_day), "event_date")
    history = city_days.filter(is_history).withColumn(
        "recency", F.pow(0.5, age_days / LEVEL_HALF_LIFE_DAYS)
    )

    factor = _fit_factor(
        history.join(_estimate_baseline_levels(history, F.lit(1)), "city")
    )
    return (
        city_days.filter(~is_history)
        .join(_estimate_baseline_levels(history, factor), "city")
        .withColumn("predicted_events", _poisson_median(F.col("level") * factor))
        .selectExpr(
            "city", "event_date", "event_count AS actual_events", "predicted_events"
        )
    )


def _estimate_baseline_levels(history: DataFrame, factor: Column) -> DataFrame:
    """Estimate each city's baseline daily event count (at a factor of 1), weighted by recency."""
    level = F.try_divide(
        F.expr("sum(recency * event_count)"), F.sum(F.col("recency") * factor)
    )
    return history.groupBy("city").agg(level.alias("level"))


def _fit_factor(history: DataFrame) -> Column:
    """Fit the weekday and rain factors on at most 7 x 25 cells and return their product as a column expression."""
    cells = (
        history.groupBy(F.weekday("event_date"), F.round("rain_hours") / 24)
        .agg(F.expr("sum(recency * event_count)"), F.expr("sum(recency * level)"))
        .collect()
    )
    weekdays, rain_shares, observed, expected = (
        np.array(sorted(cells), dtype=float).reshape(-1, 4).T
    )
    design = np.column_stack([np.eye(7)[weekdays.astype(int)], rain_shares])
    *weekday_coefs, rain_coef = fit_glm(design, observed, expected, poisson).tolist()
    return F.exp(
        F.get(F.lit(weekday_coefs), F.weekday("event_date"))
        + F.col("rain_hours") / 24 * rain_coef
    )


def _poisson_median(mean: Column) -> Column:
    """Return the standard closed-form approximation of the Poisson median, or 0 if ``mean`` is at most ln 2."""
    return F.when(mean <= math.log(2), 0.0).otherwise(
        F.floor(mean + 1 / 3 - 0.02 / mean)
    )
