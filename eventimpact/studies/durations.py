"""Effect of rain on traffic event duration."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventimpact.functions.clock import minutes_between
from eventimpact.operators.quantiles import compute_exact_quantiles
from eventimpact.rain.matching import with_rain_condition, with_wet_flag
from eventimpact.scratch import materialize

EXACT_QUANTILES = {"median_minutes": 0.5, "p90_minutes": 0.9}
ESTIMATED_QUANTILES = {"p50_minutes": 0.5, "p90_minutes": 0.9, "p99_minutes": 0.99}

# The rank error of an estimate is at most the row count divided by this value.
SKETCH_ACCURACY = 2000


def compute_duration_percentiles(traffic: DataFrame, weather: DataFrame) -> DataFrame:
    """Compute exact duration percentiles and the mean affected road length per type and rain condition."""
    group_cols = ["type", "condition"]
    finite_distance = F.expr(
        "IF(abs(distance_mi) < CAST('Infinity' AS DOUBLE), distance_mi, NULL)"
    )
    histogram = materialize(
        with_rain_condition(_with_valid_durations(traffic), weather)
        .groupBy(*group_cols, "minutes")
        .agg(
            F.count("*").alias("events"),
            F.sum(finite_distance).alias("miles"),
            F.count(finite_distance).alias("measured"),
        ),
        "durations",
    )
    totals = histogram.groupBy(*group_cols).agg(
        F.sum("events").alias("event_count"),
        F.expr("try_divide(sum(miles), sum(measured)) AS avg_distance_mi"),
    )
    quantiles = compute_exact_quantiles(
        histogram, group_cols, "minutes", "events", EXACT_QUANTILES
    )
    return totals.join(quantiles, group_cols).select(
        *group_cols, "event_count", *EXACT_QUANTILES, "avg_distance_mi"
    )


def estimate_duration_quantiles(traffic: DataFrame, weather: DataFrame) -> DataFrame:
    """Estimate p50, p90 and p99 durations per city, type and wet flag using mergeable sketches."""
    estimates = F.percentile_approx(
        "minutes", list(ESTIMATED_QUANTILES.values()), SKETCH_ACCURACY
    )
    return (
        with_wet_flag(
            _with_valid_durations(traffic).filter("city IS NOT NULL"), weather
        )
        .groupBy("city", "type", "wet")
        .agg(F.count("*").alias("event_count"), estimates.alias("estimates"))
        .withColumns(
            {name: F.get("estimates", i) for i, name in enumerate(ESTIMATED_QUANTILES)}
        )
        .drop("estimates")
    )


def _with_valid_durations(traffic: DataFrame) -> DataFrame:
    valid_traffic = traffic.filter("type IS NOT NULL AND start_time <= end_time")
    return valid_traffic.withColumn(
        "minutes", minutes_between("start_time", "end_time")
    )
