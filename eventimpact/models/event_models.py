"""Predict a new event's severity and duration from the features available at its start time.

Both models are additive, in log-odds and log minutes respectively, with a separate effect for every level of every
categorical feature. Events with identical features are aggregated into weighted cells, and the effects are fitted
stagewise as smoothed means. Effects are computed by aggregation and applied by joins, so the list of cities is never
collected to the driver, and unseen or null values contribute no effect.
"""

from collections.abc import Sequence
from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventimpact.functions.clock import is_weekend, minutes_between
from eventimpact.operators.joins import fits_broadcast, join_in_buckets
from eventimpact.operators.revisions import get_latest_reports
from eventimpact.rain.matching import with_rain_condition
from eventimpact.scratch import materialize
from eventimpact.traffic import day_part, local_start_time, road_class

SEVERE_THRESHOLD = 3

# Each grouping is fitted to the residuals of the preceding ones.
_GROUPINGS = (
    ("type",),
    ("condition",),
    ("day_part", "weekend"),
    ("road_class",),
    ("city",),
    ("city", "type"),
)


class _Family(NamedTuple):
    """A model family: SQL templates for the link and its inverse, and a fallback mean for empty training data."""

    link: str
    inverse: str
    untrained_mean: float


_PROBABILITY_FAMILY = _Family("ln(({0}) / (1 - ({0})))", "1 / (1 + exp(-({0})))", 0.5)
_LOG_DURATION_FAMILY = _Family("({0})", "({0})", 3.4)

# Number of pseudo-observations used to shrink each effect towards zero.
_SMOOTHING_EVENTS = 20


def predict_severe(
    traffic: DataFrame, weather: DataFrame, holdout_start: date
) -> DataFrame:
    """Return the actual ``severe`` flag and its predicted ``probability`` for each event on or after ``holdout_start``."""
    training, holdout = _split_train_holdout(traffic, weather, holdout_start)
    predictions = _predict(
        training.withColumn("label", F.col("severe").cast("double")),
        holdout,
        _GROUPINGS,
        _PROBABILITY_FAMILY,
    )
    return predictions.selectExpr("event_id", "severe", "prediction AS probability")


def predict_duration(
    traffic: DataFrame, weather: DataFrame, holdout_start: date
) -> DataFrame:
    """Return the actual and predicted duration in minutes for each event on or after ``holdout_start``.

    Durations are skewed, so the model fits their logarithm and predicts a geometric rather than arithmetic mean.
    """
    training, holdout = _split_train_holdout(traffic, weather, holdout_start)
    labelled = training.withColumn("label", F.log("actual_minutes"))
    predictions = _predict(
        labelled,
        holdout,
        (*_GROUPINGS[:2], ("severity",), *_GROUPINGS[2:]),
        _LOG_DURATION_FAMILY,
    )
    return predictions.selectExpr(
        "event_id", "actual_minutes", "exp(prediction) AS predicted_minutes"
    )


def _split_train_holdout(
    traffic: DataFrame, weather: DataFrame, holdout_start: date
) -> tuple[DataFrame, DataFrame]:
    """Add features and outcomes to the latest reports and split them into (training, holdout) at ``holdout_start``."""
    reports = get_latest_reports(
        traffic,
        ["type", "severity", "start_time", "end_time", "city", "time_zone", "street"],
    )
    enriched = (
        reports.filter("start_time IS NOT NULL")
        .withColumn("local", local_start_time())
        .withColumns(
            {
                "road_class": road_class(),
                "day_part": day_part("local"),
                "weekend": is_weekend("local"),
                "actual_minutes": F.when(
                    F.expr("start_time < end_time"),
                    minutes_between("start_time", "end_time"),
                ),
                "is_held_out": F.col("start_time").cast("date") >= holdout_start,
            }
        )
    )
    with_rain = with_rain_condition(enriched, weather, distinct=True)
    features = materialize(
        with_rain.drop("start_time", "end_time", "local", "time_zone", "street"),
        "features",
    )
    events = features.selectExpr("*", f"severity >= {SEVERE_THRESHOLD} AS severe")
    return events.filter("NOT is_held_out"), events.filter("is_held_out")


def _predict(
    training: DataFrame,
    holdout: DataFrame,
    groupings: Sequence[Sequence[str]],
    family: _Family,
) -> DataFrame:
    """Fit on ``training`` and add the expected ``label`` to ``holdout`` as a ``prediction`` column."""
    feature_cols = dict.fromkeys(name for keys in groupings for name in keys)
    aggregates = F.avg("label").alias("label"), F.count("*").alias("events")
    cells = materialize(
        training.filter("label IS NOT NULL").groupBy(*feature_cols).agg(*aggregates),
        "training-cells",
    )
    event_count, label_sum = cells.agg(
        F.sum("events"), F.expr("sum(events * label)")
    ).first()
    if not event_count:
        return holdout.withColumn("prediction", F.lit(family.untrained_mean))

    intercept = F.expr(
        family.link.format(
            f"{(label_sum + family.untrained_mean) / (event_count + 1)!r}D"
        )
    )
    cells, holdout = (df.withColumn("offset", intercept) for df in (cells, holdout))
    for keys in groupings:
        effects = materialize(
            _estimate_smoothed_effects(cells, keys, family), "effects"
        )
        can_broadcast = fits_broadcast(effects)
        cells, holdout = (
            join_in_buckets(
                df, effects, keys, how="left", broadcast=can_broadcast, salt_hot=True
            )
            .withColumn("offset", F.expr("offset + coalesce(effect, 0)"))
            .drop("effect")
            for df in (cells, holdout)
        )
    return holdout.withColumn("prediction", F.expr(family.inverse.format("offset")))


def _estimate_smoothed_effects(
    cells: DataFrame, keys: Sequence[str], family: _Family
) -> DataFrame:
    """Compute the link-scale difference between each group's smoothed mean and the mean predicted by ``offset``."""
    smoothed_mean = (
        f"(total + {_SMOOTHING_EVENTS} * expected) / (events + {_SMOOTHING_EVENTS})"
    )
    return (
        cells.groupBy(*keys)
        .agg(
            F.sum("events").alias("events"),
            F.expr("sum(events * label) AS total"),
            F.expr(
                f"sum(events * {family.inverse.format('offset')}) / sum(events) AS expected"
            ),
        )
        .selectExpr(
            *keys,
            f"{family.link.format(smoothed_mean)} - {family.link.format('expected')} AS effect",
        )
    )
