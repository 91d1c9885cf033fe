"""Estimate the effect of rain on severity, controlling for confounders with fixed effects."""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventimpact.functions.columns import all_not_null
from eventimpact.operators.joins import join_summary
from eventimpact.operators.revisions import get_latest_reports
from eventimpact.rain.matching import with_wet_flag
from eventimpact.scratch import materialize
from eventimpact.traffic import local_start_time

_Z_95 = 1.959964
_ROAD_KEYS = ["city", "type", "street"]
_SUM_COLUMNS = ["events", "wet_events", "severity", "wet_severity"]

# Each city has one fixed effect per *period*: the 24 hours of the day, followed by the four seasons.
_HOURS = 24
_PERIODS = _HOURS + 4

# Residual variation in rain below this threshold is treated as rounding error.
_MIN_TREATMENT_VARIATION = 1e-6


def estimate_rain_effect(traffic: DataFrame, weather: DataFrame) -> DataFrame:
    """Estimate the ``effect`` of rain on severity per city, with its standard error and 95% confidence interval.

    The regression includes fixed effects for each (street, event type) pair, local hour and season.
    ``compared_events`` counts the events in (street, event type) groups that have both wet and dry
    events. Rain affects a whole city at once, so same-day events are not independent and the standard
    error is clustered by day. ``crude_difference`` is the unadjusted difference in means, for
    comparison.

    The effect is causal only if there are no other confounders, and it is conditional on an event
    occurring. It is null when the wet flag is collinear with the fixed effects. The standard error is
    null unless at least two days had comparable wet events.
    """
    cells = _remove_time_effects(
        materialize(_aggregate_hourly_cells(traffic, weather), "cells")
    )
    road_means = cells.groupBy(*_ROAD_KEYS).agg(
        F.expr("sum(wet_events) / sum(events) AS wet_share"),
        *(
            F.expr(f"sum(events * {name}) / sum(events) AS mean_{name}")
            for name in "xy"
        ),
    )
    # Demeaning by road removes the remaining fixed effects, so the slope of y on x is the rain effect.
    daily_stats = (
        join_summary(cells, road_means, _ROAD_KEYS)
        .groupBy("city", "day")
        .agg(
            *(F.sum(name).alias(name) for name in _SUM_COLUMNS),
            F.expr("sum(IF(wet_share > 0 AND wet_share < 1, events, 0)) AS compared"),
            F.expr("bool_or(wet_events > 0 AND wet_share < 1) AS is_wet_day"),
            F.expr("sum(events * (x - mean_x) * (y - mean_y)) AS xy"),
            F.expr("sum(events * pow(x - mean_x, 2)) AS xx"),
        )
    )
    city_stats = daily_stats.groupBy("city").agg(
        *(F.sum(name).alias(name) for name in (*_SUM_COLUMNS, "compared", "xx")),
        F.count_if("is_wet_day").alias("wet_days"),
        F.expr(
            f"IF(sum(xx) > {_MIN_TREATMENT_VARIATION}, sum(xy) / sum(xx), NULL) AS effect"
        ),
        F.expr("sum(xy * xy) AS xy_xy"),
        F.expr("sum(xy * xx) AS xy_xx"),
        F.expr("sum(xx * xx) AS xx_xx"),
    )

    sum_squared_scores = (
        "greatest(xy_xy - 2 * effect * xy_xx + effect * effect * xx_xx, 0)"
    )
    dry_mean = "try_divide(severity - wet_severity, events - wet_events)"
    return (
        city_stats.withColumn("dof", F.expr("IF(wet_days > 1, wet_days - 1, NULL)"))
        .withColumn(
            "std_error",
            F.expr(f"try_divide(sqrt({sum_squared_scores} * wet_days / dof), xx)"),
        )
        .withColumn("margin", F.expr(f"{_t_critical_value_sql('dof')} * std_error"))
        .selectExpr(
            "city",
            "wet_events",
            "events - wet_events AS dry_events",
            "compared AS compared_events",
            "wet_days",
            f"try_divide(wet_severity, wet_events) - {dry_mean} AS crude_difference",
            "effect",
            "std_error",
            "effect - margin AS ci_low",
            "effect + margin AS ci_high",
        )
    )


def _aggregate_hourly_cells(traffic: DataFrame, weather: DataFrame) -> DataFrame:
    """Aggregate the latest reports with a severity by road, local hour and wet flag, keeping null types and streets."""
    events = get_latest_reports(
        traffic, ["city", "type", "severity", "start_time", "time_zone", "street"]
    )
    return (
        with_wet_flag(
            events.where(all_not_null("city", "severity", "start_time")),
            weather,
            distinct=True,
        )
        .withColumn("local", local_start_time())
        .withColumns(
            {
                "hour": F.hour("local"),
                "season": F.expr(f"{_HOURS} + int(pmod(month(local), 12) DIV 3)"),
                "day": F.col("local").cast("date"),
            }
        )
        .fillna("", ["type", "street"])
        .groupBy(*_ROAD_KEYS, "hour", "season", "day", "wet")
        .agg(F.count("*").alias("events"), F.sum("severity").alias("severity"))
        .selectExpr(
            "*",
            "IF(wet, events, 0) AS wet_events",
            "IF(wet, severity, 0) AS wet_severity",
        )
    )


def _remove_time_effects(cells: DataFrame) -> DataFrame:
    """Add ``x`` (wet flag) and ``y`` (mean severity), each with the city's hour and season effects subtracted.

    There are too many roads to one-hot encode, so their fixed effects are absorbed: the normal equations
    for the periods are the cross products of the cells minus those of the road totals.
    """
    period_counts = {
        f"in_{period}": f"IF({period} IN (hour, season), events, 0)"
        for period in range(_PERIODS)
    }
    measures = period_counts | {name: name for name in ("wet_events", "severity")}

    def aggregate_totals(keys: list[str], sign: int) -> DataFrame:
        sums = (F.expr(f"sum({expr}) AS {name}") for name, expr in measures.items())
        return (
            cells.groupBy(*keys)
            .agg((sign / F.sum("events")).alias("scale"), *sums)
            .drop(*keys[1:])
        )

    cross_products = F.array(
        *(F.expr(f"sum(scale * events * {name})") for name in measures)
    )
    effects = (
        aggregate_totals(["city", "hour", "season"], 1)
        .union(aggregate_totals(_ROAD_KEYS, -1))
        .select("*", F.posexplode(F.array(*period_counts)).alias("period", "events"))
        .where("events > 0")
        .groupBy("city", "period")
        .agg(cross_products.alias("products"))
        .groupBy("city")
        .applyInPandas(
            _solve_time_effects, "city string, on_x array<double>, on_y array<double>"
        )
    )
    return join_summary(cells, effects, ["city"]).selectExpr(
        *cells.columns,
        "wet_events / events - on_x[hour] - on_x[season] AS x",
        "severity / events - on_y[hour] - on_y[season] AS y",
    )


def _solve_time_effects(equations: pd.DataFrame) -> pd.DataFrame:
    """Solve one city's normal equations (at most 28). They are singular, but all solutions give the same residuals."""
    cross_products = np.zeros((_PERIODS, _PERIODS + 2))
    cross_products[equations["period"]] = np.stack(equations["products"])
    eigvals, eigvecs = np.linalg.eigh(cross_products[:, :_PERIODS])
    nonzero = eigvals > max(_MIN_TREATMENT_VARIATION, 1e-11 * eigvals[-1])
    x_effects, y_effects = (
        eigvecs[:, nonzero]
        / eigvals[nonzero]
        @ eigvecs[:, nonzero].T
        @ cross_products[:, _PERIODS:]
    ).T
    return pd.DataFrame(
        {"city": equations["city"][:1], "on_x": [x_effects], "on_y": [y_effects]}
    )


def _t_critical_value_sql(dof: str) -> str:
    """Build SQL for the 97.5% quantile of Student's t, using a truncated Fisher expansion (table value for dof = 1)."""
    g1 = (_Z_95**3 + _Z_95) / 4
    g2 = (5 * _Z_95**5 + 16 * _Z_95**3 + 3 * _Z_95) / 96
    g3 = (3 * _Z_95**7 + 19 * _Z_95**5 + 17 * _Z_95**3 - 15 * _Z_95) / 384
    return f"IF({dof} = 1, 12.706D, {_Z_95}D + {g1}D / {dof} + {g2}D / pow({dof}, 2) + {g3}D / pow({dof}, 3))"
