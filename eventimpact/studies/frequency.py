"""Effect of rain on traffic event frequency."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventimpact.functions.clock import DAY, HOUR, SECOND, to_epoch_micros
from eventimpact.functions.columns import all_not_null
from eventimpact.operators.joins import join_summary
from eventimpact.operators.span_totals import with_covered_time
from eventimpact.operators.spans import to_spans
from eventimpact.operators.timeline import build_count_timeline
from eventimpact.rain.events import build_rain_spans
from eventimpact.rain.matching import wet_dry_counts, with_wet_flag
from eventimpact.rain.overlap import sum_traffic_within_spans
from eventimpact.rain.spells import rain_spells
from eventimpact.scope import filter_by_types
from eventimpact.scratch import materialize

CONTROL_LAG_HOURS = 168
DRY_DAY_CLASSES = (0, 1, 3, 7)


def compute_exposure_rates(
    traffic: DataFrame, weather: DataFrame, types: Sequence[str]
) -> DataFrame:
    """Compute the ratio of events per rainy hour to events per dry hour for each city and given type.

    A city's observation period runs from its earliest to its latest traffic start time.
    """
    valid_traffic = traffic.filter(all_not_null("city", "start_time"))
    periods = valid_traffic.groupBy("city").agg(
        F.min("start_time").alias("first"), F.max("start_time").alias("last")
    )
    exposure = with_covered_time(
        to_spans(periods, "first", "last"), build_rain_spans(weather), ["city"]
    ).selectExpr(
        "city",
        f"covered_micros / {HOUR} AS rain_hours",
        f"(span_end - span_start - covered_micros) / {HOUR} AS dry_hours",
    )
    counts = (
        with_wet_flag(filter_by_types(valid_traffic, types), weather)
        .groupBy("city", "type")
        .agg(*wet_dry_counts())
    )
    ratio = "try_divide(try_divide(wet_events, rain_hours), try_divide(dry_events, dry_hours)) AS rate_ratio"
    return counts.join(exposure, "city").selectExpr(
        "city", "type", "rain_hours", "dry_hours", "wet_events", "dry_events", ratio
    )


def first_rain_effect(traffic: DataFrame, weather: DataFrame) -> DataFrame:
    """Compute accidents per hour and mean severity during each city's rain spells, bucketed by preceding dry days.

    Oil and dust build up on dry roads, so they are expected to be most slippery in the first rain after a
    long dry period. Each city's first spell is excluded because the preceding dry period is unknown.
    """
    dry_days = F.col("dry_seconds_before") / (DAY // SECOND)
    spells = to_spans(
        rain_spells(weather).filter(dry_days.isNotNull()), "spell_start", "spell_end"
    ).select(
        "city",
        "spell_start",
        "span_start",
        "span_end",
        F.greatest(*(F.when(dry_days >= days, days) for days in DRY_DAY_CLASSES)).alias(
            "min_dry_days"
        ),
        F.expr("span_end - span_start AS micros"),
    )
    rain_hours = F.sum("micros") / HOUR
    return (
        sum_traffic_within_spans(materialize(spells, "spells"), traffic)
        .groupBy("city", "min_dry_days")
        .agg(
            F.count("*").alias("spells"),
            rain_hours.alias("rain_hours"),
            F.sum("traffic_rows").alias("traffic_rows"),
            F.try_divide(F.sum("accidents"), rain_hours).alias("accidents_per_hour"),
            F.try_divide(F.sum("severity_sum"), F.sum("rated_rows")).alias(
                "avg_severity"
            ),
        )
    )


def matched_week_control(traffic: DataFrame, weather: DataFrame) -> DataFrame:
    """Run a case-crossover study per type, comparing rain at each event's start with rain exactly a week earlier.

    Controls are matched on city, weekday and time of day. Rows whose control time precedes the city's
    first weather record are excluded, since the control would be misclassified as dry.

    Each rain span is duplicated with a one-week shift, so a single lookup covers both case and control.
    """
    weather_starts = weather.groupBy("city").agg(
        F.min("start_time").alias("record_start")
    )
    cases = traffic.filter(all_not_null("city", "type", "start_time")).selectExpr(
        "city",
        "type",
        "start_time",
        f"start_time - INTERVAL {CONTROL_LAG_HOURS} HOURS AS control_time",
    )
    cases = join_summary(cases, weather_starts, ["city"], "inner").filter(
        "control_time >= record_start"
    )
    rain = build_rain_spans(weather).withColumn(
        "lag", F.expr(f"explode(array(0L, {CONTROL_LAG_HOURS * HOUR}L))")
    )
    lagged_rain = rain.selectExpr(
        "city", "lag", "span_start + lag AS span_start", "span_end + lag AS span_end"
    )
    return (
        build_count_timeline(
            lagged_rain, ["city"], "matches", {"control_matches": "lag > 0"}
        )
        .look_up(cases, to_epoch_micros("start_time"))
        .fillna(0, ["matches", "control_matches"])
        .selectExpr(
            "*",
            "matches > control_matches AS wet",
            "control_matches > 0 AS control_wet",
        )
        .groupBy("type")
        .agg(
            F.expr("count_if(wet AND control_wet) AS both_wet"),
            F.expr("count_if(wet AND NOT control_wet) AS event_only"),
            F.expr("count_if(NOT wet AND control_wet) AS control_only"),
            F.expr("count_if(NOT wet AND NOT control_wet) AS neither"),
        )
        .withColumn("odds_ratio", F.try_divide("event_only", "control_only"))
    )
