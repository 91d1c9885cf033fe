"""Timing of the rain effect: relative to the start and end of rain, by weekday and hour, and by month."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventimpact.functions.clock import HOUR, month_start, time_bin, to_epoch_micros
from eventimpact.functions.columns import all_not_null, string_array_literal
from eventimpact.functions.time_zones import to_local_time
from eventimpact.operators.interval_join import join_points_to_spans
from eventimpact.operators.joins import join_summary
from eventimpact.operators.spans import DAY_BINS
from eventimpact.operators.timeline import (
    BUSY_DAY_SPANS,
    build_count_timeline,
    build_max_end_timeline,
)
from eventimpact.rain.events import build_rain_spans
from eventimpact.rain.matching import wet_dry_counts, wet_dry_means, with_wet_flag
from eventimpact.rain.spells import find_rain_onsets
from eventimpact.scope import filter_by_types
from eventimpact.scratch import materialize

DRYING_HOURS = (1, 6, 24)
ONSET_HOURS = 6


def time_since_rain(traffic: DataFrame, weather: DataFrame) -> DataFrame:
    """Compute event count and mean severity per city, type and phase (raining, or time since the rain stopped).

    The phase is derived from the maximum end time of the rain spans that have already started. Beyond the
    last ``DRYING_HOURS`` threshold, it depends only on whether the city has had any earlier rain.
    """
    rain = build_rain_spans(weather)
    recent_rain = build_max_end_timeline(rain, ["city"], memory=DRYING_HOURS[-1] * HOUR)
    first_rain = rain.groupBy("city").agg(F.min("span_start").alias("first_rain"))
    events = traffic.filter(all_not_null("city", "type", "start_time")).withColumn(
        "at", to_epoch_micros("start_time")
    )

    micros_since_rain = F.col("at") - F.col("reach")
    phase = F.when(micros_since_rain <= 0, "raining")
    for hours in DRYING_HOURS:
        phase = phase.when(micros_since_rain <= hours * HOUR, f"within_{hours}h")
    phase = phase.when(
        F.expr("first_rain < at"), f"over_{DRYING_HOURS[-1]}h"
    ).otherwise("no_earlier_rain")
    return (
        recent_rain.look_up(join_summary(events, first_rain, ["city"]), F.col("at"))
        .groupBy("city", "type", phase.alias("phase"))
        .agg(F.count("*").alias("event_count"), F.avg("severity").alias("avg_severity"))
    )


def compute_onset_profile(
    traffic: DataFrame,
    weather: DataFrame,
    types: Sequence[str],
    hours: int = ONSET_HOURS,
) -> DataFrame:
    """Compute event count and mean severity for each given type and hour offset from the onset of a rain spell.

    Events are joined directly to nearby onsets, except on skewed city-days with many onsets, which are
    pre-aggregated into counts. Both paths keep the join fan-out bounded.
    """
    is_busy = (
        F.count("*").over(Window.partitionBy(DAY_BINS.column, "city")) > BUSY_DAY_SPANS
    )
    onsets = materialize(
        DAY_BINS.place(find_rain_onsets(weather), "at").select(
            "city", "at", is_busy.alias("busy")
        ),
        "onsets",
    )
    events = filter_by_types(traffic, types).select(
        "city", "type", "severity", to_epoch_micros("start_time").alias("start")
    )
    matched_events = _join_nearby_onsets(
        events, onsets.filter("NOT busy"), hours
    ).unionByName(_weight_by_onset_count(events, onsets.filter("busy"), hours))
    hour_spine = (
        traffic.sparkSession.range(1, numPartitions=1)
        .select(F.explode(string_array_literal(types)).alias("type"))
        .selectExpr("type", f"explode(sequence({-hours}, {hours - 1})) AS hour_offset")
    )
    return (
        matched_events.unionByName(hour_spine, allowMissingColumns=True)
        .groupBy("type", "hour_offset")
        .agg(
            F.expr("coalesce(sum(onsets), 0) AS event_count"),
            F.expr(
                "sum(onsets * severity) / sum(IF(severity IS NULL, NULL, onsets)) AS avg_severity"
            ),
        )
    )


def _join_nearby_onsets(events: DataFrame, onsets: DataFrame, hours: int) -> DataFrame:
    """Return a row of weight 1 per event and nearby onset, using a single span per onset to cover all offsets."""
    bounds = (
        f"at - {hours * HOUR} AS span_start",
        f"at + {hours * HOUR - 1} AS span_end",
    )
    onset_spans = onsets.selectExpr("city", "at", *bounds)
    pairs = join_points_to_spans(
        events, onset_spans, ["city"], F.col("start"), how="inner"
    )
    offset = time_bin("start - at", HOUR).cast("int").alias("hour_offset")
    return pairs.select("type", offset, "severity", F.expr("1L AS onsets"))


def _weight_by_onset_count(
    events: DataFrame, onsets: DataFrame, hours: int
) -> DataFrame:
    """Return a single row per event and hour offset, weighted by the number of matching ``onsets``."""
    offset_spans = (
        onsets.selectExpr(
            "city", "at", f"explode(sequence({-hours}, {hours - 1})) AS hour_offset"
        )
        .selectExpr("city", "hour_offset", f"at + hour_offset * {HOUR} AS span_start")
        .withColumn("span_end", F.col("span_start") + (HOUR - 1))
    )
    counts = build_count_timeline(
        offset_spans, ["city"], "onsets", {}, split_by=["hour_offset"]
    )
    return counts.look_up(events, F.col("start"), how="inner").select(
        "type", "hour_offset", "severity", "onsets"
    )


def compute_monthly_impact(traffic: DataFrame, weather: DataFrame) -> DataFrame:
    """Compute the wet-minus-dry severity difference per city and UTC month, along with the previous month's value."""
    month_window = Window.partitionBy("city").orderBy("month_start")
    is_consecutive_month = F.lag("month_start").over(month_window) == F.add_months(
        "month_start", -1
    )
    return (
        with_wet_flag(traffic.filter(all_not_null("city", "start_time")), weather)
        .groupBy("city", month_start("start_time").alias("month_start"))
        .agg(*wet_dry_counts(), *wet_dry_means())
        .withColumn("difference", F.expr("wet_avg - dry_avg"))
        .withColumn(
            "previous_difference",
            F.when(is_consecutive_month, F.lag("difference").over(month_window)),
        )
    )


def local_hour_profile(traffic: DataFrame, weather: DataFrame) -> DataFrame:
    """Aggregate wet and dry traffic by local weekday (1 is Monday) and hour; unknown local times form a null group."""
    local_traffic = (
        traffic.withColumn("local", to_local_time("start_time", "time_zone"))
        .withColumn("local_weekday", F.expr("weekday(CAST(local AS DATE)) + 1"))
        .withColumn("local_hour", F.hour("local"))
    )
    return (
        with_wet_flag(local_traffic, weather)
        .groupBy("local_weekday", "local_hour")
        .agg(*wet_dry_counts(), *wet_dry_means())
    )
