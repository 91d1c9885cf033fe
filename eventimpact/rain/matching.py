"""Match traffic rows to the rain events active at their start time.

A rain row matches a traffic row if both have the same city and the rain's closed interval contains the
traffic row's ``start_time``. The functions differ in how they handle multiple matches: return every
pair, count the matches, keep the highest intensity, or add a boolean flag. Only ``join_traffic_to_rain``
produces the pairs; the others use a timeline lookup and return one row per input row.

Pass ``distinct=True`` for aggregated input, such as the latest report per event. This skips the
check for heavily duplicated rows, which would recompute the input.
"""

from collections.abc import Mapping, Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventimpact.functions.clock import to_epoch_micros
from eventimpact.functions.columns import translate
from eventimpact.operators.best_span import build_best_span_timeline
from eventimpact.operators.interval_join import join_points_to_spans
from eventimpact.operators.revisions import get_latest_reports
from eventimpact.operators.spans import DAY_BINS
from eventimpact.operators.timeline import (
    Timeline,
    build_count_timeline,
    build_coverage_timeline,
    build_sum_timeline,
)
from eventimpact.rain.events import (
    CODE_COUNTS,
    NO_WEATHER,
    RAIN,
    RAIN_CODES,
    UNKNOWN_CODE,
    max_active_rain_code,
    build_labelled_rain_spans,
    build_rain_spans,
)
from eventimpact.scratch import materialize

DRY = "Dry"
RAIN_CONDITIONS = {code: name for name, code in RAIN_CODES.items()} | {
    UNKNOWN_CODE: "Unknown"
}

# SQL predicates for the wet and dry comparison groups, based on the flag added by ``with_wet_flag``.
WET_DRY_FILTERS = {"wet": "wet", "dry": "NOT wet"}


def join_traffic_to_rain(traffic_df: DataFrame, weather_df: DataFrame) -> DataFrame:
    """Left join traffic to rain, returning one row per match and labelling unmatched rows ``NO_WEATHER``.

    Adds ``weather_type``, ``weather_event_id`` and ``rain_code``.
    """
    joined_df = join_points_to_spans(
        traffic_df,
        build_labelled_rain_spans(weather_df),
        ["city"],
        to_epoch_micros("start_time"),
    )
    weather_type = F.when(F.col("rain_code").isNull(), NO_WEATHER).otherwise(RAIN)
    return joined_df.select(
        *traffic_df.columns,
        weather_type.alias("weather_type"),
        "weather_event_id",
        "rain_code",
    )


def with_rain_counts(
    traffic_df: DataFrame,
    weather_df: DataFrame,
    total: str = "matches",
    subsets: Mapping[str, str] | None = None,
    keys: Sequence[str] = ("city",),
    *,
    distinct: bool = False,
) -> DataFrame:
    """Add counts of matching rain rows: overall in ``total``, plus one column per SQL predicate in ``subsets``."""
    subsets = subsets or {}
    timeline = build_count_timeline(build_rain_spans(weather_df), keys, total, subsets)
    return timeline.look_up(
        traffic_df, to_epoch_micros("start_time"), distinct=distinct
    ).fillna(0, [total, *subsets])


def build_rain_coverage(weather_df: DataFrame, location_col: str = "city") -> Timeline:
    """Build a timeline of rain coverage for each location."""
    return build_coverage_timeline(
        build_rain_spans(weather_df, location_col), [location_col]
    )


def with_coverage_flag(
    df: DataFrame,
    coverage: Timeline,
    time_col: str = "start_time",
    name: str = "wet",
    *,
    distinct: bool = False,
) -> DataFrame:
    """Add a non-null boolean column indicating whether ``coverage`` includes the row's location at ``time_col``."""
    joined_df = coverage.look_up(df, to_epoch_micros(time_col), distinct=distinct)
    return joined_df.withColumn(name, F.expr("covered IS NOT NULL")).drop("covered")


def with_wet_flag(
    traffic_df: DataFrame, weather_df: DataFrame, *, distinct: bool = False
) -> DataFrame:
    """Add a ``wet`` flag indicating whether the traffic row starts during rain."""
    return with_coverage_flag(
        traffic_df, build_rain_coverage(weather_df), distinct=distinct
    )


def wet_dry_counts() -> list[Column]:
    """Return the row count aggregates ``wet_events`` and ``dry_events``."""
    return [
        F.expr(f"count_if({predicate}) AS {group}_events")
        for group, predicate in WET_DRY_FILTERS.items()
    ]


def wet_dry_means() -> list[Column]:
    """Return the mean severity aggregates ``wet_avg`` and ``dry_avg``."""
    return [
        F.expr(f"avg(IF({predicate}, severity, NULL)) AS {group}_avg")
        for group, predicate in WET_DRY_FILTERS.items()
    ]


def with_rain_condition(
    traffic_df: DataFrame, weather_df: DataFrame, *, distinct: bool = False
) -> DataFrame:
    """Add ``condition``: the highest rain intensity at ``start_time`` (Heavy, Moderate, Light, Unknown), or Dry."""
    count_timeline = build_sum_timeline(
        DAY_BINS.cut(build_rain_spans(weather_df)), ["city"], CODE_COUNTS
    )
    labelled_df = count_timeline.segments.withColumn(
        "condition", translate(max_active_rain_code(), RAIN_CONDITIONS)
    ).drop(*CODE_COUNTS)
    condition_timeline = replace(count_timeline, segments=labelled_df)
    return condition_timeline.look_up(
        traffic_df, to_epoch_micros("start_time"), distinct=distinct
    ).fillna(DRY, "condition")


def strongest_rain_per_event(traffic_df: DataFrame, weather_df: DataFrame) -> DataFrame:
    """Match each traffic event to at most one rain event to avoid double counting, using the latest reports.

    Candidates are ranked by highest rain code, then latest start, then smallest ID. ``matches`` counts all candidates.
    """
    latest_traffic_df = get_latest_reports(
        traffic_df, ["type", "severity", "city", "start_time"]
    )
    rain_spans_df = build_labelled_rain_spans(
        get_latest_reports(
            weather_df, ["type", "severity", "city", "start_time", "end_time"]
        )
    )
    timeline = build_best_span_timeline(
        materialize(rain_spans_df, "rain"),
        ["city"],
        merit=[
            F.col("rain_code"),
            F.col("span_start"),
            F.bitwise_not("weather_event_id"),
        ],
        values=["weather_event_id", "rain_code"],
        total="matches",
    )
    return timeline.look_up(
        latest_traffic_df, to_epoch_micros("start_time"), distinct=True
    ).selectExpr(
        "event_id",
        "type",
        "severity",
        "city",
        "coalesce(matches, 0) AS matches",
        "weather_event_id",
        "rain_code",
    )


def audit_join_fanout(traffic_df: DataFrame, weather_df: DataFrame) -> DataFrame:
    """Measure per-city join fan-out caused by overlapping rain and same-named cities in other states.

    Cross-state pairs are matches with a non-null rain state, minus matches in the traffic row's own state.
    Only wet rows can have such pairs, so dry rows get a null ``start_time`` and are aggregated before the second lookup.
    """
    city_matches_df = (
        with_rain_counts(
            traffic_df, weather_df, subsets={"with_state": "state IS NOT NULL"}
        )
        .groupBy(
            "city",
            "state",
            F.expr("IF(matches > 0, start_time, NULL) AS start_time"),
            "matches",
            "with_state",
        )
        .agg(F.count("*").alias("n"))
    )
    return (
        with_rain_counts(
            city_matches_df,
            weather_df,
            total="in_state",
            keys=("city", "state"),
            distinct=True,
        )
        .groupBy("city")
        .agg(
            F.sum("n").alias("traffic_rows"),
            F.expr("sum(IF(matches > 0, n, 0)) AS wet_rows"),
            F.expr("sum(n * greatest(matches, 1)) AS joined_rows"),
            F.max("matches").alias("max_matches"),
            F.expr(
                "sum(IF(state IS NULL, 0, n * (with_state - in_state))) AS cross_state_pairs"
            ),
        )
        .withColumn("fanout", F.expr("joined_rows / traffic_rows"))
    )
