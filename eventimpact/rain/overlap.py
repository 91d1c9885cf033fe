"""Interval overlap metrics: rain duration per traffic event and traffic totals per rain event."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventimpact.functions.clock import SECOND, to_epoch_micros
from eventimpact.operators.revisions import get_latest_reports
from eventimpact.operators.span_totals import with_covered_time, sum_points_within_spans
from eventimpact.operators.spans import to_spans
from eventimpact.rain.events import select_rain_with_codes, build_rain_spans
from eventimpact.scratch import materialize
from eventimpact.traffic import IS_ACCIDENT


def rain_seconds_per_event(traffic: DataFrame, weather: DataFrame) -> DataFrame:
    """Compute the duration and rain overlap of each traffic event's latest revision, skipping invalid intervals."""
    events = to_spans(
        get_latest_reports(traffic, ["city", "start_time", "end_time"])
    ).drop("start_time", "end_time")
    return with_covered_time(events, build_rain_spans(weather), ["city"]).selectExpr(
        "event_id",
        f"(span_end - span_start) / {SECOND} AS duration_seconds",
        f"covered_micros / {SECOND} AS rain_seconds",
    )


def traffic_per_rain_event(traffic: DataFrame, weather: DataFrame) -> DataFrame:
    """For each rain event's latest revision, aggregate the traffic rows that start in its city during its interval."""
    rain = select_rain_with_codes(
        get_latest_reports(
            weather, ["type", "severity", "city", "start_time", "end_time"]
        )
    )
    bounds = to_epoch_micros("start_time").alias("span_start"), to_epoch_micros(
        "end_time"
    ).alias("span_end")
    spans = materialize(rain.select("event_id", "city", "severity", *bounds), "rain")
    return sum_traffic_within_spans(spans, traffic).selectExpr(
        "event_id AS weather_event_id",
        "city",
        "severity AS rain_severity",
        "traffic_rows",
        "accidents",
        "try_divide(severity_sum, rated_rows) AS avg_severity",
    )


def sum_traffic_within_spans(spans: DataFrame, traffic: DataFrame) -> DataFrame:
    """Aggregate the same-city traffic that starts within each span. ``rated_rows`` counts non-null severities."""
    measures = {
        "traffic_rows": "1",
        "accidents": f"IF({IS_ACCIDENT}, 1, 0)",
        "rated_rows": "IF(severity IS NULL, 0, 1)",
        "severity_sum": "severity",
    }
    points = traffic.select(
        "city",
        to_epoch_micros("start_time").alias("at"),
        *(F.expr(f"{sql} AS {name}") for name, sql in measures.items()),
    )
    return sum_points_within_spans(spans, points, ["city"], list(measures))
