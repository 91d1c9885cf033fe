"""Detect data quality issues in the event tables that silently distort the rain reports."""

import unicodedata

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventimpact.operators.joins import join_summary
from eventimpact.rain.events import IS_STUCK, RAIN, RAIN_CODES
from eventimpact.rain.matching import with_rain_counts
from eventimpact.reports.distributions import count_rows_per_city
from eventimpact.traffic import IS_LATE

_ROW_RULES = {
    "null_type": "type IS NULL",
    "null_city": "city IS NULL",
    "null_state": "state IS NULL",
    "null_start": "start_time IS NULL",
    "null_end": "end_time IS NULL",
    "inverted": "end_time < start_time",
    "late": IS_LATE,
}
_INVALID_TRAFFIC_SEVERITY = "severity IS NULL OR severity NOT BETWEEN 0 AND 4"
_INVALID_WEATHER_SEVERITY = (
    f"type = '{RAIN}' AND (severity IS NULL OR severity NOT IN {tuple(RAIN_CODES)})"
)


def profile_data_quality(traffic: DataFrame, weather: DataFrame) -> DataFrame:
    """Count the rows that violate each rule in each table."""
    traffic_violations = _count_rule_violations(
        traffic, "traffic", _INVALID_TRAFFIC_SEVERITY
    )
    return traffic_violations.union(
        _count_rule_violations(weather, "weather", _INVALID_WEATHER_SEVERITY)
    )


def rain_label_audit(traffic: DataFrame, weather: DataFrame) -> DataFrame:
    """Count the traffic rows in each city whose wet or dry label is unreliable.

    ``stuck_sensor_rows`` match only rain from stuck sensors. ``unobserved_rows`` default to dry because
    they start outside the time range of the city's weather data. ``undated_rows`` have a null start
    time, so they can never match rain.
    """
    weather_ranges = (
        weather.where("start_time <= end_time")
        .groupBy("city")
        .agg(
            F.min("start_time").alias("record_start"),
            F.max("end_time").alias("record_end"),
        )
    )
    traffic_with_ranges = join_summary(
        traffic.where("city IS NOT NULL"), weather_ranges, ["city"]
    )
    is_unobserved = "start_time IS NOT NULL AND (start_time BETWEEN record_start AND record_end) IS NOT TRUE"
    return (
        with_rain_counts(traffic_with_ranges, weather, subsets={"stuck": IS_STUCK})
        .groupBy("city")
        .agg(
            F.count("*").alias("traffic_rows"),
            F.expr("count_if(matches > 0) AS wet_rows"),
            F.expr("count_if(matches > 0 AND matches = stuck) AS stuck_sensor_rows"),
            F.expr(f"count_if({is_unobserved}) AS unobserved_rows"),
            F.expr("count_if(start_time IS NULL) AS undated_rows"),
        )
    )


def find_spelling_variants(traffic: DataFrame, weather: DataFrame) -> DataFrame:
    """Return city names that differ only in case, padding or accent encoding, with their most frequent spelling.

    Spark has no Unicode normalization, so a pandas UDF normalizes the names, once per distinct spelling.
    """
    spellings = count_rows_per_city(traffic, weather).withColumn(
        "folded", F.pandas_udf(_normalize_names, "string")("city")
    )
    most_frequent = F.expr(
        "min_by(city, struct(-(traffic_rows + weather_rows), city)) AS usual_city"
    )
    canonical_names = (
        spellings.groupBy("folded")
        .agg(most_frequent, F.count("*").alias("variants"))
        .where("variants > 1")
    )
    return spellings.join(canonical_names, "folded").select(
        "city", "usual_city", "traffic_rows", "weather_rows"
    )


def _normalize_names(names: pd.Series) -> pd.Series:
    return names.map(
        lambda name: unicodedata.normalize("NFC", name).strip(" ").lower(),
        na_action="ignore",
    )


def _count_rule_violations(
    reports: DataFrame, source: str, invalid_severity_sql: str
) -> DataFrame:
    """Count violations per rule. Row-level rules need no shuffle; event-level rules shuffle only two columns."""
    rules = _ROW_RULES | {"odd_severity": invalid_severity_sql}
    violation_exprs = [
        f"count_if({condition}) AS {rule}" for rule, condition in rules.items()
    ]
    row_violations = reports.selectExpr("count(*) AS total_rows", *violation_exprs)
    event_violations = (
        reports.groupBy("event_id", "reported_at")
        .agg(F.count("*").alias("n"))
        .groupBy("event_id")
        .agg(
            F.sum("n").alias("n"),
            F.count("*").alias("versions"),
            F.max_by("n", "reported_at").alias("n_current"),
        )
        .selectExpr(
            "sum(n) AS total_rows",
            "sum(n - versions) AS copy",
            "sum(n - n_current) AS superseded",
        )
        .fillna(0)
    )
    by_rule = [
        counts.unpivot("total_rows", None, "rule", "bad_rows")
        for counts in (row_violations, event_violations)
    ]
    return (
        by_rule[0]
        .union(by_rule[1])
        .select(F.lit(source).alias("source"), "rule", "bad_rows", "total_rows")
    )
