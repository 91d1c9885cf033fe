"""Sensitivity of the reported rain effect to known data quality issues in the feeds."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventimpact.functions.columns import all_not_null
from eventimpact.operators.revisions import get_latest_reports
from eventimpact.operators.timeline import build_coverage_timeline
from eventimpact.rain.events import IS_STUCK, build_rain_spans
from eventimpact.rain.matching import with_coverage_flag, wet_dry_means
from eventimpact.reports.severity import direction, classify_severity_direction
from eventimpact.scope import filter_by_types


def report_sensitivity(
    traffic: DataFrame, weather: DataFrame, types: Sequence[str]
) -> DataFrame:
    """Compare the reported difference in mean severity with a strict recomputation for each city and given type.

    The strict difference deduplicates to the latest report per event, joins rain on both city and state,
    and excludes stuck sensors. ``direction_holds`` indicates whether both differences have the same direction,
    and is null if either is missing. In both, a mean of 0 is treated as "not rated" and yields a null difference.
    """
    columns = ["type", "severity", "city", "state", "start_time"]
    events = filter_by_types(get_latest_reports(traffic, columns), types)
    rain = build_rain_spans(get_latest_reports(weather, [*columns, "end_time"])).filter(
        f"NOT {IS_STUCK}"
    )
    strict = (
        with_coverage_flag(
            events, build_coverage_timeline(rain, ["city", "state"]), distinct=True
        )
        .groupBy("city", "type")
        .agg(*wet_dry_means())
        .selectExpr(
            "city",
            "type",
            "nullif(wet_avg, 0) - nullif(dry_avg, 0) AS strict_difference",
        )
    )
    reported = classify_severity_direction(traffic, weather, types)
    same_direction = F.col("direction") == direction(F.col("strict_difference"))
    return reported.join(strict, ["city", "type"], "left").select(
        "city",
        "type",
        F.col("severity_difference").alias("reported_difference"),
        "strict_difference",
        F.when(
            all_not_null("severity_difference", "strict_difference"), same_direction
        ).alias("direction_holds"),
    )
