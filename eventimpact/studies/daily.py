"""Daily traffic and rain metrics per city, with missing dates filled in."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventimpact.functions.clock import DAY, HOUR
from eventimpact.functions.columns import all_not_null
from eventimpact.operators.span_totals import with_covered_time
from eventimpact.rain.events import build_rain_spans
from eventimpact.traffic import IS_ACCIDENT


def count_daily_events(traffic: DataFrame) -> DataFrame:
    """Count rows and accidents per city and UTC ``event_date``, omitting dates with no rows."""
    return (
        traffic.filter(all_not_null("city", "start_time"))
        .groupBy("city", F.col("start_time").cast("date").alias("event_date"))
        .agg(
            F.count("*").alias("event_count"),
            F.count_if(F.expr(IS_ACCIDENT)).alias("accidents"),
        )
    )


def fill_missing_days(
    date_ranges: DataFrame, counts: DataFrame, weather: DataFrame
) -> DataFrame:
    """Return one row per city and day from ``first_date`` to ``last_date``, with its counts and ``rain_hours``."""
    date_spine = (
        date_ranges.selectExpr(
            "city",
            "explode(sequence(unix_date(first_date), unix_date(last_date))) AS day",
        )
        .selectExpr(
            "city",
            "date_from_unix_date(day) AS event_date",
            f"day * {DAY} AS span_start",
        )
        .withColumn("span_end", F.col("span_start") + DAY)
    )
    return (
        with_covered_time(date_spine, build_rain_spans(weather), ["city"])
        .join(counts, ["event_date", "city"], "left")
        .fillna(0, ["event_count", "accidents"])
        .selectExpr(
            "city",
            "event_date",
            "event_count",
            "accidents",
            f"covered_micros / {HOUR} AS rain_hours",
        )
    )


def build_daily_panel(traffic: DataFrame, weather: DataFrame) -> DataFrame:
    """Build a daily panel from each city's first to last event date, with a trailing 7-day average event count."""
    counts = count_daily_events(traffic)
    date_bounds = F.min("event_date").alias("first_date"), F.max("event_date").alias(
        "last_date"
    )
    date_ranges = counts.groupBy("city").agg(*date_bounds)
    window_7d = Window.partitionBy("city").orderBy("event_date").rowsBetween(-6, 0)
    return fill_missing_days(date_ranges, counts, weather).withColumn(
        "events_7d_avg", F.avg("event_count").over(window_7d)
    )
