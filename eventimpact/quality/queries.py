"""Data-quality queries over a folder of tables."""

from pyspark.sql import DataFrame, SparkSession

from eventimpact.quality import csv_checks, event_checks
from eventimpact.scratch import new_scratch_path
from eventimpact.sources.feeds import TRAFFIC_FEED, WEATHER_FEED, Feed
from eventimpact.sources.tables import Tables


def source_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the files and records in both CSV feeds."""
    return csv_checks.count_records(_read_feed_lines(spark, data_dir))


def csv_inferred_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each CSV column's type per file and per feed, to find the files that widen a column to string."""
    return csv_checks.infer_column_types(_read_feed_lines(spark, data_dir))


def csv_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the source records that are malformed or unusable in the rain join, with their rejection reasons."""
    return csv_checks.quarantine_invalid_records(
        _read_feed_lines(spark, data_dir), new_scratch_path(spark, "validation")
    )


def event_quality_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows with data-quality issues in each event table.

    Covers missing values, inverted intervals, unexpected severities, and late, duplicate or superseded rows.
    """
    tables = Tables(spark, data_dir)
    return event_checks.profile_data_quality(tables.traffic, tables.weather)


def city_spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find spelling variants of a city name, which an exact-match join treats as different cities."""
    tables = Tables(spark, data_dir)
    return event_checks.find_spelling_variants(tables.traffic, tables.weather)


def rain_label_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit each city for traffic labelled wet only due to a stuck sensor, or dry only due to missing weather data."""
    tables = Tables(spark, data_dir)
    return event_checks.rain_label_audit(tables.traffic, tables.weather)


def _read_feed_lines(spark: SparkSession, data_dir: str) -> dict[Feed, DataFrame]:
    tables = Tables(spark, data_dir)
    return {
        TRAFFIC_FEED: tables.read("traffic_lines"),
        WEATHER_FEED: tables.read("weather_lines"),
    }
