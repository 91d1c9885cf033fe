"""Build the reports as nested documents for the document store."""

from collections.abc import Sequence
from datetime import UTC, datetime
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventimpact.functions.columns import string_array_literal
from eventimpact.functions.formatting import rounded_percent
from eventimpact.reports.tally import INTENSITIES, RAIN_BANDS, rain_comparison_columns
from eventimpact.scope import filter_by_cities
from eventimpact.store.routing import (
    CITY_ANALYSIS,
    DISTRIBUTION_ANALYSIS,
    PROPORTION_ANALYSIS,
    WEATHER_ANALYSIS,
)

# Map keys cannot be null, so a missing type or severity is counted under this placeholder.
NULL_KEY = "None"

_ENVELOPE_COLUMNS = ("analysis_type", "city", "analysis_timestamp")


def current_run_time() -> datetime:
    """Return the current UTC time as a naive datetime, used to timestamp all documents in a run."""
    return datetime.now(UTC).replace(tzinfo=None)


def build_distribution_document(traffic: DataFrame, run_time: datetime) -> DataFrame:
    """Build one document with traffic row counts by type, by severity and in total, using a single scan."""
    facets = (
        "stack(2, 'type', type, 'severity', CAST(severity AS STRING)) AS (facet, value)"
    )
    counts = (
        traffic.groupBy("type", "severity")
        .agg(F.count("*").alias("events"))
        .selectExpr(facets, "events")
        .fillna(NULL_KEY, "value")
        .groupBy("facet", "value")
        .agg(F.sum("events").alias("events"))
    )
    type_counts = _collect_map(
        "value", F.col("events"), where="facet = 'type'", order="-events"
    )
    severity_counts = _collect_map(
        "value",
        F.col("events"),
        where="facet = 'severity'",
        order="try_cast(value AS INT)",
    )
    return counts.agg(
        *_metadata_columns(DISTRIBUTION_ANALYSIS, run_time),
        type_counts.alias("type_distribution"),
        severity_counts.alias("severity_distribution"),
        F.expr("coalesce(sum(IF(facet = 'type', events, 0)), 0) AS total_events"),
    )


def build_proportion_documents(grid: DataFrame, run_time: datetime) -> DataFrame:
    """Build one document per city in the report grid, with each type's percentages by rain intensity.

    One map uses all joined rows as the denominator and the other only the rows matched to rain.
    A type is omitted from a map if its denominator is zero.
    """

    def build_percentage_map(denominator: str) -> Column:
        shares = [
            rounded_percent(f"{band}_count", denominator)
            .cast("double")
            .alias(f"{band}_rain_percent")
            for band in INTENSITIES
        ]
        return _collect_map(
            "type",
            F.struct(*shares),
            where=f"type IS NOT NULL AND {denominator} > 0",
            order="type_no",
        )

    return grid.groupBy("city").agg(
        *_metadata_columns(PROPORTION_ANALYSIS, run_time),
        build_percentage_map("no_weather_count + rain_count").alias(
            "including_no_weather"
        ),
        build_percentage_map("rain_count").alias("excluding_no_weather"),
    )


def city_documents(grid: DataFrame, run_time: datetime) -> DataFrame:
    """Build one city report document for each city in the report grid that has traffic."""
    bands = [
        F.expr(f"struct({band}_avg AS avg_severity, {band}_count AS count) AS {band}")
        for band in RAIN_BANDS
    ]
    entries = _collect_map(
        "type",
        F.struct(*bands, "severity_difference"),
        where="type IS NOT NULL",
        order="type_no",
    )
    return (
        grid.filter("traffic_events > 0")
        .select(
            "city",
            "type",
            "type_no",
            "traffic_events",
            "weather_events",
            *rain_comparison_columns(zero_is_missing=True),
        )
        .groupBy("city")
        .agg(
            *_metadata_columns(CITY_ANALYSIS, run_time),
            F.max("traffic_events").alias("traffic_events"),
            F.max("weather_events").alias("weather_events"),
            entries.alias("traffic_type_analysis"),
        )
    )


def weather_documents(comparison: DataFrame, run_time: datetime) -> DataFrame:
    """Build one document per city from a ``severity_by_weather`` table, nested by traffic type, then weather type."""
    metrics = F.struct("avg_severity", F.col("joined_rows").alias("count"))
    by_type = _collect_map("type", F.col("by_weather"), order="type")
    return (
        comparison.groupBy("city", "type")
        .agg(
            _collect_map("weather_type", metrics, order="weather_type").alias(
                "by_weather"
            )
        )
        .groupBy("city")
        .agg(
            *_metadata_columns(WEATHER_ANALYSIS, run_time),
            by_type.alias("severity_by_weather"),
        )
    )


def build_all_documents(
    traffic: DataFrame,
    grid: DataFrame,
    cities: Sequence[str],
    run_time: datetime,
    extra_documents: Sequence[DataFrame] = (),
) -> DataFrame:
    """Batch the distribution document, the proportion and city documents for ``cities``, and any ``extra_documents``."""
    grid = filter_by_cities(grid, cities)
    per_city = build_proportion_documents(grid, run_time), city_documents(
        grid, run_time
    )
    return to_document_batch(
        [build_distribution_document(traffic, run_time), *per_city, *extra_documents],
        cities,
    )


def to_document_batch(
    document_dfs: Sequence[DataFrame], cities: Sequence[str]
) -> DataFrame:
    """Union documents into a batch for the store, with a JSON ``body`` and IDs in input order, then ``cities`` order.

    Each DataFrame has at most one document per configured city, so a single-partition window is safe.
    """
    serialized = (
        _serialize_documents(df).withColumn("kind_no", F.lit(index))
        for index, df in enumerate(document_dfs)
    )
    window = Window.orderBy(
        "kind_no", F.array_position(string_array_literal(cities), F.col("city"))
    )
    doc_id = F.row_number().over(window).cast("long").alias("doc_id")
    return reduce(DataFrame.union, serialized).select(
        doc_id, *_ENVELOPE_COLUMNS, "body"
    )


def _serialize_documents(documents: DataFrame) -> DataFrame:
    city = (
        F.col("city")
        if "city" in documents.columns
        else F.lit(None).cast("string").alias("city")
    )
    body = F.to_json(
        F.struct(*documents.drop(*_ENVELOPE_COLUMNS).columns),
        {"ignoreNullFields": "false"},
    )
    analysis_timestamp = F.col("analysis_timestamp").cast("timestamp_ntz")
    return documents.select(
        "analysis_type", city, analysis_timestamp, body.alias("body")
    )


def _metadata_columns(analysis_type: str, run_time: datetime) -> list[Column]:
    return [
        F.lit(analysis_type).alias("analysis_type"),
        F.lit(run_time.isoformat()).alias("analysis_timestamp"),
    ]


def _collect_map(key: str, value: Column, *, order: str, where: str = "true") -> Column:
    """Aggregate the rows matching ``where`` into a sorted map, so its JSON output is deterministic."""
    sort_key = F.struct(F.expr(order), key).alias("place")
    entry = F.struct(sort_key, F.struct(key, value.alias("content")).alias("entry"))
    entries = F.collect_list(F.when(F.expr(where), entry))
    return F.map_from_entries(F.array_sort(entries, _compare_by_position)["entry"])


def _compare_by_position(left: Column, right: Column) -> Column:
    return (
        F.when(left["place"] < right["place"], -1)
        .when(left["place"] > right["place"], 1)
        .otherwise(0)
    )
