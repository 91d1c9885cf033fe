"""Flatten stored city documents into rows."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventimpact.functions.columns import all_not_null
from eventimpact.functions.json_text import (
    is_non_empty_object,
    members,
    blank_string_values,
)
from eventimpact.operators.partitioning import repartition_for_parallelism
from eventimpact.store.routing import CITY_ANALYSIS, ROUTES


def flatten_city_documents(documents: DataFrame) -> DataFrame:
    """Return one row per city document and traffic type, with the metrics as stored.

    Malformed bodies produce no rows. Missing or non-numeric metrics become null.
    """
    is_city_document = (F.col("analysis_type") == CITY_ANALYSIS) & (
        F.col("collection") == ROUTES[CITY_ANALYSIS].collection
    )
    body = members(F.when(is_non_empty_object("body"), blank_string_values("body")))
    entries = (
        repartition_for_parallelism(documents.filter(is_city_document), "doc_id")
        .withColumn("types", members(body["traffic_type_analysis"]))
        # Use explode_outer so that Spark does not parse each body again to filter out empty maps.
        .withColumn("type", F.explode_outer(F.array_distinct(F.map_keys("types"))))
        .filter("type IS NOT NULL")
        .withColumn("entry", members(F.expr("types[type]")))
        .withColumns(
            {band: members(F.col("entry")[band]) for band in ("no_weather", "rain")}
        )
    )
    return entries.select(
        "doc_id",
        "type",
        "city",
        _try_cast_double("no_weather.avg_severity").alias("no_weather_avg"),
        _count("no_weather.count").alias("no_weather_count"),
        _try_cast_double("rain.avg_severity").alias("rain_avg"),
        _count("rain.count").alias("rain_count"),
        _try_cast_double("entry.severity_difference").alias("severity_difference"),
    )


def compute_report_drift(documents: DataFrame) -> DataFrame:
    """Return the first and last stored severity difference per city and type, and whether its sign ever changes."""
    return (
        flatten_city_documents(documents)
        .filter(all_not_null("city", "severity_difference"))
        .groupBy("city", "type")
        .agg(
            F.count("*").alias("documents"),
            F.min_by("severity_difference", "doc_id").alias("first_difference"),
            F.max_by("severity_difference", "doc_id").alias("last_difference"),
            F.expr(
                "min(severity_difference) < 0 AND max(severity_difference) > 0 AS sign_varies"
            ),
        )
    )


def _try_cast_double(field_path: str) -> Column:
    return F.col(field_path).try_cast("double")


def _count(field_path: str) -> Column:
    """Cast a count field to long, accepting decimal notation such as ``12.0``."""
    return F.coalesce(
        F.col(field_path).try_cast("long"),
        _try_cast_double(field_path).try_cast("long"),
    )
