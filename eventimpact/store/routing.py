"""Validate documents and route them to collections."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventimpact.functions.columns import translate
from eventimpact.functions.json_text import is_non_empty_object


class Route(NamedTuple):
    """An analysis type's target collection and its label in document counts."""

    collection: str
    label: str


# Supported analysis types and their routes.
CITY_ANALYSIS = "analyze_city"
DISTRIBUTION_ANALYSIS = "traffic_types_distribution"
WEATHER_ANALYSIS = "traffic_types_by_weather"
PROPORTION_ANALYSIS = "rain_severity_proportion"
ROUTES = {
    CITY_ANALYSIS: Route("traffic_weather_analysis", "city_analysis"),
    DISTRIBUTION_ANALYSIS: Route(
        "traffic_distribution_analysis", "distribution_analysis"
    ),
    WEATHER_ANALYSIS: Route("weather_impact_analysis", "weather_impact_analysis"),
    PROPORTION_ANALYSIS: Route("rain_proportion_analysis", "rain_proportion_analysis"),
}

TOTAL_LABEL = "total"


def target_collection() -> Column:
    """Map ``analysis_type`` to its target collection, or to null for an unknown type."""
    return translate(
        "analysis_type", {name: route.collection for name, route in ROUTES.items()}
    )


def route_valid_documents(documents: DataFrame) -> DataFrame:
    """Keep documents with a known analysis type and a non-empty JSON object body, and set their ``collection``."""
    is_valid = F.col("analysis_type").isin(list(ROUTES)) & is_non_empty_object("body")
    return documents.filter(is_valid).withColumn("collection", target_collection())


def stored_counts(documents: DataFrame) -> DataFrame:
    """Count a batch's valid documents per label, omitting labels with none. The total is always included."""
    label_counts = [
        F.count_if(F.col("analysis_type") == name).alias(route.label)
        for name, route in ROUTES.items()
    ]
    return (
        route_valid_documents(documents)
        .agg(*label_counts, F.count("*").alias(TOTAL_LABEL))
        .unpivot([], None, "label", "documents")
        .filter(f"documents > 0 OR label = '{TOTAL_LABEL}'")
    )
