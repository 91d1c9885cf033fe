"""Summarize the documents that a run wrote to the store."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# The JSON body fields that the summaries read; each document type has only a subset of them.
_METRICS_SCHEMA = (
    "total_events bigint, traffic_events bigint, weather_events bigint, "
    "type_distribution map<string,bigint>, including_no_weather map<string,string>, "
    "traffic_type_analysis map<string,struct<no_weather:struct<count:bigint>,rain:struct<count:bigint>>>"
)
_EVENT_COUNT_SQL = "coalesce(figures.total_events, figures.traffic_events)"


def summarize_documents(documents: DataFrame) -> DataFrame:
    """Return one row per document of a run, with the counts parsed from its body."""

    def total_count_sql(band: str) -> str:
        return f"aggregate(map_values(figures.traffic_type_analysis), 0L, (n, entry) -> n + entry.{band}.count)"

    map_fields = ("type_distribution", "including_no_weather", "traffic_type_analysis")
    types_sql = (
        f"coalesce({', '.join(f'map_keys(figures.{name})' for name in map_fields)})"
    )
    return documents.withColumn(
        "figures", F.from_json("body", _METRICS_SCHEMA)
    ).selectExpr(
        "analysis_type",
        "city",
        f"{_EVENT_COUNT_SQL} AS traffic_events",
        "figures.weather_events",
        f"size({types_sql}) AS type_entries",
        f"{total_count_sql('rain')} AS rain_pairs",
        f"{total_count_sql('no_weather')} AS dry_events",
    )


def summarize_store(documents: DataFrame, run_id: str) -> DataFrame:
    """Count existing documents, a run's new documents and the events they cover, per collection and analysis type."""
    is_new = F.col("origin") == run_id
    return (
        documents.withColumn(
            "figures", F.when(is_new, F.from_json("body", _METRICS_SCHEMA))
        )
        .groupBy("collection", "analysis_type")
        .agg(
            F.count_if(~is_new).alias("kept_documents"),
            F.count_if(is_new).alias("new_documents"),
            F.expr(f"coalesce(sum({_EVENT_COUNT_SQL}), 0) AS events_covered"),
            F.expr("coalesce(sum(figures.weather_events), 0) AS rain_covered"),
        )
    )
