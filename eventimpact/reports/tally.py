"""Aggregations shared by all severity reports.

The reports have left-join semantics: a traffic row counts once per matching rain row, or once as
``no_weather``. Weighting each row by its match count gives the same totals without the join
fan-out. Each *band* has three aggregates: ``<band>_count``, ``<band>_rated`` (non-null severities) and
``<band>_sum`` (total severity). All are integers, so aggregates can be added and subtracted exactly.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventimpact.functions.clock import to_epoch_micros
from eventimpact.functions.columns import string_array_literal
from eventimpact.operators.timeline import Timeline, build_count_timeline
from eventimpact.rain.events import RAIN_CODES, select_rain_with_codes, build_rain_spans
from eventimpact.scope import filter_by_cities
from eventimpact.scratch import materialize

INTENSITIES = {name.lower(): f"rain_code = {code}" for name, code in RAIN_CODES.items()}

# SQL expressions for a traffic row's weight in each band, after the ``build_rain_count_timeline`` lookup.
RAIN_BANDS = {"no_weather": "IF(matches IS NULL, 1, 0)", "rain": "coalesce(matches, 0)"}
ALL_BANDS = RAIN_BANDS | {name: f"coalesce({name}, 0)" for name in INTENSITIES}

_MEASURES = {
    "count": "1",
    "rated": "IF(severity IS NULL, 0, 1)",
    "sum": "coalesce(severity, 0)",
}


def build_rain_count_timeline(
    weather_df: DataFrame, keys: Sequence[str] = ("city",)
) -> Timeline:
    """Build a timeline of active rain row counts, in total (``matches``) and by intensity."""
    return build_count_timeline(
        build_rain_spans(weather_df), keys, "matches", INTENSITIES
    )


def band_aggregates(bands: Mapping[str, str]) -> list[Column]:
    """Return the three aggregate columns for each band, given its row weight as a SQL expression."""
    return [
        F.expr(f"sum(CAST({weight} AS BIGINT) * {factor}) AS {band}_{measure}")
        for band, weight in bands.items()
        for measure, factor in _MEASURES.items()
    ]


def band_aggregate_schema(bands: Mapping[str, str]) -> str:
    """Return the DDL schema of the columns produced by ``band_aggregates``."""
    return ", ".join(
        f"{band}_{measure} bigint" for band in bands for measure in _MEASURES
    )


def aggregate_by_band(
    traffic_df: DataFrame,
    rain_timeline: Timeline,
    keys: Sequence[str],
    bands: Mapping[str, str],
) -> DataFrame:
    """Aggregate batch or streaming traffic by ``keys``. ``traffic_rows`` is the unweighted row count."""
    joined_df = rain_timeline.look_up(traffic_df, to_epoch_micros("start_time"))
    return joined_df.groupBy(*keys).agg(
        F.count("*").alias("traffic_rows"), *band_aggregates(bands)
    )


def band_mean_severity(band: str, *, zero_is_missing: bool = False) -> Column:
    """Return a band's mean severity: null if it has no rated rows, or if it is 0 and ``zero_is_missing`` is set."""
    mean_expr = f"try_divide({band}_sum, {band}_rated)"
    return F.expr(
        f"IF({band}_sum = 0, NULL, {mean_expr})" if zero_is_missing else mean_expr
    )


def rain_comparison_columns(*, zero_is_missing: bool) -> list[Column]:
    """Return columns for the count and mean severity without and with rain, and the difference in means."""
    dry_mean, rain_mean = (
        band_mean_severity(band, zero_is_missing=zero_is_missing) for band in RAIN_BANDS
    )
    return [
        F.col("no_weather_count"),
        dry_mean.alias("no_weather_avg"),
        F.col("rain_count"),
        rain_mean.alias("rain_avg"),
        (rain_mean - dry_mean).alias("severity_difference"),
    ]


def build_report_grid(
    traffic_df: DataFrame,
    weather_df: DataFrame,
    cities: Sequence[str],
    types: Sequence[str],
    keys: Sequence[str] = ("city",),
) -> DataFrame:
    """Aggregate every requested city and type, zero-filling those without traffic. Rain is joined on ``keys``.

    Each city has an extra row, with a null type, for all its other traffic. ``city_no`` and
    ``type_no`` give the display order; ``traffic_events`` and ``weather_events`` are city-level
    counts of traffic and rain rows. The grid size depends only on ``cities`` and ``types``, so after
    aggregation a single task fills the grid and derives the reports from it.
    """
    traffic_df = filter_by_cities(traffic_df, cities)
    weather_df = filter_by_cities(weather_df, cities)
    categorized_df = traffic_df.withColumn(
        "type", F.when(F.col("type").isin(list(types)), F.col("type"))
    )
    aggregates_df = aggregate_by_band(
        categorized_df,
        build_rain_count_timeline(weather_df, keys),
        ["city", "type"],
        ALL_BANDS,
    )
    rain_counts_df = (
        select_rain_with_codes(weather_df)
        .groupBy("city")
        .agg(F.count("*").alias("rain_rows"))
    )
    grid_keys_df = (
        traffic_df.sparkSession.range(1, numPartitions=1)
        .select(F.posexplode(string_array_literal(cities)).alias("city_no", "city"))
        .select(
            "*",
            F.posexplode(string_array_literal([*types, None])).alias("type_no", "type"),
        )
    )
    combined_df = grid_keys_df.unionByName(
        aggregates_df, allowMissingColumns=True
    ).unionByName(rain_counts_df, allowMissingColumns=True)
    aggregate_cols = [
        F.expr(f"coalesce(max({name}), 0) AS {name}")
        for name in combined_df.drop("city", "type").columns
    ]
    city_window = Window.partitionBy("city")
    return (
        combined_df.repartition(1)
        .groupBy("city", "type")
        .agg(*aggregate_cols)
        .withColumn("traffic_events", F.sum("traffic_rows").over(city_window))
        .withColumn("weather_events", F.sum("rain_rows").over(city_window))
    )


def materialize_report_grid(
    traffic_df: DataFrame,
    weather_df: DataFrame,
    cities: Sequence[str],
    types: Sequence[str],
    keys: Sequence[str] = ("city",),
) -> DataFrame:
    """Materialize the result of ``build_report_grid`` so that several reports share one pass over the events."""
    return materialize(
        build_report_grid(traffic_df, weather_df, cities, types, keys), "grid"
    ).coalesce(1)
