"""A materialized rain report over current events, refreshed incrementally as new, late and revised reports arrive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventimpact.functions.clock import to_epoch_micros
from eventimpact.operators.partitioning import build_range_filter
from eventimpact.operators.spans import DAY_BINS
from eventimpact.operators.timeline import build_sum_timeline
from eventimpact.plans.incremental_sums import IncrementalSums, FeedChangelog
from eventimpact.rain.events import build_rain_spans
from eventimpact.reports.tally import (
    RAIN_BANDS,
    band_aggregates,
    rain_comparison_columns,
    band_aggregate_schema,
)
from eventimpact.scratch import materialize, temporary_scratch
from eventimpact.sources.versioned_table import VersionedTable

_FEED_COLUMNS = {
    "traffic": ("type", "severity", "city", "start_time", "start_day"),
    "weather": ("type", "severity", "city", "start_time", "end_time", "start_day"),
}
_CITY_DAY_KEYS = [DAY_BINS.column, "city"]

# A changelog row's weight in each band after the batch, minus its weight before.
_BAND_DELTAS = {
    "no_weather": "IF(rain_after = 0, sign, 0) - IF(rain_before = 0, earlier_sign, 0)",
    "rain": "rain_after * sign - rain_before * earlier_sign",
}


class IncrementalRainReport:
    """Count and mean severity with and without rain per city and type, persisted under ``path``."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        table = VersionedTable(
            spark,
            path,
            f"city string, type string, {band_aggregate_schema(RAIN_BANDS)}",
        )
        self._sums = IncrementalSums(
            table,
            ["city", "type"],
            _FEED_COLUMNS,
            _compute_aggregate_delta,
            laid_out_by="start_day",
        )

    def refresh(self, traffic: DataFrame, weather: DataFrame) -> bool:
        """Apply an initial or incremental batch from both feeds; return whether it contained any changes."""
        with temporary_scratch(self._sums.table.spark):
            return self._sums.refresh(
                traffic=_with_start_day(traffic), weather=_with_start_day(weather)
            )

    def read(self) -> DataFrame:
        """Return the current report."""
        comparison = self._sums.table.read().select(
            "city", "type", *rain_comparison_columns(zero_is_missing=False)
        )
        return comparison.drop("severity_difference")


def _compute_aggregate_delta(
    traffic: FeedChangelog, weather: FeedChangelog
) -> DataFrame:
    """Compute the delta that a batch applies to the aggregates.

    Late or revised rain also reclassifies existing traffic, but only for the days and cities that it
    affects. Only those city-days of the traffic changelog, the larger of the two, are rejoined, and
    only the files near them are scanned. Existing rain is needed there and wherever traffic changes.
    """
    events = _filter_dated_events(traffic.added).withColumn("earlier_sign", F.lit(0))
    rain = _rain_pieces(weather.added).withColumn("earlier_sign", F.lit(0))
    if traffic.earlier is not None:
        changed_keys = events.selectExpr(*_CITY_DAY_KEYS, "false AS by_rain").union(
            rain.selectExpr(*_CITY_DAY_KEYS, "true")
        )
        affected_days = materialize(
            changed_keys.groupBy(*_CITY_DAY_KEYS).agg(
                F.bool_or("by_rain").alias("by_rain")
            ),
            "touched-days",
        )
        changed_rain_days = affected_days.filter("by_rain")

        def select_for_reprocessing(df: DataFrame, city_days: DataFrame) -> DataFrame:
            return df.join(city_days, _CITY_DAY_KEYS, "left_semi").withColumn(
                "earlier_sign", F.col("sign")
            )

        candidate_events = _filter_dated_events(traffic.earlier).filter(
            build_range_filter(changed_rain_days, DAY_BINS.column)
        )
        events = events.unionByName(
            select_for_reprocessing(candidate_events, changed_rain_days)
        )
        rain = rain.unionByName(
            select_for_reprocessing(_rain_pieces(weather.earlier), affected_days)
        )
        # Materialize because a timeline scans its input twice: once for statistics and once for the sweep.
        rain = materialize(
            rain.select(
                *_CITY_DAY_KEYS, "span_start", "span_end", "sign", "earlier_sign"
            ),
            "touched-rain",
        )

    weights = {"rain_before": "earlier_sign", "rain_after": "sign"}
    return (
        build_sum_timeline(rain, ["city"], weights)
        .look_up(events, F.col("at"), distinct=True)
        .fillna(0, list(weights))
        .groupBy("city", "type")
        .agg(*band_aggregates(_BAND_DELTAS))
    )


def _filter_dated_events(traffic: DataFrame) -> DataFrame:
    """Keep events that have a city and type, and add their lookup time and day slot.

    An event with a null start has a null slot. It never matches rain, so it affects only the batch that adds it.
    """
    valid_events = traffic.filter("city IS NOT NULL AND type IS NOT NULL")
    return valid_events.withColumn(
        "at", to_epoch_micros("start_time")
    ).withColumnRenamed("start_day", DAY_BINS.column)


def _with_start_day(reports: DataFrame) -> DataFrame:
    binned = DAY_BINS.place(
        reports.withColumn("at", to_epoch_micros("start_time")), "at"
    )
    return binned.withColumnRenamed(DAY_BINS.column, "start_day")


def _rain_pieces(weather: DataFrame) -> DataFrame:
    return DAY_BINS.cut(build_rain_spans(weather))
