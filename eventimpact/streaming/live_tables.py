"""Tables updated incrementally from the feeds. They accept arbitrarily late reports, so they use no watermark."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from eventimpact.functions.clock import (
    MINUTE,
    time_bin_sql,
    from_epoch_micros,
    month_start,
    to_epoch_micros,
)
from eventimpact.functions.columns import all_not_null
from eventimpact.plans.incremental_sums import IncrementalSums, FeedChangelog
from eventimpact.rain.events import RAIN
from eventimpact.rain.matching import with_coverage_flag, build_rain_coverage
from eventimpact.reports.tally import (
    RAIN_BANDS,
    rain_comparison_columns,
    build_rain_count_timeline,
    aggregate_by_band,
)
from eventimpact.scope import ReportScope, filter_by_cities, filter_by_types
from eventimpact.sources.versioned_table import VersionedTable
from eventimpact.streaming.job import StreamJob
from eventimpact.traffic import IS_ACCIDENT

MIN_SURGE_ACCIDENTS = 3
SURGE_WINDOW = 60 * MINUTE
SURGE_SLIDE = 15 * MINUTE


class LiveDistribution(StreamJob):
    """Maintain event counts by type and severity, moving an event to its new group when its report is revised.

    Spark's streaming aggregations do not support retractions, so each batch is applied as a signed changelog.
    Updates are idempotent: a batch replayed after a restart contains no new reports and changes nothing.
    """

    columns = ("event_id", "reported_at", "type", "severity")

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        group_keys = ("type", "severity")
        table = VersionedTable(
            spark, f"{folder}/counts", "type string, severity int, event_count bigint"
        )

        def compute_count_deltas(traffic: FeedChangelog) -> DataFrame:
            return traffic.added.selectExpr(*group_keys, "sign AS event_count")

        self._counts = IncrementalSums(
            table, group_keys, {"traffic": group_keys}, compute_count_deltas
        )

    def writers(self, traffic: DataFrame) -> Mapping[str, DataStreamWriter]:
        return {
            "counts": traffic.writeStream.foreachBatch(
                lambda batch_df, _: self._counts.refresh(traffic=batch_df)
            )
        }

    def read(self) -> DataFrame:
        return self._counts.table.read()


class LiveCityReport(StreamJob):
    """Maintain the city report from streaming traffic and static rain history, for each city and type with traffic."""

    columns = ("reported_at", "type", "severity", "city", "start_time")
    _SCHEMA = (
        "city string, type string, no_weather_count bigint, no_weather_avg double, "
        "rain_count bigint, rain_avg double, severity_difference double"
    )

    def __init__(
        self, spark: SparkSession, folder: str, weather: DataFrame, scope: ReportScope
    ) -> None:
        super().__init__(spark, folder)
        self._scope = scope
        self._rain = build_rain_count_timeline(
            filter_by_cities(weather, scope.cities)
        ).stored()
        self._table = VersionedTable(spark, f"{folder}/report", self._SCHEMA)

    def writers(self, traffic: DataFrame) -> Mapping[str, DataStreamWriter]:
        group_keys = ["city", "type"]
        scoped_traffic = filter_by_types(
            filter_by_cities(traffic, self._scope.cities), self._scope.types
        )
        report = aggregate_by_band(
            scoped_traffic, self._rain, group_keys, RAIN_BANDS
        ).select(*group_keys, *rain_comparison_columns(zero_is_missing=True))
        return {"report": _upsert_changes(report, self._table, group_keys)}

    def read(self) -> DataFrame:
        return self._table.read()


class AccidentSurges(StreamJob):
    """Alert on surges of distinct accidents per city and one-hour sliding window, counting those that began in rain."""

    columns = ("event_id", "reported_at", "type", "city", "start_time")
    _SCHEMA = "city string, window_start timestamp_ntz, accidents bigint, wet_accidents bigint, month string"

    def __init__(self, spark: SparkSession, folder: str, weather: DataFrame) -> None:
        super().__init__(spark, folder)
        self._rain = build_rain_coverage(weather).stored()
        self._table = VersionedTable(
            spark, f"{folder}/alerts", self._SCHEMA, partition_by="month"
        )

    def writers(self, traffic: DataFrame) -> Mapping[str, DataStreamWriter]:
        accidents = with_coverage_flag(
            traffic.filter(IS_ACCIDENT).filter(all_not_null("city", "start_time")),
            self._rain,
        )
        latest_window = f"{time_bin_sql('at', SURGE_SLIDE)} * {SURGE_SLIDE}"
        window_starts = f"explode(sequence({latest_window} - {SURGE_WINDOW - SURGE_SLIDE}, {latest_window}, {SURGE_SLIDE}))"
        # Streaming has no exact distinct count, so deduplicate to one row per event and window, plus one if ever wet.
        windowed_accidents = (
            accidents.withColumn("at", to_epoch_micros("start_time"))
            .withColumn("opens_at", F.expr(window_starts))
            .selectExpr(
                "city",
                "opens_at",
                "event_id",
                "explode(IF(wet, array(false, true), array(false))) AS as_wet",
            )
        )
        alerts = (
            windowed_accidents.dropDuplicates()
            .groupBy("city", "opens_at")
            .agg(
                F.expr("count_if(NOT as_wet) AS accidents"),
                F.expr("count_if(as_wet) AS wet_accidents"),
            )
            .filter(f"accidents >= {MIN_SURGE_ACCIDENTS}")
            .select(
                "city",
                from_epoch_micros("opens_at").alias("window_start"),
                "accidents",
                "wet_accidents",
            )
            .withColumn("month", month_start("window_start").cast("string"))
        )
        return {
            "alerts": _upsert_changes(alerts, self._table, ["city", "window_start"])
        }

    def read(self) -> DataFrame:
        return self._table.read().drop("month")


class StationConditions(StreamJob):
    """Maintain each station's latest weather, by start time rather than arrival time, and its latest rain end time."""

    columns = (
        "station_id",
        "event_id",
        "reported_at",
        "type",
        "severity",
        "start_time",
        "end_time",
    )
    _SCHEMA = (
        "station_id bigint, event_id bigint, type string, severity string, "
        "start_time timestamp_ntz, end_time timestamp_ntz, last_rain_end timestamp_ntz"
    )

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        self._table = VersionedTable(spark, f"{folder}/stations", self._SCHEMA)

    def writers(self, weather: DataFrame) -> Mapping[str, DataStreamWriter]:
        event_struct = F.struct(
            "event_id", "type", "severity", "start_time", "end_time"
        )
        stations = (
            weather.filter(all_not_null("station_id", "start_time"))
            .groupBy("station_id")
            .agg(
                F.max_by(
                    event_struct, F.struct("start_time", "reported_at", "event_id")
                ).alias("latest"),
                F.expr(
                    f"max(IF(type = '{RAIN}' AND start_time <= end_time, end_time, NULL)) AS last_rain_end"
                ),
            )
            .select("station_id", "latest.*", "last_rain_end")
        )
        return {"stations": _upsert_changes(stations, self._table, ["station_id"])}

    def read(self) -> DataFrame:
        return self._table.read()


def _upsert_changes(
    aggregated_df: DataFrame, table: VersionedTable, keys: Sequence[str]
) -> DataStreamWriter:
    """Build a writer that upserts each batch's updated rows. They hold totals, so replaying a batch is idempotent."""
    return aggregated_df.writeStream.outputMode("update").foreachBatch(
        lambda batch_df, _: table.upsert(batch_df, keys)
    )
