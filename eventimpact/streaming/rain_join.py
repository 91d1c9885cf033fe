"""Join the live traffic feed to the live weather feed.

Spark's stream-stream join can evict state only if the join has a bounded time range, but rain duration is unbounded.
Instead, each micro-batch is joined to a buffer of rows that can still match, using the batch interval join with its
size-based broadcast and salting. The buffer holds one row per report, regardless of duration.
"""

from collections.abc import Mapping
from dataclasses import asdict, dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from eventimpact.functions.clock import HOUR, to_epoch_micros
from eventimpact.operators.interval_join import join_points_to_spans
from eventimpact.rain.events import RAIN, rain_code
from eventimpact.scratch import materialize, temporary_scratch
from eventimpact.sources import files
from eventimpact.sources.versioned_table import VersionedTable
from eventimpact.streaming.job import StreamJob, late_data_error
from eventimpact.traffic import IS_TIMELY, LATENESS_THRESHOLD_HOURS

# If a feed arrives in order, no new timely report starts this long before the latest ``reported_at`` seen.
_WATERMARK_DELAY = (LATENESS_THRESHOLD_HOURS + 1) * HOUR
_MIN_TIME_MICROS = -(2**62)

_TRAFFIC_SCHEMA = (
    "event_id bigint, city string, type string, severity int, start_time timestamp_ntz"
)
_PAIRS_SCHEMA = f"{_TRAFFIC_SCHEMA}, weather_event_id bigint, rain_code int"
_BUFFER_SCHEMA = (
    f"{_PAIRS_SCHEMA}, span_start bigint, span_end bigint, feed string, page string"
)


@dataclass
class _JoinState:
    """The last processed batch ID, per-feed watermarks, and the latest start time per buffered traffic partition."""

    batch: int = -1
    watermarks: dict[str, int] = field(
        default_factory=lambda: dict.fromkeys(("traffic", "weather"), _MIN_TIME_MICROS)
    )
    last_starts: dict[str, int] = field(default_factory=dict)

    def advance(self, reports: DataFrame, batch_id: int) -> int:
        """Update the state from a batch, and return the number of reports that start behind their feed's watermark."""
        watermark = f"IF(feed = 'traffic', {self.watermarks['traffic']}, {self.watermarks['weather']})"
        partition_stats = reports.groupBy("feed", "page").agg(
            F.max("reported").alias("reported"),
            F.expr(
                "max(IF(takes_part AND feed = 'traffic', span_start, NULL)) AS last_start"
            ),
            F.expr(f"count_if(takes_part AND span_start < {watermark}) AS behind"),
        )
        self.batch, late_count = batch_id, 0
        for (
            feed,
            partition,
            max_reported_at,
            last_start,
            partition_late_count,
        ) in partition_stats.collect():
            self.watermarks[feed] = max(
                self.watermarks[feed], max_reported_at - _WATERMARK_DELAY
            )
            late_count += partition_late_count
            if last_start is not None:
                self.last_starts[partition] = last_start
        return late_count

    def expire(self) -> list[str]:
        """Stop tracking traffic partitions that no future rain report can match, and return their names."""
        expired = [
            partition
            for partition, last_start in self.last_starts.items()
            if last_start < self.watermarks["weather"]
        ]
        for partition in expired:
            del self.last_starts[partition]
        return expired

    def can_still_pair(self) -> str:
        """Return a SQL predicate for reports that could still match a future report from the other feed."""
        return f"span_end >= IF(feed = 'traffic', {self.watermarks['weather']}, {self.watermarks['traffic']})"


class LiveRainJoin(StreamJob):
    """Append each pair of a timely traffic report and a timely rain report covering its start, in any arrival order.

    Each feed's watermark is a lower bound on the start times of its future reports. Rain is buffered until the traffic
    watermark passes its end time, and a batch of traffic until the weather watermark passes its latest start time.
    """

    traffic_columns = (
        "event_id",
        "reported_at",
        "city",
        "type",
        "severity",
        "start_time",
    )
    weather_columns = (*traffic_columns, "end_time")

    def writers(
        self, traffic: DataFrame, weather: DataFrame
    ) -> Mapping[str, DataStreamWriter]:
        def with_join_columns(
            reports: DataFrame, feed: str, end_column: str, predicate: str
        ) -> DataFrame:
            time_columns = {
                "reported": "reported_at",
                "span_start": "start_time",
                "span_end": end_column,
            }
            return reports.withColumns(
                {
                    name: to_epoch_micros(source_column)
                    for name, source_column in time_columns.items()
                }
                | {
                    "feed": F.lit(feed),
                    "takes_part": F.expr(
                        f"{IS_TIMELY} AND city IS NOT NULL AND {predicate}"
                    ),
                }
            )

        rain = (
            with_join_columns(
                weather,
                "weather",
                "end_time",
                f"type = '{RAIN}' AND start_time <= end_time",
            )
            .withColumns(
                {"weather_event_id": F.col("event_id"), "rain_code": rain_code()}
            )
            .drop("severity")
        )
        combined_feeds = with_join_columns(
            traffic, "traffic", "start_time", "true"
        ).unionByName(rain, allowMissingColumns=True)
        return {"pairs": combined_feeds.writeStream.foreachBatch(self._take_batch)}

    def read(self) -> DataFrame:
        reader = self.spark.read.schema(_PAIRS_SCHEMA).option(
            "recursiveFileLookup", True
        )
        return (
            reader.parquet(self._pairs)
            if files.exists(self.spark, self._pairs)
            else reader.parquet()
        )

    def waiting(self) -> DataFrame:
        """Return the reports from both feeds that are buffered for future matches."""
        return self._state(self.spark).read()

    @property
    def _pairs(self) -> str:
        return f"{self.folder}/pairs"

    def _state(self, spark: SparkSession) -> VersionedTable:
        return VersionedTable(
            spark, f"{self.folder}/waiting", _BUFFER_SCHEMA, partition_by="page"
        )

    def _take_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write the batch's joined pairs, then commit the new state. After a restart, completed steps are skipped."""
        spark = batch_df.sparkSession
        buffer_table = self._state(spark)
        join_state = _JoinState(**buffer_table.note or {})
        if batch_id <= join_state.batch:
            return
        with temporary_scratch(spark):
            # Rain data is small, so every batch rewrites its single partition. Each traffic batch is written only once.
            partition_value = F.expr(
                f"IF(feed = 'traffic', 'traffic-{batch_id}', 'weather')"
            )
            batch_df = materialize(
                batch_df.withColumn("page", partition_value), "batch"
            )
            late_count = join_state.advance(batch_df, batch_id)
            buffered_df = buffer_table.read()
            new_df = batch_df.filter("takes_part").select(*buffered_df.columns)
            if not files.exists(
                spark, output_path := f"{self._pairs}/batch-{batch_id}"
            ):
                pairs = _pairs(new_df, buffered_df.union(new_df)).union(
                    _pairs(buffered_df, new_df)
                )
                files.write_folder_atomically(
                    spark, output_path, pairs.write.mode("append").parquet
                )

            retained_df = (
                buffered_df.filter("page = 'weather'")
                .union(new_df)
                .filter(join_state.can_still_pair())
            )
            partitions_to_clear = ["weather", *join_state.expire()]
            buffer_table.replace_partitions(
                retained_df, partitions_to_clear, note=asdict(join_state)
            )
        if late_count:
            raise late_data_error(late_count)


def _pairs(traffic_source: DataFrame, rain_source: DataFrame) -> DataFrame:
    traffic = traffic_source.filter("feed = 'traffic'").select(
        "event_id", "city", "type", "severity", "start_time"
    )
    rain = rain_source.filter("page = 'weather'").select(
        "city", "span_start", "span_end", "weather_event_id", "rain_code"
    )
    return join_points_to_spans(
        traffic, rain, ["city"], to_epoch_micros("start_time"), how="inner"
    )
