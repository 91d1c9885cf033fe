"""Event-time sessionization with state bounded by a watermark.

Only timely reports are processed: those reported within a day before or after their start time. As long as
reports arrive in ``reported_at`` order, no start time can be more than two days behind the latest one seen.
A watermark delay that covers this lag therefore evicts old state without dropping any rows.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from eventimpact.functions.clock import DAY, to_epoch_micros
from eventimpact.functions.columns import all_not_null
from eventimpact.sources.versioned_table import VersionedTable
from eventimpact.streaming.job import StreamJob
from eventimpact.traffic import IS_CONGESTION, IS_TIMELY, LATENESS_THRESHOLD_HOURS

EPISODE_GAP_MINUTES = 30

_WATERMARK_DELAY_HOURS = 2 * LATENESS_THRESHOLD_HOURS + 1

# The watermark starts at the Unix epoch and drops earlier rows, so shift event times forward by 2,000 years.
_EVENT_TIME_SHIFT = 730_485 * DAY


def _to_shifted_event_time(micros_column: str) -> Column:
    return F.expr(f"timestamp_micros({micros_column} + {_EVENT_TIME_SHIFT})")


class CongestionEpisodes(StreamJob):
    """Group each street's timely congestion reports into episodes, using session windows with a 30-minute gap.

    An episode is appended to the ``closed`` table once no report can extend it. Open episodes are
    snapshotted from the state store to the ``open`` table at the end of each ``catch_up``.
    """

    columns = ("reported_at", "type", "severity", "city", "street", "start_time")

    # Merge sessions locally before the shuffle to avoid skew from streets with many reports.
    settings = {
        "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition": "true"
    }
    _FIGURES = "first_start timestamp_ntz, last_start timestamp_ntz, reports bigint, max_severity int"
    _SCHEMA = f"city string, street string, {_FIGURES}"

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        self._open = VersionedTable(spark, f"{folder}/open", self._SCHEMA)

    def writers(self, traffic: DataFrame) -> Mapping[str, DataStreamWriter]:
        episodes = (
            traffic.filter(f"{IS_CONGESTION} AND {IS_TIMELY}")
            .filter(all_not_null("city", "street"))
            .withColumn("at", to_epoch_micros("start_time"))
            .withColumn("event_time", _to_shifted_event_time("at"))
            .withWatermark("event_time", f"{_WATERMARK_DELAY_HOURS} hours")
            .groupBy(
                F.session_window("event_time", f"{EPISODE_GAP_MINUTES} minutes"),
                "city",
                "street",
            )
            .agg(
                F.min("start_time").alias("first_start"),
                F.max("start_time").alias("last_start"),
                F.count("*").alias("reports"),
                F.max("severity").alias("max_severity"),
            )
            .drop("session_window")
        )
        return {"episodes": self._append_to(episodes, "closed")}

    def catch_up(self, *feeds: DataFrame) -> list[StreamingQuery]:
        queries = super().catch_up(*feeds)
        state = self.spark.read.format("statestore").load(self.checkpoint("episodes"))
        episode = F.col("value").cast(
            f"struct<session struct<start timestamp, end timestamp>, {self._SCHEMA}>"
        )
        self._open.replace(state.select(episode.alias("episode")).select("episode.*"))
        return queries

    def read(self) -> DataFrame:
        return self._read_appended("closed", self._SCHEMA).union(self._open.read())
