"""Ingest, deduplicate and route the live traffic feed."""

from collections.abc import Mapping
from typing import ClassVar

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from eventimpact.sources.feeds import TRAFFIC_FEED
from eventimpact.sources.landing import landed_schema
from eventimpact.sources.tables import SCHEMAS
from eventimpact.streaming.job import StreamJob
from eventimpact.traffic import IS_LATE

_ROUTED_SCHEMA = f"{SCHEMAS['traffic_events']}, route string"


class TrafficLanding(StreamJob):
    """Append records from incoming traffic files to a table partitioned by ``state``.

    Expects ``TRAFFIC_FEED.read(spark.readStream, inbox)`` as its input stream.
    """

    def writers(self, records: DataFrame) -> Mapping[str, DataStreamWriter]:
        return {
            "landing": self._append_to(records, "traffic_parquet").partitionBy("state")
        }

    def read(self) -> DataFrame:
        return self._read_appended("traffic_parquet", landed_schema(TRAFFIC_FEED))


class ReportRouter(StreamJob):
    """Deduplicate reports, appending on-time ones to the ``main`` table and late or undated ones to ``side``.

    Duplicates take the same route, so each table has its own query and no report is in both state stores. Keys are
    never evicted, so a duplicate is dropped however late it arrives. All input columns are preserved.
    """

    # Tracking the row count for progress metrics would cost an extra state store lookup for every new key.
    settings: ClassVar[Mapping[str, str]] = {
        "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false"
    }

    def writers(self, traffic: DataFrame) -> Mapping[str, DataStreamWriter]:
        route_sql = f"CASE WHEN start_time IS NULL THEN 'undated' WHEN {IS_LATE} THEN 'late' ELSE 'on_time' END AS route"
        routed = traffic.selectExpr("*", route_sql)
        is_on_time = F.col("route") == "on_time"
        return {
            table: self._append_to(
                routed.filter(predicate).dropDuplicates(["event_id", "reported_at"]),
                table,
            )
            for table, predicate in {"main": is_on_time, "side": ~is_on_time}.items()
        }

    def read(self) -> DataFrame:
        return self._read_appended("main", _ROUTED_SCHEMA).union(
            self._read_appended("side", _ROUTED_SCHEMA)
        )
