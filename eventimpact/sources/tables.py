"""Schemas and readers for the tables in a data directory."""

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType, TimestampType

from eventimpact.functions.clock import from_epoch_micros
from eventimpact.scope import ReportScope

LINES_SCHEMA = "line_id bigint, file_name string, line_no bigint, line string"
_DOCUMENT_SCHEMA = (
    "analysis_type string, city string, analysis_timestamp timestamp_ntz, body string"
)

SCHEMAS = {
    "traffic_events": (
        "event_id bigint, type string, severity int, start_time timestamp_ntz, end_time timestamp_ntz, "
        "city string, state string, time_zone string, street string, lat double, lng double, "
        "distance_mi double, station_id bigint, description string, reported_at timestamp_ntz"
    ),
    "weather_events": (
        "event_id bigint, type string, severity string, start_time timestamp_ntz, end_time timestamp_ntz, "
        "city string, state string, station_id bigint, lat double, lng double, reported_at timestamp_ntz"
    ),
    "traffic_lines": LINES_SCHEMA,
    "weather_lines": LINES_SCHEMA,
    "stored_documents": f"doc_id bigint, collection string, {_DOCUMENT_SCHEMA}",
    "incoming_documents": f"doc_id bigint, {_DOCUMENT_SCHEMA}",
    "report_cities": "city string, ord int, in_impact boolean",
    "report_types": "type string, ord int",
}

MAX_SETTINGS_ROWS = 10_000


def read_with_schema(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read Parquet and cast it to the DDL ``schema``, handling wider integer types and timezone-aware timestamps."""
    df = spark.read.parquet(path)

    def conform_column(field: StructField) -> Column | str:
        actual_type = df.schema[field.name].dataType
        if actual_type == field.dataType:
            return field.name
        if actual_type == TimestampType():
            return from_epoch_micros(f"unix_micros({field.name})").alias(field.name)
        return F.col(field.name).cast(field.dataType)

    expected_schema = StructType.fromDDL(schema)
    return (
        df
        if df.schema == expected_schema
        else df.select(*map(conform_column, expected_schema))
    )


@dataclass(frozen=True)
class Tables:
    """A data directory that stores each table as ``<name>.parquet``, either a single file or a directory."""

    spark: SparkSession
    folder: str

    def read(self, name: str) -> DataFrame:
        """Read one of the tables in ``SCHEMAS``."""
        return read_with_schema(self.spark, self.path(name), SCHEMAS[name])

    def path(self, name: str) -> str:
        """Return the path of a table."""
        return f"{self.folder}/{name}.parquet"

    @cached_property
    def traffic(self) -> DataFrame:
        """The traffic table, with one row per report of a road event."""
        return self.read("traffic_events")

    @cached_property
    def weather(self) -> DataFrame:
        """The weather table, with one row per report of a weather interval at a station."""
        return self.read("weather_events")

    def report_types(self) -> tuple[str, ...]:
        """Return the configured traffic types in display order."""
        return tuple(row.type for row in self._settings("report_types"))

    def report_scope(self) -> ReportScope:
        """Build a ``ReportScope`` from the configured cities and types, in display order."""
        city_rows = self._settings("report_cities")
        return ReportScope(
            cities=tuple(row.city for row in city_rows),
            types=self.report_types(),
            impact_cities=tuple(row.city for row in city_rows if row.in_impact),
        )

    def _settings(self, name: str) -> list[Row]:
        rows = self.read(name).take(MAX_SETTINGS_ROWS + 1)
        if len(rows) > MAX_SETTINGS_ROWS:
            raise ValueError(
                f"{name} lists over {MAX_SETTINGS_ROWS:,} names; use the reports that cover all cities."
            )
        return sorted(rows, key=lambda row: (row.ord, row[0]))
