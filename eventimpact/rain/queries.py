"""Rain queries over a folder of tables."""

from pyspark.sql import DataFrame, SparkSession

from eventimpact.rain import agreement, events, matching, overlap, spells
from eventimpact.sources.tables import Tables


def rain_events_coded(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every rain report with its numeric intensity code."""
    rain = events.select_rain_with_codes(Tables(spark, data_dir).weather)
    return rain.select(
        "event_id", "severity", "start_time", "end_time", "city", "state", "rain_code"
    )


def rain_interval_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each traffic report to every rain interval containing its start time, marking unmatched reports as dry."""
    tables = Tables(spark, data_dir)
    traffic = tables.traffic.select(
        "event_id", "type", "severity", "start_time", "end_time", "city", "state"
    )
    return matching.join_traffic_to_rain(traffic, tables.weather)


def strongest_rain_per_event(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each traffic event to the strongest rain event active at its start time."""
    tables = Tables(spark, data_dir)
    return matching.strongest_rain_per_event(tables.traffic, tables.weather)


def join_fanout_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each city's join fan-out from overlapping rain and same-named cities."""
    tables = Tables(spark, data_dir)
    return matching.audit_join_fanout(tables.traffic, tables.weather)


def rain_overlap_seconds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how many seconds of each traffic event overlap with rain."""
    tables = Tables(spark, data_dir)
    return overlap.rain_seconds_per_event(tables.traffic, tables.weather)


def traffic_per_rain_event(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the traffic that started during each rain event."""
    tables = Tables(spark, data_dir)
    return overlap.traffic_per_rain_event(tables.traffic, tables.weather)


def rain_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each city's continuous rain spells and the dry gap before each one."""
    return spells.rain_spells(Tables(spark, data_dir).weather)


def rain_intensity_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each city's maximum rain intensity over time, as intervals of constant intensity."""
    return spells.build_intensity_intervals(Tables(spark, data_dir).weather)


def station_rain_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how closely each pair of stations in a city agrees on when it rains."""
    return agreement.compute_station_agreement(Tables(spark, data_dir).weather)
