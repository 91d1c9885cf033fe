"""Queries that replay a data directory's tables through the streaming jobs, each in a new scratch directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventimpact.scratch import new_scratch_path
from eventimpact.sources.feeds import TRAFFIC_FEED
from eventimpact.sources.tables import Tables
from eventimpact.streaming.event_time import CongestionEpisodes
from eventimpact.streaming.feed_cleaning import ReportRouter, TrafficLanding
from eventimpact.streaming.live_tables import (
    AccidentSurges,
    LiveCityReport,
    LiveDistribution,
    StationConditions,
)
from eventimpact.streaming.rain_join import LiveRainJoin
from eventimpact.streaming.replay import replay_files, replay_reports


def stream_land_traffic_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest traffic files exactly once as they arrive, and summarise the landing table by state."""
    job = TrafficLanding(spark, new_scratch_path(spark, "stream"))
    landed = replay_files(
        job, Tables(spark, data_dir).read("traffic_lines"), TRAFFIC_FEED
    )
    return landed.groupBy("state").agg(
        F.count("*").alias("records"),
        F.sum("severity").alias("severity_sum"),
        F.min("start_time").alias("first_start"),
        F.max("start_time").alias("last_start"),
    )


def stream_dedup_late_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the traffic feed and route late and undated reports to a side table."""
    routed = replay_reports(
        ReportRouter(spark, new_scratch_path(spark, "stream")),
        [Tables(spark, data_dir).traffic],
    )
    return routed.select(
        "event_id", "reported_at", "type", "city", "start_time", "route"
    )


def stream_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain event counts by type and severity, with revised reports replacing earlier ones."""
    job = LiveDistribution(spark, new_scratch_path(spark, "stream"))
    return replay_reports(job, [Tables(spark, data_dir).traffic.select(*job.columns)])


def stream_city_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the stored city report incrementally from the traffic stream."""
    tables = Tables(spark, data_dir)
    job = LiveCityReport(
        spark, new_scratch_path(spark, "stream"), tables.weather, tables.report_scope()
    )
    return replay_reports(job, [tables.traffic.select(*job.columns)])


def stream_accident_surges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alert on three or more accidents in a city within an hour, with the number that began in rain."""
    tables = Tables(spark, data_dir)
    job = AccidentSurges(spark, new_scratch_path(spark, "stream"), tables.weather)
    return replay_reports(job, [tables.traffic.select(*job.columns)])


def stream_station_conditions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain a table of the latest weather at each station."""
    job = StationConditions(spark, new_scratch_path(spark, "stream"))
    return replay_reports(job, [Tables(spark, data_dir).weather.select(*job.columns)])


def stream_rain_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the traffic and weather streams to find every timely traffic report that starts during rain."""
    tables = Tables(spark, data_dir)
    job = LiveRainJoin(spark, new_scratch_path(spark, "stream"))
    feeds = [
        tables.traffic.select(*job.traffic_columns),
        tables.weather.select(*job.weather_columns),
    ]
    return replay_reports(job, feeds)


def stream_congestion_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each street's streaming congestion reports into episodes, including those still open."""
    job = CongestionEpisodes(spark, new_scratch_path(spark, "stream"))
    return replay_reports(job, [Tables(spark, data_dir).traffic.select(*job.columns)])
