"""Spatial queries over a data directory."""

from pyspark.sql import DataFrame, SparkSession

from eventimpact.sources.tables import Tables
from eventimpact.spatial import incidents, stations, storms, zones


def nearest_station_rain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up rain at each traffic event's nearest and assigned weather stations."""
    tables = Tables(spark, data_dir)
    return stations.match_nearest_station_rain(tables.traffic, tables.weather)


def secondary_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count secondary incidents within 500 metres and 30 minutes of each wet or dry accident."""
    tables = Tables(spark, data_dir)
    return incidents.count_secondary_incidents(tables.traffic, tables.weather)


def incident_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster traffic events into incidents by single linkage, with thresholds of 500 metres and 30 minutes."""
    return incidents.incident_clusters(Tables(spark, data_dir).traffic)


def storm_systems(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group overlapping rain intervals at neighbouring stations into storms, across city boundaries."""
    return storms.storm_systems(Tables(spark, data_dir).weather)


def accident_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge adjacent grid cells into accident hotspots and report each hotspot's accidents in rain."""
    tables = Tables(spark, data_dir)
    return zones.accident_zones(tables.traffic, tables.weather)
