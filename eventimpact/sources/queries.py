"""Landing queries over a data directory. Each query uses a new scratch directory."""

from pyspark.sql import DataFrame, SparkSession

from eventimpact.scratch import new_scratch_path
from eventimpact.sources.feeds import TRAFFIC_FEED, WEATHER_FEED, Feed
from eventimpact.sources.landing import stage_and_land
from eventimpact.sources.tables import Tables


def land_traffic_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the raw traffic files as a typed Parquet table partitioned by state."""
    return _land(spark, TRAFFIC_FEED, Tables(spark, data_dir).path("traffic_lines"))


def land_weather_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the raw weather files as a typed Parquet table partitioned by state."""
    return _land(spark, WEATHER_FEED, Tables(spark, data_dir).path("weather_lines"))


def _land(spark: SparkSession, feed: Feed, source: str) -> DataFrame:
    (landed_df,) = stage_and_land(
        spark, {feed: source}, new_scratch_path(spark, "landing"), run_id="landing"
    )
    return landed_df
