"""Cluster rain events at neighbouring stations into storms."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventimpact.functions.clock import DAY, time_bin_sql
from eventimpact.functions.geo import HAS_VALID_COORDINATES
from eventimpact.operators.components import connected_components
from eventimpact.operators.revisions import get_latest_reports
from eventimpact.operators.spans import to_spans
from eventimpact.rain.events import IS_STUCK, select_rain_with_codes
from eventimpact.scratch import materialize

CELLS_PER_DEGREE = 4

_START_COLUMNS = ["span_start", "cell_y", "cell_x"]


def storm_systems(weather: DataFrame) -> DataFrame:
    """Return one row per storm, a connected component of rain events, using the latest report of each event.

    Events are connected if they overlap in time in the same or adjacent grid cells. Rain that lasts over
    a day comes from a stuck sensor and is excluded, since it would merge unrelated storms.
    """
    columns = [
        "type",
        "severity",
        "start_time",
        "end_time",
        "city",
        "station_id",
        "lat",
        "lng",
    ]
    events = materialize(
        to_spans(
            select_rain_with_codes(get_latest_reports(weather, columns)).filter(
                HAS_VALID_COORDINATES
            )
        )
        .filter(f"NOT {IS_STUCK}")
        .selectExpr(
            "*",
            f"floor({CELLS_PER_DEGREE} * lat) AS cell_y",
            f"floor({CELLS_PER_DEGREE} * lng) AS cell_x",
        )
        .drop("type", "severity", "rain_code", "lat", "lng"),
        "rain",
    )
    # Events with the same start time and cell are always connected, so collapse them into one node.
    nodes = events.groupBy(*_START_COLUMNS).agg(
        F.min("event_id").alias("node"), F.max("span_end").alias("span_end")
    )
    storms = nodes.join(
        connected_components(_build_overlap_edges(nodes)), "node", "left"
    ).selectExpr(*_START_COLUMNS, "coalesce(component, node) AS storm_id")
    return (
        events.join(storms, _START_COLUMNS)
        .groupBy("storm_id")
        .agg(
            F.min("start_time").alias("storm_start"),
            F.max("end_time").alias("storm_end"),
            F.count("*").alias("rain_events"),
            F.count_distinct("station_id").alias("stations"),
            F.count_distinct("city").alias("cities"),
        )
    )


def _build_overlap_edges(nodes: DataFrame) -> DataFrame:
    """Build a sparse edge list with the same connected components as the full overlap graph.

    Two cells are adjacent if and only if they share a 2x2 block of cells. Within a block and day it is
    enough to link each interval to the preceding one with the latest end, since all preceding intervals
    that overlap it also overlap each other.
    """
    bucketed_nodes = (
        nodes.withColumn("square_y", F.expr("explode(array(cell_y - 1, cell_y))"))
        .withColumn("square_x", F.expr("explode(array(cell_x - 1, cell_x))"))
        .withColumn(
            "day",
            F.expr(
                f"explode(sequence({time_bin_sql('span_start', DAY)}, {time_bin_sql('span_end', DAY)}))"
            ),
        )
    )
    preceding_window = (
        Window.partitionBy("day", "square_y", "square_x")
        .orderBy("span_start", "node")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        bucketed_nodes.withColumn(
            "longest", F.max(F.struct("span_end", "node")).over(preceding_window)
        )
        .filter("longest.span_end >= span_start")
        .selectExpr(
            "longest.node AS a",
            "node AS b",
            "xxhash64(day, square_y DIV 32, square_x DIV 32) AS region",
        )
    )
