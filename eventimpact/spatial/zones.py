"""Detect accident hotspots by clustering dense grid cells."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventimpact.functions.geo import HAS_VALID_COORDINATES
from eventimpact.operators.components import connected_components
from eventimpact.rain.matching import with_wet_flag
from eventimpact.scratch import materialize
from eventimpact.traffic import IS_ACCIDENT

CELLS_PER_DEGREE = 100
MIN_DENSE_CELL_ACCIDENTS = 3

# Cell IDs are row-major. The stride is padded so that neighbour offsets never wrap around the end of a row.
_ROW_STRIDE = 400 * CELLS_PER_DEGREE
_FORWARD_NEIGHBOUR_OFFSETS = (1, _ROW_STRIDE - 1, _ROW_STRIDE, _ROW_STRIDE + 1)


def accident_zones(traffic: DataFrame, weather: DataFrame) -> DataFrame:
    """Return one row per zone of 8-connected dense cells, identified by its first cell in row-major order."""
    dense_cells = materialize(
        with_wet_flag(
            traffic.filter(IS_ACCIDENT).filter(HAS_VALID_COORDINATES), weather
        )
        .selectExpr(
            f"floor({CELLS_PER_DEGREE} * lat) AS y",
            f"floor({CELLS_PER_DEGREE} * lng) AS x",
            "wet",
        )
        .groupBy("y", "x")
        .agg(F.count("*").alias("accidents"), F.count_if("wet").alias("wet_accidents"))
        .filter(f"accidents >= {MIN_DENSE_CELL_ACCIDENTS}")
        .withColumn("node", F.expr(f"y * {_ROW_STRIDE} + x")),
        "dense-cells",
    )
    edges = (
        dense_cells.selectExpr(
            "node",
            f"explode(array{_FORWARD_NEIGHBOUR_OFFSETS}) AS step",
            "xxhash64(y DIV 64, x DIV 64) AS region",
        )
        .selectExpr("node AS a", "node + step AS b", "region")
        .join(dense_cells.selectExpr("node AS b"), "b", "left_semi")
    )
    return (
        dense_cells.join(connected_components(edges), "node", "left")
        .groupBy(F.coalesce("component", "node").alias("zone"))
        .agg(
            F.min_by("y", "node").cast("int").alias("zone_y"),
            F.min_by("x", "node").cast("int").alias("zone_x"),
            F.count("*").alias("cells"),
            F.sum("accidents").alias("accidents"),
            F.sum("wet_accidents").alias("wet_accidents"),
        )
        .drop("zone")
    )
