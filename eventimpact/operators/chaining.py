"""Single-linkage clustering of points in space and time.

Enumerating all nearby pairs takes quadratic time in dense areas. Instead, points are bucketed into grid
cells small enough that all points in a cell are linked. The cells become the nodes of the graph, each
with a bounded number of neighbours, and one linked pair of points is enough to connect two cells.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventimpact.functions.clock import DAY, time_bin
from eventimpact.functions.geo import AXES, chord_length, within_distance_sql
from eventimpact.operators.components import connected_components
from eventimpact.operators.followers import sum_in_block
from eventimpact.operators.grid import CellLimits, CellSearch, Grid
from eventimpact.operators.joins import join_in_buckets
from eventimpact.scratch import materialize

# Shrink cells slightly so that rounding error cannot make one exceed the link threshold.
_MARGIN = 0.999

# Cells per axis in a neighbour search area. Powers of two ensure that area boundaries never split a cell.
_REGION_SIZE_CELLS = {"at": 4} | dict.fromkeys(AXES, 16)

_EDGE_COLUMNS = ("a", "b", "region")


@dataclass(frozen=True)
class _LinkThreshold:
    """Maximum Euclidean distance (``reach``, in metres) and time gap (``micros``) to link points with equal ``keys``."""

    keys: Sequence[str]
    reach: float
    micros: int

    @property
    def grid(self) -> Grid:
        return Grid(
            "cell",
            {"at": _MARGIN * self.micros}
            | dict.fromkeys(AXES, _MARGIN * self.reach / math.sqrt(3)),
        )

    def cell_of(self, position: str = "{}") -> Column:
        return F.struct(*self.grid.cell_of(position), *self.keys)


def cluster_by_single_linkage(
    points: DataFrame,
    keys: Sequence[str],
    metres: float,
    micros: int,
    limits: CellLimits = CellLimits(),
) -> DataFrame:
    """Assign each ``point_id`` a ``cluster_id`` (the smallest point ID in its cluster) and a ``cluster_size``.

    Points have coordinates ``x``, ``y``, ``z`` and a timestamp ``at``. Two points are linked if their
    non-null ``keys`` are equal and they are at most ``metres`` and ``micros`` apart.
    """
    threshold = _LinkThreshold(keys, chord_length(metres), micros)
    points = materialize(points.select("point_id", *keys, *AXES, "at"), "points")
    cells = materialize(_summarize_cells(points, threshold), "cells")
    cell_points = points.withColumn("cell", threshold.cell_of())

    neighbours = materialize(
        _find_neighbouring_cells(cells.drop("size"), threshold), "neighbours"
    )
    certain_edges = neighbours.where("is_certain").select(*_EDGE_COLUMNS)
    verified_edges = _filter_linked_cell_pairs(
        neighbours.where("NOT is_certain"), cell_points, threshold, limits
    )
    components = connected_components(certain_edges.union(verified_edges))

    clustered_cells = materialize(
        cells.join(components, "node", "left")
        .where("component IS NOT NULL OR size > 1")
        .select(
            threshold.cell_of("{}_min").alias("cell"),
            "size",
            F.coalesce("component", "node").alias("cluster_id"),
        ),
        "clusters",
    )
    cluster_lookup = clustered_cells.join(
        clustered_cells.groupBy("cluster_id").agg(F.sum("size").alias("cluster_size")),
        "cluster_id",
    )
    return join_in_buckets(
        cell_points, cluster_lookup, ["cell"], "cluster_size > 1", how="left"
    ).selectExpr(
        "point_id",
        "coalesce(cluster_id, point_id) AS cluster_id",
        "coalesce(cluster_size, 1) AS cluster_size",
    )


def _summarize_cells(points: DataFrame, threshold: _LinkThreshold) -> DataFrame:
    """Compute each cell's ``node`` ID, ``size`` and point bounding box. The cell key can be derived from the box."""
    bbox = [
        F.expr(f"{bound}({axis}) AS {axis}_{bound}")
        for axis in threshold.grid.sides
        for bound in ("min", "max")
    ]
    return (
        points.groupBy(*threshold.grid.cell_of(), *threshold.keys)
        .agg(F.min("point_id").alias("node"), F.count("*").alias("size"), *bbox)
        .drop(*threshold.grid.columns)
    )


def _find_neighbouring_cells(cells: DataFrame, threshold: _LinkThreshold) -> DataFrame:
    """Find cell pairs (``a``, ``b``), earlier cell first, whose bounding boxes are within the link threshold."""
    area_grid = Grid(
        "area",
        {
            axis: side * _REGION_SIZE_CELLS[axis]
            for axis, side in threshold.grid.sides.items()
        },
    )

    def with_area_hash(df: DataFrame) -> DataFrame:
        # Hash collisions only add extra candidates, so shuffle the hash instead of the area columns.
        return df.withColumn("area", F.xxhash64(*area_grid.columns)).drop(
            *area_grid.columns
        )

    search_bounds = {
        axis: (
            f"{axis}_min - {threshold.reach!r}D",
            f"{axis}_max + {threshold.reach!r}D",
        )
        for axis in AXES
    }
    earlier = with_area_hash(
        area_grid.spread(
            cells, search_bounds | {"at": ("at_min", f"at_max + {threshold.micros}")}
        )
    )
    later = with_area_hash(area_grid.place(cells, "{}_min"))
    later = later.withColumnsRenamed(
        {name: f"later_{name}" for name in cells.drop(*threshold.keys).columns}
    )

    in_order = (
        "(at_min < later_at_min OR (at_min = later_at_min AND node < later_node))"
    )
    nearest_in_range = within_distance_sql(
        "greatest(later_{0}_min - {0}_max, {0}_min - later_{0}_max, 0)", threshold.reach
    )
    farthest_in_range = within_distance_sql(
        "greatest(later_{0}_max - {0}_min, {0}_max - later_{0}_min)", threshold.reach
    )
    join_condition = f"{in_order} AND later_at_min - at_max <= {threshold.micros} AND {nearest_in_range}"
    return join_in_buckets(
        earlier, later, ["area", *threshold.keys], join_condition, how="inner"
    ).select(
        F.col("node").alias("a"),
        F.col("later_node").alias("b"),
        F.xxhash64(*threshold.keys, time_bin("at_min", DAY)).alias("region"),
        F.expr(farthest_in_range).alias("is_certain"),
        threshold.cell_of("{}_min").alias("cell"),
        threshold.cell_of("later_{}_min").alias("later_cell"),
        "later_at_min",
        *(f"later_{axis}_{bound}" for axis in AXES for bound in ("min", "max")),
    )


def _filter_linked_cell_pairs(
    neighbours: DataFrame,
    cell_points: DataFrame,
    threshold: _LinkThreshold,
    limits: CellLimits,
) -> DataFrame:
    """Return the cell pairs connected by at least one linked pair of points.

    Only points within the threshold of the later cell's bounding box are used as probes. If that cell
    is dense, they are matched using a tree search over salted blocks.
    """
    candidate_hashes = neighbours.selectExpr(
        "explode(array(xxhash64(cell), xxhash64(later_cell))) AS cell_hash"
    ).distinct()
    locations = materialize(
        cell_points.join(
            candidate_hashes, F.xxhash64("cell") == F.col("cell_hash"), "left_semi"
        )
        .groupBy("cell", *AXES)
        .agg(F.min("at").alias("first_at"), F.max("at").alias("last_at")),
        "spots",
    )
    later_cells = neighbours.selectExpr("later_cell AS cell", "b").distinct()
    partners = join_in_buckets(
        locations, later_cells, ["cell"], how="inner"
    ).selectExpr(
        "b", "first_at AS other_at", *(f"{axis} AS other_{axis}" for axis in AXES)
    )
    near_bbox = within_distance_sql(
        "greatest(later_{0}_min - {0}, {0} - later_{0}_max, 0)", threshold.reach
    )
    candidates = join_in_buckets(
        locations,
        neighbours,
        ["cell"],
        f"later_at_min - last_at <= {threshold.micros} AND {near_bbox}",
        how="inner",
    )
    link_condition = f"other_at - last_at <= {threshold.micros} AND {within_distance_sql('other_{0} - {0}', threshold.reach)}"
    search_block = partial(_find_links_in_block, threshold.reach, threshold.micros)
    search = CellSearch(
        ["b"], link_condition, _EDGE_COLUMNS, search_block, limits, stop_at_first=True
    )
    probes = materialize(candidates.select(*_EDGE_COLUMNS, *AXES, "last_at"), "probes")
    return search.run(probes, materialize(partners, "partners")).distinct()


def _find_links_in_block(
    reach: float, micros: int, probes: pd.DataFrame, partners: pd.DataFrame
) -> pd.DataFrame:
    """Find edges by searching forward from ``micros`` before each probe; no point in the later cell precedes that."""
    shifted_probes = probes.assign(point_id=0, at=probes["last_at"] - micros - 1)
    match_counts = sum_in_block(
        ["partners"], reach, 2 * micros + 1, shifted_probes, partners.assign(partners=1)
    )
    return probes.loc[
        match_counts["partners"] > 0, list(_EDGE_COLUMNS)
    ].drop_duplicates()
