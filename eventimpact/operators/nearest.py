"""Find the nearest site within a radius."""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventimpact.functions.geo import (
    AXES,
    to_cartesian,
    great_circle_km,
    within_distance_sql,
)
from eventimpact.operators.grid import CellLimits, CellSearch, Grid
from eventimpact.operators.joins import fits_broadcast
from eventimpact.scratch import materialize

_POINT_COLUMNS = ["point_id", "lat", "lng"]
_SITE_COLUMNS = ["site_id", "site_lat", "site_lng"]
_SITE_AXES = [f"site_{axis}" for axis in AXES]
_LEAF_COMPARISONS = 65_536
_ROUNDING_TOLERANCE_M = 0.001


def find_nearest_sites(
    points: DataFrame,
    sites: DataFrame,
    radius_km: float,
    limits: CellLimits = CellLimits(),
) -> DataFrame:
    """Return the nearest ``site_id`` and its ``distance_km`` for each ``point_id`` with a site within ``radius_km``.

    Both inputs have ``lat`` and ``lng``; ties go to the smallest id. Sites are replicated to every
    cell within the radius, so each point, on the larger side, needs only one cell lookup. The
    replicated sites are broadcast if they are small enough.
    """
    radius_m = float(radius_km * 1000)
    grid = Grid("cell", dict.fromkeys(AXES, radius_m))
    unique_sites = (
        sites.groupBy("lat", "lng")
        .agg(F.min("site_id").alias("site_id"))
        .select("*", *to_cartesian())
    )
    site_cells = grid.spread(
        unique_sites,
        {axis: (f"{axis} - {radius_m!r}D", f"{axis} + {radius_m!r}D") for axis in AXES},
    )
    members = materialize(
        site_cells.withColumnsRenamed(
            {name: f"site_{name}" for name in ("lat", "lng", *AXES)}
        ),
        "sites",
    )

    search = CellSearch(
        grid.columns,
        within_distance_sql("{0} - site_{0}", radius_m),
        _POINT_COLUMNS + _SITE_COLUMNS,
        _find_nearest_in_block,
        limits,
    )
    return (
        search.run(
            grid.place(points.select(*_POINT_COLUMNS, *to_cartesian())),
            members,
            broadcast=fits_broadcast(members),
        )
        .withColumn(
            "distance_km", great_circle_km("lat", "lng", "site_lat", "site_lng")
        )
        .groupBy("point_id")
        .agg(F.min(F.struct("distance_km", "site_id")).alias("nearest"))
        .select("point_id", "nearest.site_id", "nearest.distance_km")
        .where(F.col("distance_km") <= radius_km)
    )


def _find_nearest_in_block(points: pd.DataFrame, sites: pd.DataFrame) -> pd.DataFrame:
    """Find each point's nearest site using a k-d tree over the points, pruning candidate sites per bounding box."""
    sites = sites.sort_values("site_id")
    point_coords = points[list(AXES)].to_numpy()
    site_coords = sites[_SITE_AXES].to_numpy()
    nearest_idx = np.zeros(len(points), dtype=np.int64)

    stack = [(np.arange(len(points)), np.arange(len(sites)))]
    while stack:
        point_idx, candidates = stack.pop()
        low = point_coords[point_idx].min(axis=0)
        high = point_coords[point_idx].max(axis=0)
        centre_dists = np.linalg.norm(
            site_coords[candidates] - (low + high) / 2, axis=1
        )
        candidates = candidates[
            centre_dists
            <= centre_dists.min() + np.linalg.norm(high - low) + _ROUNDING_TOLERANCE_M
        ]
        if len(point_idx) == 1 or len(point_idx) * len(candidates) <= _LEAF_COMPARISONS:
            squared_dists = np.square(
                point_coords[point_idx, None] - site_coords[candidates]
            ).sum(axis=2)
            nearest_idx[point_idx] = candidates[squared_dists.argmin(axis=1)]
        else:
            by_widest_axis = point_idx[
                np.argsort(point_coords[point_idx, (high - low).argmax()])
            ]
            stack += [(half, candidates) for half in np.array_split(by_widest_axis, 2)]
    return points[_POINT_COLUMNS].assign(
        **{name: sites[name].to_numpy()[nearest_idx] for name in _SITE_COLUMNS}
    )
