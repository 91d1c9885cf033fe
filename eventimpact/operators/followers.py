"""Aggregate the points that occur within a radius of an origin point and in a time window after it."""

from collections.abc import Sequence
from functools import partial

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventimpact.functions.geo import AXES, chord_length, within_distance_sql
from eventimpact.operators.grid import CellLimits, CellSearch, Grid

_SPACE_TIME_COLUMNS = (*AXES, "at")
_LEAF_ROWS = 32


def sum_subsequent_neighbours(
    points: DataFrame,
    keys: Sequence[str],
    origin_condition: str,
    weight_cols: Sequence[str],
    radius_m: float,
    micros: int,
    limits: CellLimits = CellLimits(),
) -> DataFrame:
    """For each ``point_id`` matching ``origin_condition``, sum the bigint ``weight_cols`` of its subsequent neighbours.

    Points have ``x``, ``y``, ``z`` and a timestamp ``at``. A subsequent neighbour has the same ``keys``, lies within
    ``radius_m`` and occurs strictly later, by at most ``micros``. Origins with none may be missing from the result.
    """
    reach = chord_length(radius_m)
    grid = Grid("cell", {"at": 4 * micros} | dict.fromkeys(AXES, 8 * reach))
    spatial_bounds = {
        axis: (f"{axis} - {reach!r}D", f"{axis} + {reach!r}D") for axis in AXES
    }
    origins = points.where(origin_condition).select(
        "point_id", *keys, *_SPACE_TIME_COLUMNS
    )
    others = grid.place(points.select(*origins.columns, *weight_cols))
    others = others.withColumnsRenamed(
        {name: f"other_{name}" for name in ("point_id", *_SPACE_TIME_COLUMNS)}
    )
    search = CellSearch(
        cell=[*grid.columns, *keys],
        is_near=f"other_at > at AND other_at <= at + {micros} AND {within_distance_sql('{0} - other_{0}', reach)}",
        answer=["point_id", *weight_cols],
        in_block=partial(sum_in_block, list(weight_cols), reach, micros),
        limits=limits,
    )
    partial_sums = search.run(
        grid.spread(origins, spatial_bounds | {"at": ("at", f"at + {micros}")}), others
    )
    return partial_sums.groupBy("point_id").agg(
        *(F.sum(name).alias(name) for name in weight_cols)
    )


def sum_in_block(
    weight_names: list[str],
    reach: float,
    micros: int,
    origins: pd.DataFrame,
    others: pd.DataFrame,
) -> pd.DataFrame:
    """Sum the weights of each origin's subsequent neighbours using a k-d tree traversal of ``others``.

    If an origin's search radius covers a whole bounding box, its sum comes from prefix sums over time.
    Only origins whose radius partially overlaps a box are checked against its children.
    """
    others = others.sort_values("other_at")
    coords = others[[f"other_{axis}" for axis in AXES]].to_numpy()
    times = others["other_at"].to_numpy()
    weights = others[weight_names].to_numpy()
    origin_coords = origins[list(AXES)].to_numpy()
    starts = origins["at"].to_numpy()
    sums = np.zeros((len(origins), len(weight_names)), dtype=np.int64)

    stack = [(np.arange(len(origins)), np.arange(len(others)))]
    while stack:
        origin_idx, other_idx = stack.pop()
        low = coords[other_idx].min(axis=0)
        high = coords[other_idx].max(axis=0)
        centres = origin_coords[origin_idx]
        intersects = (
            np.square(centres - centres.clip(low, high)).sum(axis=1) <= reach**2
        )
        covers = (
            np.square(np.maximum(centres - low, high - centres)).sum(axis=1) <= reach**2
        )
        start, stop = (
            times[other_idx].searchsorted(starts[origin_idx] + delay, side="right")
            for delay in (0, micros)
        )

        prefix_sums = np.pad(weights[other_idx].cumsum(axis=0), ((1, 0), (0, 0)))
        sums[origin_idx[covers]] += (
            prefix_sums[stop[covers]] - prefix_sums[start[covers]]
        )

        unresolved = intersects & ~covers & (start < stop)
        if not unresolved.any():
            continue
        if len(other_idx) <= _LEAF_ROWS:
            positions = np.arange(len(other_idx))
            in_window = (start[unresolved, None] <= positions) & (
                positions < stop[unresolved, None]
            )
            in_radius = (
                np.square(centres[unresolved, None] - coords[other_idx]).sum(axis=2)
                <= reach**2
            )
            sums[origin_idx[unresolved]] += (in_window & in_radius) @ weights[other_idx]
        else:
            by_widest_axis = other_idx[
                np.argsort(coords[other_idx, (high - low).argmax()])
            ]
            stack += [
                (origin_idx[unresolved], np.sort(half))
                for half in np.array_split(by_widest_axis, 2)
            ]
    return origins[["point_id"]].assign(**dict(zip(weight_names, sums.T)))
