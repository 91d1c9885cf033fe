"""Find similar pairs in groups of sets that are mostly just below the threshold, where filters cannot prune pairs.

Blocks of sets are multiplied as binary incidence matrices, at a few nanoseconds per pair, and each pair of blocks
returns only a spanning forest of its edges. Candidate pairs are never materialized as rows.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventimpact.operators.grid import CellLimits, CellSearch
from eventimpact.operators.joins import join_summary

BLOCK_SETS = 2_000
BLOCK_SHINGLES = 2_000_000

_COLUMN_BATCH_SIZE = 2_048


def find_spanning_edges(
    sets: DataFrame, percent: int, max_small_group_size: int
) -> DataFrame:
    """Return edges ``(a, b)`` that preserve the connectivity of the similarity graph within each ``group``.

    ``sets`` is a materialized table of ``group``, ``node``, ``component``, ``size`` and hashed ``shingles``. Every
    unconnected pair has at least one set outside its group's largest component, so that component is never self-joined.
    """
    largest_components = (
        sets.groupBy("group", "component")
        .count()
        .groupBy("group")
        .agg(F.expr("max_by(component, struct(count, component)) AS largest"))
    )
    probes = join_summary(sets, largest_components, ["group"]).where(
        "component != largest"
    )
    block_rows = max(
        1, min(BLOCK_SETS, BLOCK_SHINGLES // sets.agg(F.max("size")).first()[0])
    )
    limits = CellLimits(crowded_above=max_small_group_size, block_rows=block_rows)
    search = CellSearch(
        ["group"],
        "component != other",
        ["a", "b"],
        partial(_find_block_edges, percent),
        limits,
    )
    return search.run(
        probes.selectExpr("group", "node AS a", "component", "shingles"),
        sets.selectExpr(
            "group", "node AS b", "component AS other", "shingles AS other_shingles"
        ),
    )


def _find_block_edges(
    percent: int, probes: pd.DataFrame, members: pd.DataFrame
) -> pd.DataFrame:
    left_sets = probes["shingles"]
    right_sets = members["other_shingles"]
    size_sums = np.add.outer(
        left_sets.map(len).to_numpy(), right_sets.map(len).to_numpy()
    )
    adjacency = (100 + percent) * _intersection_sizes(
        left_sets, right_sets
    ) >= percent * size_sums
    adjacency &= np.not_equal.outer(
        probes["component"].to_numpy(), members["other"].to_numpy()
    )
    rows, columns = (
        np.array(list(_spanning_forest(adjacency)), np.int64).reshape(-1, 2).T
    )
    return pd.DataFrame(
        {"a": probes["a"].to_numpy()[rows], "b": members["b"].to_numpy()[columns]}
    )


def _intersection_sizes(left_sets: pd.Series, right_sets: pd.Series) -> np.ndarray:
    shared = np.intersect1d(
        np.concatenate(left_sets.tolist()), np.concatenate(right_sets.tolist())
    )
    sizes = np.zeros((len(left_sets), len(right_sets)), np.int64)
    for left, right in zip(
        _iter_incidence_matrices(left_sets, shared),
        _iter_incidence_matrices(right_sets, shared),
    ):
        sizes += (left @ right.T).astype(np.int32)
    return sizes


def _iter_incidence_matrices(
    sets: pd.Series, shingles: np.ndarray
) -> Iterator[np.ndarray]:
    """Yield the set-by-shingle incidence matrix in column batches. ``shingles`` must be sorted."""
    values = np.concatenate(sets.tolist())
    rows = np.repeat(np.arange(len(sets)), sets.map(len))
    mask = np.isin(values, shingles)
    rows, (batch_ids, columns) = rows[mask], np.divmod(
        np.searchsorted(shingles, values[mask]), _COLUMN_BATCH_SIZE
    )
    for batch_id, batch_start in enumerate(range(0, len(shingles), _COLUMN_BATCH_SIZE)):
        matrix = np.zeros(
            (len(sets), min(_COLUMN_BATCH_SIZE, len(shingles) - batch_start)),
            np.float32,
        )
        matrix[rows[batch_ids == batch_id], columns[batch_ids == batch_id]] = 1
        yield matrix


def _spanning_forest(adjacency: np.ndarray) -> Iterator[tuple[int, int]]:
    """Yield the ``(row, column)`` edges of a spanning forest of the bipartite graph defined by ``adjacency``."""
    unvisited_rows = adjacency.any(axis=1)
    unvisited_columns = adjacency.any(axis=0)
    while unvisited_rows.any():
        stack = [unvisited_rows.argmax()]
        unvisited_rows[stack] = False
        while stack:
            row = stack.pop()
            for column in np.flatnonzero(adjacency[row] & unvisited_columns):
                neighbors = np.flatnonzero(adjacency[:, column] & unvisited_rows)
                unvisited_columns[column] = unvisited_rows[neighbors] = False
                stack.extend(neighbors)
                yield from ((edge_row, column) for edge_row in (row, *neighbors))
