"""Tests comparing graph and neighbour operators with brute force, using low limits to exercise large-input code paths."""

from collections import Counter
from random import Random

import numpy as np
import pytest

from eventimpact.functions.clock import MINUTE
from eventimpact.functions.geo import to_cartesian
from eventimpact.operators.chaining import cluster_by_single_linkage
from eventimpact.operators.components import EDGES_PER_TASK, connected_components
from eventimpact.operators.followers import sum_subsequent_neighbours
from eventimpact.operators.grid import CellLimits
from eventimpact.operators.nearest import find_nearest_sites
from eventimpact.session import session_settings
from tests.comparison import assert_rows_equal

HALF_HOUR = 30 * MINUTE
POINTS_SCHEMA = "point_id bigint, key string, lat double, lng double, at bigint"
PARAMETRIZE_CELL_LIMITS = pytest.mark.parametrize(
    "limits", [CellLimits(), CellLimits(crowded_above=20, block_rows=400)]
)


def brute_force_components(edges):
    labels = {node: node for edge in edges for node in edge}
    while any(labels[a] != labels[b] for a, b in edges):
        for a, b in edges:
            labels[a] = labels[b] = min(labels[a], labels[b])
    return labels


def generate_points(seed, count, degrees, minutes=120):
    """Generate random points around a city, across the antimeridian and near the North Pole."""
    rng = Random(seed)
    points = []
    for point_id in range(count):
        lat, lng = rng.choice([(40, -74)] * 4 + [(-16, 180), (90 - degrees, 0)])
        lat = lat + rng.uniform(-degrees, degrees)
        lng = (lng + rng.uniform(-degrees, degrees) + 180) % 360 - 180
        points.append(
            (
                point_id,
                rng.choice("aaab"),
                lat,
                lng,
                rng.randrange(-minutes, minutes, 5) * MINUTE,
            )
        )
    return points


def pairwise_haversine_km(points, other_points):
    (lat, lng), (other_lat, other_lng) = (
        np.radians([row[2:4] for row in rows]).T for rows in (points, other_points)
    )
    sin_half_dlat = np.sin((lat[:, None] - other_lat) / 2)
    sin_half_dlng = np.sin((lng[:, None] - other_lng) / 2)
    return (
        2
        * 6371
        * np.arcsin(
            np.sqrt(
                sin_half_dlat**2
                + np.outer(np.cos(lat), np.cos(other_lat)) * sin_half_dlng**2
            )
        )
    )


def pairwise_proximity_and_delay(points):
    keys = np.array([row[1] for row in points])
    times = np.array([row[4] for row in points])
    return (pairwise_haversine_km(points, points) <= 0.5) & (
        keys[:, None] == keys
    ), times - times[:, None]


@pytest.mark.parametrize("edges_per_task", [EDGES_PER_TASK, 40])
def test_connected_components_match_brute_force_on_path_star_and_sparse_graphs(
    spark, edges_per_task
):
    rng = Random(5)
    path_nodes = rng.sample(range(-300, 300), 600)
    edges = [
        *zip(path_nodes, path_nodes[1:]),
        *((2**63 - 1, 1000 + n) for n in range(200)),
        (5000, 5000),
    ]
    edges += [
        (rng.randrange(2000, 2300), rng.randrange(2000, 2300)) for _ in range(140)
    ]
    edges_df = spark.createDataFrame(
        [(*edge, rng.randrange(50)) for edge in edges], "a bigint, b bigint, region int"
    )
    with session_settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "20"}
    ):
        assert_rows_equal(
            connected_components(edges_df, edges_per_task),
            brute_force_components(edges).items(),
        )


@pytest.mark.parametrize("degrees", [0.004, 0.02, 0.03])
@PARAMETRIZE_CELL_LIMITS
def test_single_linkage_matches_brute_force_across_point_densities(
    spark, degrees, limits
):
    points = generate_points(1, 900, degrees)
    is_neighbour, delay = pairwise_proximity_and_delay(points)
    labels = brute_force_components(
        np.argwhere(is_neighbour & (abs(delay) <= HALF_HOUR)).tolist()
    )
    sizes = Counter(labels.values())
    points_df = spark.createDataFrame(points, POINTS_SCHEMA).select(
        "*", *to_cartesian()
    )
    clusters_df = cluster_by_single_linkage(points_df, ["key"], 500, HALF_HOUR, limits)
    assert_rows_equal(
        clusters_df,
        [(point_id, label, sizes[label]) for point_id, label in labels.items()],
    )


def test_single_linkage_handles_dense_cluster_too_large_for_pairwise_comparison(spark):
    points_df = spark.range(150_000).selectExpr(
        "id AS point_id",
        "'a' AS key",
        "40 + rand(1) / 100 AS lat",
        "-74 + rand(2) / 100 AS lng",
        "id * 20000 AS at",
    )
    clusters_df = cluster_by_single_linkage(
        points_df.select("*", *to_cartesian()), ["key"], 500, HALF_HOUR
    )
    assert_rows_equal(
        clusters_df.groupBy("cluster_id", "cluster_size").count(),
        [(0, 150_000, 150_000)],
    )


@PARAMETRIZE_CELL_LIMITS
def test_sum_subsequent_neighbours_matches_brute_force(spark, limits):
    points = generate_points(2, 1500, 0.005, minutes=60)
    is_neighbour, delay = pairwise_proximity_and_delay(points)
    expected = (is_neighbour & (delay > 0) & (delay <= HALF_HOUR)) @ np.arange(
        len(points)
    )
    points_df = (
        spark.createDataFrame(points, POINTS_SCHEMA)
        .select("*", *to_cartesian())
        .selectExpr("*", "point_id AS weight")
    )
    sums_df = sum_subsequent_neighbours(
        points_df, ["key"], "point_id < 1000", ["weight"], 500, HALF_HOUR, limits
    )
    nonzero_df = sums_df.filter("weight > 0")
    assert_rows_equal(
        nonzero_df,
        [
            (point_id, total)
            for point_id, total in enumerate(expected[:1000].tolist())
            if total
        ],
    )


@PARAMETRIZE_CELL_LIMITS
def test_nearest_sites_match_brute_force(spark, limits):
    points = generate_points(3, 1500, 0.2) + [
        (1500, "a", 10.0, 10.0, 0),
        (1501, "a", 40.7, -74.0, 0),
    ]
    sites = generate_points(4, 700, 0.1)
    colocated_sites = [(site_id + 1000, *fields) for site_id, *fields in sites]
    sites_df = spark.createDataFrame(
        colocated_sites + sites, POINTS_SCHEMA
    ).withColumnRenamed("point_id", "site_id")
    distances = pairwise_haversine_km(points, sites)
    expected = [
        (point_id, int(row.argmin()), row.min())
        for point_id, row in enumerate(distances)
        if row.min() <= 50
    ]
    assert len(expected) == 1500
    assert_rows_equal(
        find_nearest_sites(
            spark.createDataFrame(points, POINTS_SCHEMA), sites_df, 50, limits
        ),
        expected,
    )
