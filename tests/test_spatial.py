"""Check the spatial joins against brute force, including at the poles and the antimeridian."""

from itertools import combinations
from random import Random

import pytest

from staylake.operators.spatial.linkage import with_cluster
from staylake.operators.spatial.nearest import with_nearest_place, with_neighbours
from staylake.operators.spatial.radius import join_within_radius
from tests.support import (
    find_connected_components,
    group_by_label,
    haversine_km,
    create_df,
    collect_sorted_tuples,
)


def generate_points(seed: int, count: int) -> list[tuple[float, float]]:
    """Generate points in a dense city, at one location, and near the poles and the antimeridian."""
    rng = Random(seed)

    def generate_point() -> tuple[float, float]:
        offset = rng.uniform(-0.02, 0.02)
        return rng.choice(
            [
                (52.5, 13.4),
                (rng.gauss(52.5, 0.01), rng.gauss(13.4, 0.02)),
                (rng.gauss(52.5, 0.0002), rng.gauss(13.4, 0.0002)),
                (rng.choice([-1, 1]) * (90 - abs(offset)), rng.uniform(-180, 180)),
                (rng.gauss(-17, 0.01), offset % 360 - 180),
            ]
        )

    return [generate_point() for _ in range(count)]


def create_points_df(spark, id_column: str, points: list[tuple[float, float]]):
    rows = [(point_id, *point) for point_id, point in enumerate(points)]
    return create_df(
        spark, f"{id_column} bigint, latitude double, longitude double", rows
    )


def argsort_by_distance(
    origin: tuple[float, float], points: list[tuple[float, float]]
) -> list[int]:
    return sorted(
        range(len(points)), key=lambda i: round(haversine_km(origin, points[i]) * 1e6)
    )


@pytest.mark.parametrize("radius_km", [0.03, 2.0, 6000.0])
def test_radius_join_returns_each_pair_exactly_once(spark, radius_km):
    points = generate_points(1, 200)
    places = generate_points(2, 80)
    pairs_df = join_within_radius(
        create_points_df(spark, "point", points),
        create_points_df(spark, "place", places),
        radius_km,
    )
    assert collect_sorted_tuples(pairs_df, "point", "place") == [
        (point_id, place_id)
        for point_id, point in enumerate(points)
        for place_id, place in enumerate(places)
        if haversine_km(point, place) <= radius_km
    ]


@pytest.mark.parametrize(
    "places",
    [generate_points(4, 60), [(-52.4, -166.0), (10.0, 10.0)], []],
    ids=["near", "far", "none"],
)
def test_nearest_place_is_found_at_any_distance(spark, places):
    points = generate_points(3, 150)
    result_df = with_nearest_place(
        create_points_df(spark, "point", points),
        "point",
        create_points_df(spark, "place", places),
        "place",
    )
    nearest_ids = [
        next(iter(argsort_by_distance(point, places)), None) for point in points
    ]
    assert collect_sorted_tuples(result_df, "point", "place") == list(
        enumerate(nearest_ids)
    )


def test_neighbours_are_sorted_by_distance_then_id(any_size):
    points = [*generate_points(5, 300), (0.0, 0.0)]
    result_df = with_neighbours(
        create_points_df(any_size, "point", points), "point", [], 4, max_km=0.5
    )

    def find_neighbours(point_id: int) -> list[int]:
        other_ids = (
            other_id
            for other_id in argsort_by_distance(points[point_id], points)
            if other_id != point_id
        )
        return [
            other_id
            for other_id in other_ids
            if haversine_km(points[point_id], points[other_id]) <= 0.5
        ][:4]

    actual = collect_sorted_tuples(
        result_df.selectExpr("point", "neighbours.point AS others")
    )
    assert actual == [
        (point_id, find_neighbours(point_id)) for point_id in range(len(points))
    ]


@pytest.mark.parametrize("link_km", [0.01, 0.35])
def test_clusters_match_brute_force_single_linkage(spark, link_km):
    points = generate_points(6, 400)
    edges = (
        (i, j)
        for i, j in combinations(range(len(points)), 2)
        if haversine_km(points[i], points[j]) <= link_km
    )
    clustered_df = with_cluster(create_points_df(spark, "point", points), link_km)
    expected = find_connected_components(range(len(points)), edges)
    assert (
        group_by_label(collect_sorted_tuples(clustered_df, "point", "cluster"))
        == expected
    )
