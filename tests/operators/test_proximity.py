"""Compare the tiled operators with a brute-force haversine reference, using whole tiles and tiles split into blocks."""

import math
import random
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from obslake.operators import tiles
from obslake.operators.neighbour_medians import compute_hourly_neighbour_medians
from obslake.operators.proximity import find_hourly_clusters, find_nearest_within_radius
from obslake.operators.tiles import (
    SearchRadius,
    assign_source_blocks,
    assign_target_blocks,
    to_points,
)
from tests.brute_force import connected_components, distance_km
from tests.comparison import assert_same_rows
from tests.samples import make_df, collect_sorted_tuples, values

RADIUS_KM = 50
PROXIMITY_CONFIGS = {
    "whole": SearchRadius(RADIUS_KM),
    "split": SearchRadius(RADIUS_KM, targets_per_block=9, sources_per_block=7),
}


def generate_locations(seed: int) -> dict[int, tuple[float, float]]:
    """Generate clusters at a four-tile corner, the date line and a pole, plus duplicate points and an isolated one."""
    rng = random.Random(seed)
    coords = [(rng.uniform(-0.8, 0.8), rng.uniform(-0.8, 0.8)) for _ in range(30)]
    coords += [
        (rng.uniform(29.5, 30.5), rng.choice([-1, 1]) * rng.uniform(179.4, 180))
        for _ in range(14)
    ]
    coords += [(rng.uniform(89.4, 90), rng.uniform(-180, 180)) for _ in range(12)]
    coords += [(0.25, 0.25)] * 4 + [(-50.0, 10.0 * seed)]
    return dict(zip(rng.sample(range(-30, 300), len(coords)), coords))


@pytest.fixture(autouse=True, params=[10_000, 12], ids=["large cells", "small cells"])
def cell_size(request, monkeypatch):
    monkeypatch.setattr(tiles, "_PAIRS_PER_CELL", request.param)


def points(spark, locations):
    rows = [(point_id, *coords) for point_id, coords in locations.items()]
    return to_points(
        make_df(spark, rows, "place bigint, latitude double, longitude double"), "place"
    )


def test_to_points_drops_invalid_coordinates(spark):
    locations = {
        1: (90.0, -180.0),
        2: (90.1, 0.0),
        3: (0.0, 180.1),
        4: (None, 0.0),
        5: (0.0, math.nan),
    }
    assert values(points(spark, locations), "id") == [1]


@pytest.mark.parametrize("reach", PROXIMITY_CONFIGS)
def test_nearest_matches_brute_force(spark, reach):
    targets = generate_locations(1)
    sources = generate_locations(2)
    nearest = {
        target: min(
            (distance_km(target_coords, source_coords), source)
            for source, source_coords in sources.items()
        )
        for target, target_coords in targets.items()
    }
    expected = [
        (target, source, km)
        for target, (km, source) in nearest.items()
        if km <= RADIUS_KM
    ]
    actual_df = find_nearest_within_radius(
        points(spark, targets), points(spark, sources), PROXIMITY_CONFIGS[reach]
    )
    assert len(expected) < len(targets)
    assert_same_rows(actual_df, make_df(spark, expected, actual_df.schema))


@pytest.mark.parametrize("sources_per_block", [1, 100])
def test_nearest_breaks_ties_by_lowest_id(spark, sources_per_block):
    sources = {7: (0.0, 30.1), 3: (0.0, 29.9), 5: (0.1, 30.0), 4: (-0.1, 30.0)}
    radius = SearchRadius(RADIUS_KM, sources_per_block=sources_per_block)
    assert values(
        find_nearest_within_radius(
            points(spark, {1: (0.0, 30.0)}), points(spark, sources), radius
        ),
        "nearest_id",
    ) == [3]


@pytest.mark.parametrize("reach", PROXIMITY_CONFIGS)
def test_neighbour_medians_match_brute_force(spark, reach):
    rng = random.Random(0)
    locations = generate_locations(3)
    hourly = {
        (point_id, hour): rng.choice([rng.uniform(-5, 5)] * 6 + [1.0, 1.0, math.nan])
        for point_id in locations
        for hour in (-1, 0, 23, 24)
        if rng.random() < 0.8
    }
    expected = []
    for (point_id, hour), value in hourly.items():
        neighbours = [
            other
            for other in locations
            if other != point_id
            and distance_km(locations[point_id], locations[other]) <= 50
        ]
        if count := len(
            sorted_values := np.sort(
                [hourly[other, hour] for other in neighbours if (other, hour) in hourly]
            )
        ):
            expected.append(
                (
                    point_id,
                    hour,
                    value,
                    count,
                    float(sorted_values[(count - 1) // 2] + sorted_values[count // 2])
                    / 2,
                )
            )

    hourly_df = make_df(
        spark,
        [(*key, value) for key, value in hourly.items()],
        "id bigint, hour bigint, value double",
    )
    actual_df = compute_hourly_neighbour_medians(
        points(spark, locations), hourly_df, PROXIMITY_CONFIGS[reach]
    )
    assert_same_rows(actual_df, make_df(spark, expected, actual_df.schema))


@pytest.mark.parametrize("reach", PROXIMITY_CONFIGS)
def test_overlapping_clusters_form_expected_connected_components(spark, reach):
    rng = random.Random(0)
    locations = generate_locations(4)
    active = {
        (hour, point_id)
        for point_id in locations
        for hour in (24, 30, 47)
        if rng.random() < 0.5
    }
    edges = [
        (a, b)
        for a in active
        for b in active
        if a[0] == b[0] and distance_km(locations[a[1]], locations[b[1]]) <= 50
    ]

    hour_masks = defaultdict(int)
    for hour, point_id in active:
        hour_masks[point_id] |= 1 << hour % 24
    active_df = make_df(
        spark,
        [(point_id, 1, mask) for point_id, mask in hour_masks.items()],
        "id bigint, day bigint, hours int",
    )
    actual = collect_sorted_tuples(
        find_hourly_clusters(
            points(spark, locations), active_df, PROXIMITY_CONFIGS[reach]
        )
    )
    assert connected_components(
        ((hour, point_id), (hour, cluster)) for hour, point_id, cluster in actual
    ) == connected_components(edges)


def test_block_size_is_bounded_for_colocated_points(spark):
    colocated_df = to_points(
        spark.range(3_000).selectExpr("id", "12.3D AS latitude", "45.6D AS longitude"),
        "id",
    )
    blocks_df = assign_source_blocks(
        assign_target_blocks(
            SearchRadius(RADIUS_KM, 100, 200).tile(colocated_df, colocated_df)
        )
    )
    sizes_df = blocks_df.groupBy("tile", "target_block", "source_block").count()
    assert sizes_df.agg(F.max("count")).first()[0] < 400


def test_clusters_merge_via_members_when_representatives_are_out_of_range(spark):
    locations = {
        1: (0.01, 0.005),
        2: (0.01, 0.5),
        3: (0.01, 0.05),
        4: (0.01, 0.46),
        5: (0.01, 1.0),
    }
    assert (
        distance_km(locations[1], locations[2])
        > RADIUS_KM
        > distance_km(locations[3], locations[4])
    )
    active_df = make_df(
        spark,
        [(point_id, 0, 1) for point_id in locations],
        "id bigint, day bigint, hours int",
    )
    actual = collect_sorted_tuples(
        find_hourly_clusters(
            points(spark, locations), active_df, SearchRadius(RADIUS_KM, 2)
        ),
        "id",
        "cluster",
    )
    assert connected_components(actual) == {frozenset([1, 2, 3, 4]), frozenset([5])}


def test_dense_regions_compute_distances_only_near_radius_boundary(spark):
    dense_df = spark.range(8_000).selectExpr(
        "id", "rand(1) AS latitude", "rand(2) AS longitude"
    )
    table = to_points(dense_df, "id").toArrow()
    cells = list(SearchRadius(RADIUS_KM).cells(table, table))
    distance_count = sum(cell.chords.size for cell in cells)
    assert (
        distance_count < sum(len(cell.targets) * len(cell.inner) for cell in cells) / 3
    )
