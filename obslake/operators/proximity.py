"""Nearest-neighbour search and spatial clustering within a search radius."""

import math
from dataclasses import replace
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    coalesce,
    col,
    explode,
    floor,
    getbit,
    lit,
    pmod,
    sequence,
)

from obslake.functions.instants import HOURS_PER_DAY
from obslake.functions.numbers import bit_mask
from obslake.operators.components import component_labels, label_in_memory
from obslake.operators.joins import lookup_join
from obslake.operators.picking import first_per_key
from obslake.operators.tiles import (
    AXES,
    EARTH_RADIUS_KM,
    SearchRadius,
    compare_blocks,
    cube_id,
    assign_source_blocks,
    assign_target_blocks,
)
from obslake.sources.scratch import materialize

# Growth factor and minimum starting radius of the expanding nearest-neighbour search.
_WIDENING, _LEAST_RADIUS_KM = 4, 0.05
# In dense data, each grid cube of this side length is reduced to one representative point.
_CUBE_SIDE_IN_RADII = 1 / 8
# Distances that agree to this many decimals of a kilometre differ only by floating-point noise, and count as a tie.
_TIE_DECIMALS = 9


def find_nearest_within_radius(
    targets: DataFrame, sources: DataFrame, search_radius: SearchRadius
) -> DataFrame:
    """Return (id, nearest_id, distance_km) for each target with a source within the radius. Ties go to the lower id.

    If the sources are dense, the search starts with a smaller radius to keep tiles small, then expands only for
    unmatched targets. Both inputs should be materialized.
    """
    radii = [search_radius.radius_km]
    density = search_radius.crowding(sources)
    while density > 1 and radii[0] / _WIDENING >= _LEAST_RADIUS_KM:
        radii = [radii[0] / _WIDENING, *radii]
        density = density / _WIDENING**2

    matches = []
    for radius in radii[:-1]:
        # Defer matches at the edge of this radius to the next pass, since a source just outside it might tie.
        candidates = _find_nearest_in_tiles(
            targets, sources, replace(search_radius, radius_km=radius)
        )
        matches.append(
            materialize(candidates.where(col("distance_km") < 0.999 * radius))
        )
        targets = materialize(targets.join(matches[-1], "id", "left_anti"))
    return reduce(
        DataFrame.union,
        matches,
        _find_nearest_in_tiles(targets, sources, search_radius),
    )


def _find_nearest_in_tiles(
    targets: DataFrame, sources: DataFrame, search_radius: SearchRadius
) -> DataFrame:
    def find_nearest_in_block(
        target_block: pa.Table, source_block: pa.Table
    ) -> pa.Table:
        nearest_idx = np.zeros(len(target_block), np.int64)
        min_chords = np.full(len(target_block), np.inf)
        for target_idx, _, boundary_idx, chords in search_radius.cells(
            target_block, source_block, nearest_only=True
        ):
            min_chords[target_idx] = chords.min(axis=1)
            nearest_idx[target_idx] = boundary_idx[
                np.argmax(
                    chords <= min_chords[target_idx, None] + 10**-_TIE_DECIMALS, axis=1
                )
            ]
        matched_idx = np.flatnonzero(np.isfinite(min_chords))
        return pa.table(
            {
                "id": target_block["id"].take(matched_idx),
                "nearest_id": source_block["id"].take(nearest_idx[matched_idx]),
                "distance_km": 2
                * EARTH_RADIUS_KM
                * np.arcsin(min_chords[matched_idx] / (2 * EARTH_RADIUS_KM)),
            }
        )

    distinct_sources = sources.groupBy(*AXES).agg(F.min("id").alias("id"))
    blocks = assign_source_blocks(
        assign_target_blocks(search_radius.tile(targets, distinct_sources))
    )
    block_matches = compare_blocks(
        blocks,
        find_nearest_in_block,
        "id bigint, nearest_id bigint, distance_km double",
    )
    return first_per_key(
        block_matches, ["id"], [F.round("distance_km", _TIE_DECIMALS), "nearest_id"]
    )


def find_hourly_clusters(
    points: DataFrame, active_hours: DataFrame, search_radius: SearchRadius
) -> DataFrame:
    """Return (hour, id, cluster), grouping points active in the same hour and connected by hops within the radius.

    `active_hours` holds an `hours` bit mask per id and day, so all hours of a day share one distance calculation. A
    cluster is identified by one of its points. A point may appear in several clusters, which means they are connected.

    If the points are dense, those in the same small grid cube are linked without computing distances, and only one
    representative per cube and hour is compared. This can miss an edge only between cubes whose representatives are
    just outside the radius and in different components, so only the points in those cubes are then compared exactly.
    """
    if search_radius.crowding(points) <= 1:
        return _find_clusters_in_tiles(points, active_hours, search_radius)

    side_km = _CUBE_SIDE_IN_RADII * search_radius.radius_km
    hours_of_day = F.filter(
        sequence(lit(0), lit(HOURS_PER_DAY - 1)),
        lambda hour: getbit("hours", hour) == 1,
    )
    members = active_hours.join(points, "id").select(
        "id", "day", cube_id(side_km).alias("cube"), explode(hours_of_day).alias("slot")
    )
    members = materialize(
        members.selectExpr("id", "cube", f"day * {HOURS_PER_DAY} + slot AS hour")
    )
    representatives = materialize(
        members.groupBy("hour", "cube").agg(F.min("id").alias("id"))
    )
    cube_clusters = lookup_join(
        members,
        representatives.withColumnRenamed("id", "cluster"),
        ["hour", "cube"],
        spread_by=["id"],
    )

    approx_clusters = materialize(
        _find_clusters_in_tiles(
            *_filter_to_members(points, representatives), search_radius
        )
    )
    labels = component_labels(
        approx_clusters.toDF("hour", "node", "other"), ["hour"]
    ).toDF("hour", "id", "label")
    labelled = representatives.join(labels, ["hour", "id"], "left").withColumn(
        "label", coalesce("label", "id")
    )
    boundary_cubes = _find_boundary_cubes(
        points,
        labelled,
        replace(
            search_radius,
            radius_km=search_radius.radius_km + 2.01 * math.sqrt(3) * side_km,
        ),
    )
    boundary_members = lookup_join(
        members, boundary_cubes, ["hour", "cube"], spread_by=["id"]
    )
    exact_clusters = _find_clusters_in_tiles(
        *_filter_to_members(points, boundary_members), search_radius
    )
    return approx_clusters.union(exact_clusters).union(
        cube_clusters.select(*approx_clusters.columns)
    )


def _filter_to_members(
    points: DataFrame, members: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return the points referenced by the (id, hour) rows in `members`, and their hours as a bit mask per id and day."""
    day = floor(col("hour") / HOURS_PER_DAY).alias("day")
    hour_of_day = pmod("hour", lit(HOURS_PER_DAY)).cast("int")
    active_hours = materialize(
        members.groupBy("id", day).agg(bit_or(bit_mask(hour_of_day)).alias("hours"))
    )
    return materialize(points.join(active_hours, "id", "left_semi")), active_hours


def _find_boundary_cubes(
    points: DataFrame, representatives: DataFrame, search_radius: SearchRadius
) -> DataFrame:
    """Return (hour, cube) for each representative within the radius of another with a different label."""

    def find_boundaries_in_block(
        target_block: pa.Table, source_block: pa.Table
    ) -> pa.Table:
        target_labels = target_block["label"].to_numpy()
        source_labels = source_block["label"].to_numpy()
        is_boundary = np.zeros(len(target_block), bool)
        for target_idx, inner_idx, boundary_idx, chords in search_radius.cells(
            target_block, source_block
        ):
            cross_label_edges = np.isfinite(chords) & (
                target_labels[target_idx, None] != source_labels[boundary_idx]
            )
            is_boundary[target_idx] = cross_label_edges.any(axis=1) | (
                target_labels[target_idx, None] != np.unique(source_labels[inner_idx])
            ).any(axis=1)
        return target_block.select(["hour", "cube"]).filter(is_boundary)

    representatives = materialize(representatives)
    coordinates = materialize(points.join(representatives, "id", "left_semi"))
    blocks = assign_source_blocks(
        assign_target_blocks(
            search_radius.tile(coordinates, coordinates).join(representatives, "id")
        )
    )
    return compare_blocks(
        blocks, find_boundaries_in_block, "hour bigint, cube bigint", by=["hour"]
    ).distinct()


def _find_clusters_in_tiles(
    points: DataFrame, active_hours: DataFrame, search_radius: SearchRadius
) -> DataFrame:
    def find_clusters_in_block(
        target_block: pa.Table, source_block: pa.Table
    ) -> pa.Table:
        combined = pa.concat_tables([target_block, source_block])
        ids, first_row_idx, point_idx = np.unique(
            combined["id"].to_numpy(), return_index=True, return_inverse=True
        )
        target_point_idx, source_point_idx = np.split(point_idx, [len(target_block)])
        is_active = (
            combined["hours"].to_numpy()[first_row_idx, None]
            >> np.arange(HOURS_PER_DAY)
            & 1
        ).astype(bool)

        # One graph node per point and hour.
        root = np.arange(is_active.size).reshape(is_active.shape)
        for target_idx, inner_idx, boundary_idx, chords in search_radius.cells(
            target_block, source_block
        ):
            left, right = np.nonzero(
                np.hstack(
                    [
                        np.ones((len(target_idx), len(inner_idx)), bool),
                        np.isfinite(chords),
                    ]
                )
            )
            left = target_point_idx[target_idx[left]]
            right = source_point_idx[np.append(inner_idx, boundary_idx)[right]]
            edge_idx, hour = np.nonzero(is_active[left] & is_active[right])
            root = label_in_memory(
                root.size, root[left[edge_idx], hour], root[right[edge_idx], hour]
            )[root]

        member_idx, hour = np.nonzero(is_active & np.isin(root, root[target_point_idx]))
        return pa.table(
            {
                "hour": combined["day"][0].as_py() * HOURS_PER_DAY + hour,
                "id": ids[member_idx],
                "cluster": ids[root[member_idx, hour] // HOURS_PER_DAY],
            }
        )

    blocks = assign_source_blocks(
        assign_target_blocks(
            search_radius.tile(points, points).join(active_hours, "id")
        )
    )
    return compare_blocks(
        blocks,
        find_clusters_in_block,
        "hour bigint, id bigint, cluster bigint",
        by=["day"],
    )
