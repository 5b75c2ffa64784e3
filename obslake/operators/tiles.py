"""Spatial partitioning that co-locates nearby points in one task without shuffling point pairs.

Locations are converted to 3D Cartesian points, which avoids special cases at the date line and the poles, and are
partitioned into cubic tiles. A *target* is a query point and belongs to one tile. A *source* is a candidate neighbour
and is replicated to every tile that may be within its search radius. In a dense tile both sides are split into blocks,
and each pair of target and source blocks forms its own group, which bounds group size regardless of skew. Within a
group, targets are recursively bisected into cells, and pairwise distances are computed only for sources near the
boundary of a cell's search radius.
"""

import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    count_if,
    floor,
    lit,
    pmod,
    shiftleft,
    xxhash64,
)
from pyspark.sql.types import StructType

from obslake.operators.joins import lookup_join
from obslake.session import get_shuffle_partitions

EARTH_RADIUS_KM = 6371.0
AXES = ("x", "y", "z")

_TILE_SIDE_IN_RADII = 6
# Targets in the same patch (a cube of this side length) share a block, which keeps a dense tile's cells compact.
_PATCH_SIDE_IN_RADII = 1 / 4
_PAIRS_PER_CELL = 10_000
# Tolerance for floating-point error in distances, in kilometres.
_SLACK = 1e-6


def to_points(places: DataFrame, id_col: str) -> DataFrame:
    """Convert locations to (id, x, y, z) in kilometres, dropping rows with null or out-of-range coordinates."""
    valid_places = places.where(
        "latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180"
    )
    return valid_places.selectExpr(
        f"{id_col} AS id",
        f"{EARTH_RADIUS_KM}D * cos(radians(latitude)) * cos(radians(longitude)) AS x",
        f"{EARTH_RADIUS_KM}D * cos(radians(latitude)) * sin(radians(longitude)) AS y",
        f"{EARTH_RADIUS_KM}D * sin(radians(latitude)) AS z",
    )


class Cell(NamedTuple):
    """Row indices of a group of nearby targets and of their candidate sources.

    `inner` sources are within the radius of every target; `rim` holds the boundary sources, which may be within the
    radius of some. `chords` are the straight-line distances through the Earth from each target to each `rim` source,
    or infinity where outside the radius.
    """

    targets: np.ndarray
    inner: np.ndarray
    rim: np.ndarray
    chords: np.ndarray


def cube_id(side_km: float) -> Column:
    """Return the id of the grid cube of side `side_km` that contains each point."""
    x, y, z = (floor(col(axis) / side_km) for axis in AXES)
    return shiftleft(x, 42) + shiftleft(y, 21) + z


@dataclass(frozen=True)
class SearchRadius:
    """A great-circle search radius, with approximate limits on the targets and sources per group."""

    radius_km: float
    targets_per_block: int = 1_000
    sources_per_block: int = 10_000

    def tile(self, targets: DataFrame, sources: DataFrame) -> DataFrame:
        """Union both sides, adding `tile`, `is_target` and the tile's `target_blocks` and `source_blocks` counts.

        Tiles with no targets or no sources are dropped.
        """
        side_km = _TILE_SIDE_IN_RADII * self.radius_km
        radius = self.radius_km
        for axis in AXES:
            tile_range_sql = f"sequence(floor(({axis} - {radius}) / {side_km}), floor(({axis} + {radius}) / {side_km}))"
            sources = sources.selectExpr(
                "*", f"explode({tile_range_sql}) AS tile_{axis}"
            )
        sources = sources.selectExpr(
            "id", *AXES, "(tile_x << 42) + (tile_y << 21) + tile_z", "false", "0L"
        )

        # Salt dense patches so that each salt bucket holds at most about a quarter of a block.
        targets = targets.withColumn("patch", cube_id(_PATCH_SIDE_IN_RADII * radius))
        salt_counts = targets.groupBy("patch").agg(
            ceil(4 * count("*") / self.targets_per_block).alias("lots")
        )
        targets = lookup_join(
            targets,
            salt_counts.where("lots > 1"),
            ["patch"],
            spread_by=["id"],
            how="left",
        )
        salted_key = F.hash("patch") + pmod(xxhash64("id"), coalesce("lots", lit(1)))
        target_cols = (
            cube_id(side_km).alias("tile"),
            lit(True).alias("is_target"),
            salted_key.alias("lot"),
        )

        combined = targets.select("id", *AXES, *target_cols).union(sources)
        block_counts = combined.groupBy("tile").agg(
            ceil(count_if("is_target") / self.targets_per_block).alias("target_blocks"),
            ceil(count_if(~col("is_target")) / self.sources_per_block).alias(
                "source_blocks"
            ),
        )
        return lookup_join(
            combined,
            block_counts.where("target_blocks > 0 AND source_blocks > 0"),
            ["tile"],
            spread_by=["id"],
        )

    def crowding(self, points: DataFrame) -> float:
        """Return the point count of the densest tile as a multiple of `targets_per_block`."""
        counts = points.groupBy(cube_id(_TILE_SIDE_IN_RADII * self.radius_km)).count()
        return (counts.agg(F.max("count")).first()[0] or 0) / self.targets_per_block

    def cells(
        self, targets: pa.Table, sources: pa.Table, *, nearest_only: bool = False
    ) -> Iterator[Cell]:
        """Yield the target cells that may have a source within the radius. Runs in a task and preserves source order.

        A source that shares an id with one of the cell's targets goes in `rim`. With `nearest_only`, `rim` holds every
        source that could be some target's nearest neighbour, and `inner` is empty.
        """
        max_chord = (
            2 * EARTH_RADIUS_KM * math.sin(self.radius_km / (2 * EARTH_RADIUS_KM))
        )
        target_xyz, source_xyz = (
            np.stack([table[axis].to_numpy() for axis in AXES])
            for table in (targets, sources)
        )
        target_ids = targets["id"].to_numpy()
        source_ids = sources["id"].to_numpy()
        stack = (
            [(np.arange(len(targets)), np.arange(0), np.arange(len(sources)))]
            if len(targets)
            else []
        )
        while stack:
            target_idx, inner_idx, boundary_idx = stack.pop()
            bbox_min = target_xyz[:, target_idx].min(axis=1)
            bbox_max = target_xyz[:, target_idx].max(axis=1)
            cell_radius = np.linalg.norm(bbox_max - bbox_min) / 2 + _SLACK
            centre_dist = np.linalg.norm(
                source_xyz[:, boundary_idx] - (bbox_min + bbox_max)[:, None] / 2, axis=0
            )
            if nearest_only:
                boundary_idx = boundary_idx[
                    centre_dist - cell_radius
                    <= min(max_chord, centre_dist.min(initial=np.inf) + cell_radius)
                ]
            else:
                is_inner = centre_dist + cell_radius <= max_chord
                inner_idx, boundary_idx = (
                    np.append(inner_idx, boundary_idx[is_inner]),
                    boundary_idx[~is_inner & (centre_dist - cell_radius <= max_chord)],
                )

            if (
                len(target_idx) > 1
                and len(target_idx) * (len(boundary_idx) + len(target_idx))
                > _PAIRS_PER_CELL
            ):
                halves = np.array_split(
                    target_idx[
                        np.argsort(
                            target_xyz[np.argmax(bbox_max - bbox_min), target_idx]
                        )
                    ],
                    2,
                )
                stack += [(half, inner_idx, boundary_idx) for half in halves]
            elif len(inner_idx) or len(boundary_idx):
                is_cell_target = np.isin(source_ids[inner_idx], target_ids[target_idx])
                inner_idx, boundary_idx = np.sort(inner_idx[~is_cell_target]), np.sort(
                    np.append(boundary_idx, inner_idx[is_cell_target])
                )
                chords = np.linalg.norm(
                    target_xyz[:, target_idx, None] - source_xyz[:, None, boundary_idx],
                    axis=0,
                )
                yield Cell(
                    target_idx,
                    inner_idx,
                    boundary_idx,
                    np.where(chords <= max_chord, chords, np.inf),
                )


def assign_target_blocks(tiled: DataFrame) -> DataFrame:
    """Add `target_block`, assigning each target to one block of its tile and replicating each source to all of them."""
    block_ids_sql = (
        "if(is_target, array(pmod(lot, target_blocks)), sequence(0, target_blocks - 1))"
    )
    return tiled.selectExpr("*", f"explode({block_ids_sql}) AS target_block")


def assign_source_blocks(tiled: DataFrame) -> DataFrame:
    """Add `source_block`, assigning each source to one block of its tile and replicating each target to all of them."""
    block_ids_sql = "if(is_target, sequence(0, source_blocks - 1), array(pmod(xxhash64(id), source_blocks)))"
    return tiled.selectExpr("*", f"explode({block_ids_sql}) AS source_block")


def compare_blocks(
    blocks: DataFrame,
    compare: Callable[[pa.Table, pa.Table], pa.Table],
    schema: StructType | str,
    by: Sequence[str] = (),
) -> DataFrame:
    """Call `compare(targets, sources)` for every pair of blocks, separately for each value of the `by` columns.

    Sources are sorted by id. Either side can be empty.
    """

    def compare_group(group: pa.Table) -> pa.Table:
        is_target = group["is_target"]
        return compare(
            group.filter(is_target), group.filter(pc.invert(is_target)).sort_by("id")
        )

    keys = ["tile", "target_block", "source_block", *by]
    # The groups are small but compute-heavy. An explicit partition count stops AQE from coalescing them by size.
    repartitioned = blocks.repartition(
        get_shuffle_partitions(blocks.sparkSession), *keys
    )
    return repartitioned.groupBy(*keys).applyInArrow(compare_group, schema)
