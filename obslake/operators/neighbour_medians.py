"""Compute the exact hourly median of each point's neighbours within a search radius."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_list,
    expr,
    floor,
    lit,
    pmod,
    sequence,
    struct,
)

from obslake.functions.instants import HOURS_PER_DAY
from obslake.operators.joins import lookup_join
from obslake.operators.numbering import number_computed_rows
from obslake.operators.tiles import (
    Cell,
    SearchRadius,
    compare_blocks,
    assign_source_blocks,
    assign_target_blocks,
)
from obslake.schemas import BIGINT, DOUBLE, record
from obslake.sources.scratch import materialize


def compute_hourly_neighbour_medians(
    points: DataFrame, hourly: DataFrame, radius: SearchRadius
) -> DataFrame:
    """Return (id, hour, value, neighbours, median) for each row of `hourly` with a neighbour value in the same hour.

    `hourly` has one non-null value per id and hour since the epoch. Partial medians cannot be merged, so tiles
    whose sources do not fit in one block use a slower two-pass algorithm.
    """
    tiled = radius.tile(points, points)
    medians = _compute_medians_single_pass(
        tiled.where("source_blocks = 1"), hourly, radius
    )
    oversized = tiled.where("source_blocks > 1")
    return (
        medians
        if oversized.isEmpty()
        else medians.unionByName(_compute_medians_two_pass(oversized, hourly, radius))
    )


def _compute_medians_single_pass(
    tiled: DataFrame, hourly: DataFrame, radius: SearchRadius
) -> DataFrame:
    """Compute medians for tiles whose sources fit in one block.

    Each group holds all neighbours of its targets for one day, so distances are computed once for all of its hours.
    """

    def compute_medians(targets: pa.Table, sources: pa.Table) -> pa.Table:
        target_values, target_has_value = _build_hourly_matrix(targets)
        values, has_value = _build_hourly_matrix(sources)
        counts = np.zeros(target_values.shape, np.int64)
        medians = np.zeros(target_values.shape)
        for cell in radius.cells(targets, sources):
            is_neighbour = _get_boundary_neighbour_mask(targets, sources, cell)
            boundary = cell.rim
            inner_count = has_value[cell.inner].sum(axis=0)
            counts[cell.targets] = count = (
                inner_count + is_neighbour.astype(np.int64) @ has_value[boundary]
            )
            # Boundary sources shift the median's rank by a bounded amount, so only central inner values are candidates.
            offset = np.maximum((inner_count - 1 - len(boundary)) // 2, 0)
            indices = (
                offset + np.arange(min(len(boundary) + 3, len(cell.inner)))[:, None]
            )
            candidates = np.take_along_axis(
                np.sort(values[cell.inner], axis=0),
                indices.clip(max=len(cell.inner) - 1),
                0,
            )
            # Missing values are NaN, so they sort last.
            target_candidates = np.broadcast_to(
                candidates.T, (len(count), *candidates.T.shape)
            )
            sorted_values = np.sort(
                np.dstack(
                    [
                        target_candidates,
                        np.where(is_neighbour[:, None, :], values[boundary].T, np.nan),
                    ]
                )
            )
            median_indices = np.stack(
                [np.maximum(count - 1, 0) // 2 - offset, count // 2 - offset], axis=2
            )
            medians[cell.targets] = np.take_along_axis(
                sorted_values, median_indices, axis=2
            ).mean(axis=2)
        point_idx, hour_idx = np.nonzero(target_has_value & (counts > 0))
        return pa.table(
            {
                "id": targets["id"].to_numpy()[point_idx],
                "hour": targets["day"].to_numpy()[point_idx] * HOURS_PER_DAY + hour_idx,
                "value": target_values[point_idx, hour_idx],
                "neighbours": counts[point_idx, hour_idx],
                "median": medians[point_idx, hour_idx],
            }
        )

    slots = collect_list(
        struct(pmod("hour", lit(HOURS_PER_DAY)).alias("slot"), "value")
    ).alias("slots")
    daily = hourly.groupBy("id", floor(col("hour") / HOURS_PER_DAY).alias("day")).agg(
        slots
    )
    blocks = assign_source_blocks(assign_target_blocks(tiled.join(daily, "id")))
    schema = "id bigint, hour bigint, value double, neighbours bigint, median double"
    return compare_blocks(blocks, compute_medians, schema, by=["day"])


def _compute_medians_two_pass(
    tiled: DataFrame, hourly: DataFrame, radius: SearchRadius
) -> DataFrame:
    """Compute medians for oversized tiles by range-partitioning each hour's sources into blocks by value.

    The first pass counts each target's neighbours per block to find the block and rank of its middle values.
    The second pass fetches those values from only the blocks that contain them.
    """
    values_df = tiled.join(hourly, "id")
    ranked = number_computed_rows(
        values_df.where("NOT is_target"),
        ["tile", "hour", "value", "id"],
        "source_block",
    )
    sources = materialize(
        ranked.withColumn(
            "source_block", expr(f"source_block div {radius.sources_per_block}")
        )
    )

    def run_rank_queries(queries: DataFrame) -> DataFrame:
        """Add the block's neighbour count (`in_block`) and the neighbour value at `rank` (`found`) to each query."""

        def query_block(query_batch: pa.Table, source_block: pa.Table) -> pa.Table:
            source_block = source_block.sort_by("value")
            counts = np.zeros(len(query_batch), np.int64)
            values_at_rank = np.zeros(len(query_batch))
            values = source_block["value"].to_numpy()
            ranks = query_batch["rank"].to_numpy()
            for cell in radius.cells(query_batch, source_block):
                is_neighbour = _get_boundary_neighbour_mask(
                    query_batch, source_block, cell
                )
                rank = ranks[cell.targets]
                # Find the last boundary and last inner source up to the rank; the later one is the neighbour at that rank.
                boundary_ranks = is_neighbour.cumsum(axis=1) + np.searchsorted(
                    cell.inner, cell.rim
                )
                is_within_rank = is_neighbour & (boundary_ranks <= rank[:, None])
                last_inner = np.append(0, cell.inner).take(
                    rank - is_within_rank.sum(axis=1), mode="clip"
                )
                counts[cell.targets] = len(cell.inner) + is_neighbour.sum(axis=1)
                values_at_rank[cell.targets] = values[
                    np.maximum(
                        last_inner, (is_within_rank * cell.rim).max(axis=1, initial=0)
                    )
                ]
            return query_batch.append_column("in_block", [counts]).append_column(
                "found", [values_at_rank]
            )

        blocks = assign_target_blocks(
            queries.unionByName(sources, allowMissingColumns=True)
        )
        schema = record(blocks.schema, in_block=BIGINT, found=DOUBLE)
        return compare_blocks(blocks, query_block, schema, by=["hour"]).drop(
            "target_block"
        )

    spans = sources.groupBy("tile", "hour").agg(
        sequence(F.min("source_block"), F.max("source_block")).alias("span")
    )
    targets = lookup_join(
        values_df.where("is_target"), spans, ["tile", "hour"], spread_by=["id"]
    )
    block_counts = run_rank_queries(
        targets.selectExpr(
            "* EXCEPT (span)", "explode(span) AS source_block", "1L AS rank"
        )
    )

    target_window = Window.partitionBy("id", "hour")
    rank_offset = F.sum("in_block").over(target_window.orderBy("source_block")) - col(
        "in_block"
    )
    median_queries = (
        block_counts.withColumns(
            {"neighbours": F.sum("in_block").over(target_window), "before": rank_offset}
        )
        .withColumn(
            "rank",
            expr(
                "explode(array((neighbours + 1) div 2 - before, neighbours div 2 + 1 - before))"
            ),
        )
        .where("rank BETWEEN 1 AND in_block")
        .drop("before", "in_block", "found")
    )
    return (
        run_rank_queries(median_queries)
        .groupBy("id", "hour", "value", "neighbours")
        .agg(avg("found").alias("median"))
    )


def _get_boundary_neighbour_mask(
    targets: pa.Table, sources: pa.Table, cell: Cell
) -> np.ndarray:
    """Return a (targets, boundary sources) mask of the cell's neighbour pairs, excluding self-matches."""
    ids_differ = (
        targets["id"].to_numpy()[cell.targets, None]
        != sources["id"].to_numpy()[cell.rim]
    )
    return np.isfinite(cell.chords) & ids_differ


def _build_hourly_matrix(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Return a (points, hours) matrix of values, with NaN where missing, and a mask of the values present."""
    slots = table["slots"].combine_chunks()
    slot, value = (field.to_numpy() for field in slots.flatten().flatten())
    indices = (slots.value_parent_indices().to_numpy(), slot)
    shape = (len(table), HOURS_PER_DAY)
    matrix = np.full(shape, np.nan)
    has_value = np.zeros(shape, bool)
    matrix[indices], has_value[indices] = value, True
    return matrix, has_value
