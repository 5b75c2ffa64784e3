"""Approximate nearest neighbour search by inner product, using multiprobe cross-polytope LSH and exact reranking.

Rows are shuffled to their bucket in each hash table, and queries to the buckets they probe. Scoring happens inside the
tasks, so candidate pairs are never materialized as rows. The bucket count grows with the data, and skewed buckets are
split into slices. The probe count is the smallest that reaches the target recall against brute force on sampled
queries. Duplicate vectors have equal scores, so only the ids that can win the tie-break are indexed.
"""

import logging
import math
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    ceil,
    coalesce,
    col,
    dense_rank,
    desc,
    exists,
    explode,
    forall,
    lit,
    pmod,
    sequence,
    size,
    when,
    xxhash64,
)

from obslake.llm.columns import nondeterministic_arrow_udf
from obslake.llm.cross_polytope import CrossPolytopeHash
from obslake.llm.ragged import Ragged
from obslake.operators.joins import lookup_join
from obslake.operators.picking import top_n_per_key
from obslake.session import get_shuffle_partitions
from obslake.sources.scratch import materialize, materialize_with_metric

log = logging.getLogger(__name__)

_SCORED_PAIR_SCHEMA = "query_id bigint, id bigint, score double"
# Per-task memory limits: vector components in one bucket slice, and cells in a score or probe cost matrix.
_SLICE_COMPONENTS = 1 << 22
_MAX_MATRIX_CELLS = 1 << 20


def nearest_neighbours(
    rows: DataFrame,
    queries: DataFrame,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    *,
    count: int = 20,
    recall: float = 0.96,
    tables: int = 8,
    bucket_rows: int = 256,
    tuning_queries: int = 256,
) -> DataFrame:
    """Return (query_id, rank, <id_col>, score) for each query's top `count` rows, or all rows if there are fewer.

    Both inputs need an integer id and a numeric array; other columns are ignored. A query never matches its own id.
    The score is the inner product of the original vectors, summed from left to right in double precision, and ties go
    to the smaller id. Rows with a null id are skipped, as are vectors that are null, empty, all zero or contain a null
    or non-finite value. Shorter vectors are zero-padded. Duplicate ids count once, with their highest score.

    All rows are indexed and all queries searched; `tuning_queries` only limits the sample used to tune the probe count.
    """
    rows = _filter_valid_vectors(rows, id_col, vector_col)
    queries = _filter_valid_vectors(queries, id_col, vector_col)
    all_vectors = rows.select(lit(1).alias("row"), "vector").union(
        queries.select(lit(0), "vector")
    )
    num_rows, dimension = all_vectors.agg(F.sum("row"), F.max(size("vector"))).first()
    results = rows.sparkSession.createDataFrame([], f"{_SCORED_PAIR_SCHEMA}, rank int")
    if num_rows:
        family = CrossPolytopeHash(
            dimension, tables, (num_rows // bucket_rows).bit_length() - 1
        )
        index = materialize(
            _cap_duplicate_vectors(rows, count).withColumn(
                "buckets", _build_bucket_column(family)
            )
        )
        sample = (
            queries.orderBy(xxhash64("id"), "vector").limit(tuning_queries).toArrow()
        )
        probes = _tune_probes(index, sample, family, count, recall)
        target_rows = (
            num_rows * tables // (4 * get_shuffle_partitions(rows.sparkSession))
        )
        slice_rows = max(
            min(max(target_rows, bucket_rows), _SLICE_COMPONENTS // family.width), 1
        )

        # Queries in sparse regions may return too few rows. Retry them with more probes.
        num_pending = len(sample)
        while num_pending:
            top_k = materialize(
                _search_index(index, queries, family, probes, count, slice_rows)
            )
            if probes >= 1 << family.bits:
                results = results.union(top_k)
                break
            completed_ids = top_k.where(col("rank") == count).select("query_id")
            results = results.union(top_k.join(completed_ids, "query_id", "left_semi"))
            pending_queries = queries.join(completed_ids.toDF("id"), "id", "left_anti")
            queries, num_pending = materialize_with_metric(
                pending_queries, F.count("*")
            )
            probes *= 8
    return results.select("query_id", "rank", col("id").alias(id_col), "score")


def _filter_valid_vectors(df: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    df = df.select(
        col(id_col).cast("bigint").alias("id"), col(vector_col).alias("vector")
    )
    is_finite = forall("vector", lambda x: F.abs(x.cast("double")) < math.inf)
    return df.where(
        col("id").isNotNull() & is_finite & exists("vector", lambda x: x != 0)
    )


def _cap_duplicate_vectors(df: DataFrame, count: int) -> DataFrame:
    """Apply the `_prune_tied_candidates` rule globally so duplicates cannot skew a bucket. Results are unchanged."""
    # Sorting by the hash first avoids nearly all full-vector comparisons.
    id_rank = dense_rank().over(
        Window.partitionBy(xxhash64("vector"), "vector").orderBy("id")
    )
    return (
        df.withColumn("place", id_rank).where(col("place") <= count + 1).drop("place")
    )


def _to_matrix(vectors: pa.Array, width: int) -> np.ndarray:
    ragged = Ragged.from_arrow(vectors)
    matrix = np.zeros((len(ragged), width))
    matrix[np.arange(width) < ragged.lengths[:, None]] = ragged.values
    return matrix


def _iter_bucket_batches(
    family: CrossPolytopeHash, vectors: np.ndarray, probes: int | None
) -> Iterator[np.ndarray]:
    """Yield bucket ids in batches: each vector's bucket per table, or `probes` buckets per table if set."""
    batch_size = max(_MAX_MATRIX_CELLS // (2 * family.width * (probes or 8)), 1)
    for start in range(0, len(vectors), batch_size):
        batch = vectors[start : start + batch_size]
        yield family.probes(batch, probes) if probes else family.buckets(batch)


def _build_bucket_column(
    family: CrossPolytopeHash, probes: int | None = None
) -> Column:
    def hash_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for buckets in _iter_bucket_batches(
                family, _to_matrix(batch, family.width), probes
            ):
                yield Ragged.from_lengths(
                    buckets.ravel(), [buckets.shape[1]] * len(buckets)
                ).to_arrow()

    return nondeterministic_arrow_udf(hash_batches, "array<bigint>")("vector")


def _tune_probes(
    index: DataFrame,
    sample: pa.Table,
    family: CrossPolytopeHash,
    count: int,
    recall: float,
) -> int:
    """Return the probes per table needed for the sampled queries to reach `recall` against a brute-force search."""
    ids = sample["id"].to_numpy()
    vectors = _to_matrix(sample["vector"].combine_chunks(), family.width)

    def score_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        blocks = (
            (batch["id"].to_numpy(), _to_matrix(batch["vector"], family.width))
            for batch in batches
        )
        return _merge_top_k(
            (
                pairs
                for block in blocks
                for pairs in _top_k_pairs(ids, vectors, *block, count)
            ),
            count,
        )

    ground_truth = _rank_top_k(
        index.select("id", "vector").mapInArrow(score_partition, _SCORED_PAIR_SCHEMA),
        count,
    )
    ground_truth = (
        index.join(broadcast(ground_truth), "id")
        .select("query_id", "id", "buckets")
        .distinct()
        .collect()
    )
    probes = 1
    while ground_truth:
        probed = dict(
            zip(
                ids,
                (
                    set(row)
                    for batch in _iter_bucket_batches(family, vectors, probes)
                    for row in batch.tolist()
                ),
            )
        )
        sample_recall = np.mean(
            [not probed[row.query_id].isdisjoint(row.buckets) for row in ground_truth]
        )
        if sample_recall >= recall or probes >= 1 << family.bits:
            log.info(
                "%d probes per table give a recall of %.3f on %d sampled queries",
                probes,
                sample_recall,
                len(ids),
            )
            break
        probes += probes // 4 + 1
    return probes


def _search_index(
    index: DataFrame,
    queries: DataFrame,
    family: CrossPolytopeHash,
    probes: int,
    count: int,
    slice_rows: int,
) -> DataFrame:
    """Return each query's top `count` rows from the buckets it probes.

    The first hash table is searched before the others. A query's `count`-th score there is a lower bound for its final
    results, so the other tables return only the few pairs that reach it instead of the top k of every bucket and slice.
    """

    def explode_buckets(df: DataFrame, tables: range, is_query: bool) -> DataFrame:
        buckets_per_table = min(probes, 1 << family.bits) if is_query else 1
        bucket = explode(
            F.slice(
                "buckets",
                tables.start * buckets_per_table + 1,
                len(tables) * buckets_per_table,
            )
        )
        return df.select(
            "id",
            "vector",
            "floor",
            lit(is_query).alias("is_query"),
            bucket.alias("bucket"),
        )

    def search_tables(tables: range, query_df: DataFrame) -> DataFrame:
        candidates = explode_buckets(
            index.withColumn("floor", no_threshold), tables, False
        )
        return _score_candidates(
            candidates,
            explode_buckets(query_df, tables, True),
            family.width,
            count,
            slice_rows,
        )

    no_threshold = lit(-math.inf)
    queries = materialize(
        queries.withColumn("buckets", _build_bucket_column(family, probes))
    )
    first_pass = materialize(
        _rank_top_k(
            search_tables(range(1), queries.withColumn("floor", no_threshold)), count
        )
    )
    kth_scores = first_pass.where(col("rank") == count).select(
        col("query_id").alias("id"), "score"
    )
    bounded_queries = queries.join(kth_scores, "id", "left").withColumn(
        "floor", coalesce("score", no_threshold)
    )
    return _rank_top_k(
        first_pass.drop("rank").union(
            search_tables(range(1, family.tables), bounded_queries)
        ),
        count,
    )


def _score_candidates(
    candidates: DataFrame, queries: DataFrame, width: int, count: int, slice_rows: int
) -> DataFrame:
    """Score queries against candidates in the same bucket and return each task's top pairs."""
    skewed = (
        candidates.groupBy("bucket")
        .agg(ceil(F.count("*") / slice_rows).alias("slices"))
        .where("slices > 1")
    )
    combined = lookup_join(
        candidates.union(queries), skewed, ["bucket"], spread_by=["id"], how="left"
    )
    num_slices = coalesce("slices", lit(1))
    all_slices = sequence(lit(0), num_slices - 1)
    hashed_slice = array(pmod(xxhash64("id"), num_slices))
    slice_ids = when(col("is_query"), all_slices).otherwise(hashed_slice)
    salted = combined.select(
        "bucket", explode(slice_ids).alias("slice"), "is_query", "id", "vector", "floor"
    )
    salted = salted.repartition("bucket", "slice").sortWithinPartitions(
        "bucket", "slice", "is_query"
    )

    def score_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _merge_top_k(_score_buckets(batches, width, count), count)

    return salted.mapInArrow(score_partition, _SCORED_PAIR_SCHEMA)


def _rank_top_k(scored_pairs: DataFrame, count: int) -> DataFrame:
    max_scores = (
        scored_pairs.repartition("query_id")
        .groupBy("query_id", "id")
        .agg(F.max("score").alias("score"))
    )
    return top_n_per_key(max_scores, ["query_id"], [desc("score"), "id"], count, "rank")


def _score_buckets(
    batches: Iterator[pa.RecordBatch], width: int, count: int
) -> Iterator[tuple[np.ndarray, ...]]:
    """Score each slice by buffering its candidates and streaming its queries. Candidates must be sorted first."""
    current_key, buffer = None, []
    for batch in batches:
        keys = np.stack(
            [np.asarray(batch[name]) for name in ("bucket", "slice", "is_query")],
            axis=1,
        )
        ids = batch["id"].to_numpy()
        vectors = _to_matrix(batch["vector"], width)
        min_scores = batch["floor"].to_numpy()
        boundaries = np.flatnonzero((keys[1:] != keys[:-1]).any(axis=1)) + 1
        for start, end in pairwise([0, *boundaries.tolist(), len(keys)]):
            *key, is_query = keys[start].tolist()
            if key != current_key:
                current_key, buffer = key, []
            if not is_query:
                buffer.append((ids[start:end], vectors[start:end]))
            elif buffer:
                candidates = map(np.concatenate, zip(*buffer))
                yield from _top_k_pairs(
                    ids[start:end],
                    vectors[start:end],
                    *candidates,
                    count,
                    min_scores[start:end],
                )


def _top_k_pairs(
    query_ids: np.ndarray,
    queries: np.ndarray,
    ids: np.ndarray,
    vectors: np.ndarray,
    count: int,
    min_scores: np.ndarray | float = -math.inf,
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield (query ids, ids, scores) containing each query's top `count` ids that reach its minimum score.

    A matrix product shortlists the candidates, but its rounding error varies by position. The shortlist is therefore
    widened by that error and rescored in a fixed order, so that identical vectors get exactly the same score.
    """
    ids, vectors = _prune_tied_candidates(ids, vectors, count)
    batch_size = max(_MAX_MATRIX_CELLS // len(ids), 1)
    kth = max(len(np.unique(ids)) - count, 0)
    min_scores = np.broadcast_to(min_scores, len(queries))
    for start in range(0, len(queries), batch_size):
        batch_ids = query_ids[start : start + batch_size]
        batch_queries = queries[start : start + batch_size]
        is_not_self = batch_ids[:, None] != ids
        approx = np.where(is_not_self, batch_queries @ vectors.T, -np.inf)
        error = 1e-12 * np.abs(batch_queries).sum(axis=1) * np.abs(vectors).max()
        cutoff = (
            np.maximum(
                np.partition(approx, kth, axis=1)[:, kth],
                min_scores[start : start + batch_size],
            )
            - error
        )
        query_idx, candidate_idx = (is_not_self & ~(approx < cutoff[:, None])).nonzero()
        scores = np.zeros(len(query_idx))
        for query_component, candidate_component in zip(batch_queries.T, vectors.T):
            scores += query_component[query_idx] * candidate_component[candidate_idx]
        yield batch_ids[query_idx], ids[candidate_idx], scores


def _prune_tied_candidates(
    ids: np.ndarray, vectors: np.ndarray, count: int
) -> tuple[np.ndarray, np.ndarray]:
    """Keep the ids that can win a tie: the `count` smallest per distinct vector, plus one to allow for a self-match."""
    _, group_ids = np.unique(
        vectors.view(f"V{vectors[0].nbytes}").ravel(), return_inverse=True
    )
    pairs, indices = np.unique(
        np.stack([group_ids, ids], axis=1), axis=0, return_index=True
    )
    indices = indices[
        np.arange(len(indices)) - np.searchsorted(pairs[:, 0], pairs[:, 0]) <= count
    ]
    return ids[indices], vectors[indices]


def _merge_top_k(
    chunks: Iterator[tuple[np.ndarray, ...]], count: int
) -> Iterator[pa.RecordBatch]:
    """Reduce scored pairs to each query's top `count` before the shuffle, one buffer at a time."""

    def reduce_buffer(buffer: list[tuple[np.ndarray, ...]]) -> pa.RecordBatch:
        table = pa.table(
            list(map(np.concatenate, zip(*buffer))), names=["query_id", "id", "score"]
        )
        table = table.group_by(["query_id", "id"], use_threads=False).aggregate(
            [("score", "max")]
        )
        table = table.sort_by(
            [
                ("query_id", "ascending"),
                ("score_max", "descending"),
                ("id", "ascending"),
            ]
        )
        query_ids = table["query_id"].to_numpy()
        table = table.filter(
            np.arange(len(table)) - np.searchsorted(query_ids, query_ids) < count
        )
        return (
            table.rename_columns({"score_max": "score"})
            .combine_chunks()
            .to_batches()[0]
        )

    buffer, buffered_rows = [], 0
    for chunk in chunks:
        buffer.append(chunk)
        buffered_rows += len(chunk[0])
        if buffered_rows >= _MAX_MATRIX_CELLS:
            yield reduce_buffer(buffer)
            buffer, buffered_rows = [], 0
    if buffered_rows:
        yield reduce_buffer(buffer)
