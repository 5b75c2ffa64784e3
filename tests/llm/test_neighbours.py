import math
from unittest import mock

import numpy as np
import pytest
from pyspark.sql.classic.dataframe import DataFrame

from obslake.llm.cross_polytope import CrossPolytopeHash, hadamard
from obslake.llm.neighbours import nearest_neighbours
from tests.llm.corpora import with_conflicting_columns
from tests.samples import make_df, collect_sorted_tuples


def embeddings(spark, rows):
    return make_df(spark, rows, "vec_id bigint, embedding array<double>")


def search(spark, vectors: np.ndarray, **options) -> list[tuple]:
    embeddings_df = embeddings(spark, enumerate(vectors.tolist()))
    return collect_sorted_tuples(
        nearest_neighbours(
            embeddings_df, embeddings_df.where("vec_id % 20 = 0"), **options
        )
    )


def test_fast_hadamard_transform_matches_matrix_product():
    matrix = (
        np.array(
            [
                [(-1) ** (row & column).bit_count() for column in range(16)]
                for row in range(16)
            ]
        )
        / 4
    )
    vectors = np.random.default_rng(0).normal(size=(16, 5))
    assert np.allclose(hadamard(vectors), matrix @ vectors)


def test_collision_rate_decreases_with_angle_and_probing_starts_at_primary_bucket():
    rng = np.random.default_rng(1)
    hash_family = CrossPolytopeHash(24, tables=3, bits=9)
    vectors, noise = rng.normal(size=(2, 500, 24))
    primary_buckets = hash_family.buckets(vectors)
    collision_rates = [
        (hash_family.buckets(7 * vectors + scale * noise) == primary_buckets).mean()
        for scale in (0, 1, 4, 1_000)
    ]
    assert (
        collision_rates == sorted(collision_rates, reverse=True)
        and collision_rates[0] == 1
        and collision_rates[-1] < 0.02
    )
    assert (hash_family.probes(vectors, 5)[:, ::5] == primary_buckets).all()
    assert sorted(hash_family.probes(vectors[:1], 512)[0]) == list(range(3 * 512))


@pytest.mark.parametrize("shape", ["uniform", "clustered", "uneven norms"])
def test_recall_against_brute_force_including_held_out_queries(spark, shape):
    rng = np.random.default_rng(2)
    vectors = rng.normal(size=(4_000, 24))
    if shape == "clustered":
        vectors += 3 * rng.normal(size=(30, 24))[rng.integers(30, size=4_000)]
    if shape == "uneven norms":
        vectors *= rng.lognormal(size=(4_000, 1))
    scores = vectors @ vectors.T
    np.fill_diagonal(scores, -np.inf)
    ground_truth = {
        (query, vec_id)
        for query in range(0, 4_000, 20)
        for vec_id in np.argsort(-scores[query])[:10]
    }

    neighbours = search(spark, vectors, count=10, bucket_rows=8, tuning_queries=50)
    assert [row[:2] for row in neighbours] == [
        (query, rank) for query in range(0, 4_000, 20) for rank in range(1, 11)
    ]
    assert len(
        ground_truth & {(query, vec_id) for query, _, vec_id, _ in neighbours}
    ) >= 0.9 * len(ground_truth)
    assert [score for *_, score in neighbours] == [
        float(np.cumsum(vectors[query] * vectors[vec_id])[-1])
        for query, _, vec_id, _ in neighbours
    ]
    assert neighbours == sorted(neighbours, key=lambda row: (row[0], -row[3], row[2]))


@pytest.mark.usefixtures("without_broadcasts")
def test_skewed_bucket_of_duplicates_is_split_and_ties_prefer_smaller_id(spark):
    vectors = np.random.default_rng(3).normal(size=(900, 16))
    vectors[::2] = 5 * vectors[0]
    neighbours = search(spark, vectors, count=3, bucket_rows=8)
    assert [vec_id for _, _, vec_id, _ in neighbours] == [2, 4, 6, *[0, 2, 4] * 44]


@pytest.mark.usefixtures("unmerged_partitions")
@pytest.mark.parametrize("copies", [1, 1_500])
def test_scoring_tasks_emit_bounded_candidate_pairs_regardless_of_duplicates(
    spark, copies
):
    vectors = np.random.default_rng(5).normal(size=(3_000, 16))
    vectors[:copies] = vectors[0]
    with mock.patch.object(
        DataFrame, "mapInArrow", autospec=True, side_effect=DataFrame.mapInArrow
    ) as map_in_arrow_spy:
        neighbours = search(spark, vectors, count=5, bucket_rows=64, tuning_queries=150)
    bucket_call_args = [
        call.args
        for call in map_in_arrow_spy.call_args_list
        if "bucket" in call.args[0].columns
    ]
    assert len(neighbours) == 150 * 5
    assert (
        len(neighbours)
        <= sum(DataFrame.mapInArrow(*args).count() for args in bucket_call_args)
        < 10 * len(neighbours)
    )


def test_outlier_query_returns_requested_neighbour_count(spark):
    vectors = np.random.default_rng(4).normal(size=(200, 8)) + 50
    vectors[20] *= -1
    assert [row[0] for row in search(spark, vectors, count=5, recall=0.5)].count(
        20
    ) == 5


def test_handles_edge_case_rows_and_fewer_candidates_than_requested(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, -math.inf],
    ]
    rows = [
        (0, [1.0, 2.0]),
        (1, [3.0]),
        (1, [3.0]),
        (2, [-1.0, 0.0]),
        (2, [-2.0, 0.0]),
        (None, [9.0, 9.0]),
    ]
    embeddings_df = with_conflicting_columns(
        embeddings(spark, [*rows, *enumerate(invalid_vectors, 10)])
    )
    result_df = nearest_neighbours(
        embeddings_df, embeddings_df.where("vec_id = 0 OR vec_id >= 10")
    )
    assert collect_sorted_tuples(result_df) == [(0, 1, 1, 3.0), (0, 2, 2, -1.0)]


def test_handles_empty_inputs(spark):
    empty_df = embeddings(spark, [])
    single_row_df = embeddings(spark, [(0, [1.0])])
    assert all(
        nearest_neighbours(embeddings_df, queries_df).collect() == []
        for embeddings_df in (empty_df, single_row_df)
        for queries_df in (empty_df, single_row_df)
    )
