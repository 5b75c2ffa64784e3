import random
import re
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql.functions import col

from obslake.llm import near_duplicates
from obslake.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    group_near_duplicates,
)
from obslake.llm.ragged import Ragged, splitmix64
from obslake.llm.similarity_sketch import band_hashes, band_shape, sketch
from tests.brute_force import connected_components
from tests.inspection import get_formatted_plan
from tests.llm.corpora import (
    assert_columns_preserved,
    apply_random_edits,
    make_unique_words,
    generate_text,
    texts,
    with_conflicting_columns,
)
from tests.samples import make_df, collect_sorted_tuples, values

BIGRAM_SIMILARITY = SimilarityConfig(shingle_words=2)


def make_overlapping_sets(
    num_pairs: int, size: int, overlap: int
) -> tuple[Ragged, Ragged]:
    elements = splitmix64(
        np.arange(num_pairs * (2 * size - overlap), dtype=np.uint64)
    ).reshape(num_pairs, -1)
    sides = elements[:, :size], elements[:, -size:]
    return tuple(
        Ragged.from_lengths(side.ravel(), [size] * num_pairs) for side in sides
    )


def brute_force_clusters(docs: list[str]) -> set[frozenset[int]]:
    bigram_sets = [set(zip(words, words[1:])) for words in map(str.split, docs)]
    edges = [
        (i, j)
        for (i, a), (j, b) in combinations(enumerate(bigram_sets), 2)
        if 100 * len(a & b) >= 80 * len(a | b)
    ]
    return connected_components([*edges, *((i, i) for i in range(len(docs)))])


def test_sketch_fills_every_coordinate_and_is_independent_of_batch():
    lists = [[5], [], [1, 2], list(range(3_000))]
    batch_sketches = sketch(Ragged.from_lists(lists, np.uint64), 64)
    assert [len(set(row)) for row in batch_sketches.tolist()] == [64, 1, 64, 64]
    assert all(
        (sketch(Ragged.from_lists([row], np.uint64), 64)[0] == batch_sketches[i]).all()
        for i, row in enumerate(lists)
    )


@pytest.mark.parametrize("size", [3, 30, 900])
def test_sketches_estimate_jaccard_at_least_as_accurately_as_minhash(size):
    left, right = make_overlapping_sets(400, size, 2 * size // 3)
    estimates = (sketch(left, 128) == sketch(right, 128)).mean(axis=1)
    assert estimates.mean() == pytest.approx(0.5, abs=0.01)
    assert estimates.std() < 1.1 * (0.25 / 128) ** 0.5


@pytest.mark.parametrize(
    ("size", "shared", "found"), [(9, 8, 2_000), (180, 160, 2_000), (180, 10, 0)]
)
def test_lsh_bands_match_sets_at_threshold_but_not_dissimilar_sets(size, shared, found):
    left, right = (
        band_hashes(side, 0.8).values.reshape(2_000, -1)
        for side in make_overlapping_sets(2_000, size, shared)
    )
    assert (left == right).any(axis=1).sum() == found
    assert band_shape(0.8) == (46, 6)


@pytest.mark.parametrize("hard_way", [False, True])
def test_clusters_match_brute_force(request, spark, monkeypatch, hard_way):
    """`hard_way` disables broadcasts, uses small blocks and defers most edges in large clusters to block comparison."""
    rng = random.Random(0)
    cluster_text = generate_text(rng, 120)
    template = generate_text(rng, 100)
    docs = [
        apply_random_edits(rng, cluster_text, rng.randrange(12)) for _ in range(250)
    ]
    docs += [
        f"{template} {make_unique_words(f'own{page}x', rng.randint(8, 20))}"
        for page in range(60)
    ]
    docs += [make_unique_words("link", 60, first=5 * step) for step in range(40)]
    docs += [
        apply_random_edits(rng, base, rng.randrange(5))
        for base in [generate_text(rng, 40) for _ in range(50)] * 3
    ]
    rng.shuffle(docs)
    if hard_way:
        request.getfixturevalue("without_broadcasts")
        original_verify = near_duplicates._verify
        should_verify = col("node").isin(
            [i for i, text in enumerate(docs) if i % 7 == 0 or len(text.split()) == 40]
        )
        monkeypatch.setattr(
            near_duplicates,
            "_verify",
            lambda pairs_df, *args: original_verify(
                pairs_df.where(should_verify), *args
            ),
        )

    block_shingles = 10_000 if hard_way else 1_000_000
    result_df = group_near_duplicates(
        texts(spark, docs), resemblance=BIGRAM_SIMILARITY, block_shingles=block_shingles
    )
    rows = collect_sorted_tuples(result_df, "doc_id", "component_id", "kept")
    expected = brute_force_clusters(docs)
    assert connected_components(row[:2] for row in rows) == expected
    assert all(
        component <= doc_id and is_kept == (component == doc_id)
        for doc_id, component, is_kept in rows
    )


def test_pages_sharing_only_a_template_skip_block_comparison(spark, monkeypatch):
    member_counts = []
    original_compare = near_duplicates._compare_blocks

    def compare_blocks_spy(members_df, *args):
        member_counts.append(members_df.count())
        return original_compare(members_df, *args)

    monkeypatch.setattr(near_duplicates, "_compare_blocks", compare_blocks_spy)
    docs = [
        f"{make_unique_words('template', 100)} {make_unique_words(f'own{page}x', 16)}"
        for page in range(500)
    ]
    assert group_near_duplicates(texts(spark, docs)).where("kept").count() == 500
    assert member_counts == [0]


def test_handles_threshold_boundary_tokenization_and_edge_case_rows(spark):
    long_text = make_unique_words("long", 200_000)
    expected = {
        (1, make_unique_words("a", 10)): (9, 1),
        (2, make_unique_words("a", 10, first=1)): (9, 1),
        (3, make_unique_words("b", 9)): (8, 3),
        (4, make_unique_words("b", 9, first=1)): (8, 4),
        (5, "Word"): (1, 5),
        (6, " wORD\x0b"): (1, 5),
        (7, "Ärger"): (1, 7),
        (8, "ärger"): (1, 8),
        (9, None): (0, 9),
        (10, ""): (0, 10),
        (11, " \n"): (0, 11),
        (12, "x y x y x"): (2, 12),
        (13, long_text): (199_999, 13),
        (14, f"{long_text} end"): (200_000, 13),
        (15, f"{long_text} {make_unique_words('tail', 60_000)}"): (259_999, 15),
        (None, "Word"): (1, None),
    }
    docs_df = with_conflicting_columns(texts(spark, [*expected, (5, "Word")]))
    actual = collect_sorted_tuples(
        group_near_duplicates(docs_df, resemblance=BIGRAM_SIMILARITY)
    )
    assert len(actual) == len(expected) + 1
    assert set(actual) == {
        (doc_id, size, component, doc_id == component)
        for (doc_id, _), (size, component) in expected.items()
    }


def test_keeps_one_row_per_cluster_and_preserves_columns(spark):
    text = make_unique_words("w", 100)
    docs = [
        (4, text),
        *[(2, f"{text} more")] * 2,
        (5, "a"),
        (5, "b"),
        (6, "a"),
        (7, None),
        *[(None, text)] * 2,
    ]
    deduplicated_df = drop_near_duplicates(with_conflicting_columns(texts(spark, docs)))
    assert_columns_preserved(deduplicated_df)
    assert collect_sorted_tuples(deduplicated_df, "doc_id", "text") == [
        (None, text),
        (None, text),
        (2, f"{text} more"),
        (5, "b"),
        (7, None),
    ]


def test_skewed_id_is_reduced_before_shuffle_with_deterministic_tie_breaking(spark):
    duplicates = [
        (1, "the same text", f"site{number:03}") for number in reversed(range(300))
    ]
    deduplicated_df = drop_near_duplicates(
        make_df(
            spark,
            [*duplicates, (2, "another", None)],
            "doc_id int, text string, source string",
        )
    )
    assert re.search(r"row_number\(\), 1, Partial", get_formatted_plan(deduplicated_df))
    assert collect_sorted_tuples(deduplicated_df) == [
        (1, "the same text", "site000"),
        (2, "another", None),
    ]


def test_handles_empty_input(spark):
    assert values(drop_near_duplicates(texts(spark, [])), "doc_id") == []
