import random

import numpy as np
import pytest

from obslake.llm.chaining import (
    GAP_COST,
    Match,
    align,
    chain_scores,
    chains,
    edit_distance,
)
from obslake.llm.passages import SeedConfig, minimizers, remove_passages
from obslake.llm.ragged import Ragged
from tests.llm.corpora import (
    assert_columns_preserved,
    make_unique_words,
    texts,
    with_conflicting_columns,
)
from tests.samples import collect_dicts, collect_sorted_tuples


def levenshtein(words: list, source: list) -> int:
    row = list(range(len(source) + 1))
    for i, word in enumerate(words, 1):
        prev_row, row = row, [i]
        for j, source_word in enumerate(source):
            row.append(
                min(
                    prev_row[j] + (word != source_word),
                    prev_row[j + 1] + 1,
                    row[-1] + 1,
                )
            )
    return row[-1]


def collect_sorted_by_id(df) -> list[dict]:
    return collect_dicts(df.orderBy("doc_id"))


@pytest.mark.parametrize("seed", range(5))
def test_chaining_matches_brute_force(seed):
    rng = random.Random(seed)
    anchor_specs = [
        (rng.randrange(300), rng.randrange(300), rng.randint(1, 25)) for _ in range(120)
    ]
    anchors = sorted(
        Match(x, x + length, y, y + length) for x, y, length in anchor_specs
    )
    expected = []
    for anchor in anchors:
        gains = [
            score
            - GAP_COST
            * (anchor.start - prev.end + anchor.source_start - prev.source_end)
            for prev, score in zip(anchors, expected)
            if prev.end <= anchor.start and prev.source_end <= anchor.source_start
        ]
        expected.append(anchor.score + max([0, *gains]))
    assert chain_scores(anchors)[0] == pytest.approx(expected)

    result = list(chains(anchors))
    assert sorted(anchor for chain in result for anchor in chain) == anchors
    assert all(
        a.end <= b.start and a.source_end <= b.source_start
        for chain in result
        for a, b in zip(chain, chain[1:])
    )


def test_bounded_edit_distance_matches_full_levenshtein():
    rng = random.Random(0)
    for _ in range(2_000):
        words, source = (rng.choices(range(3), k=rng.randrange(9)) for _ in range(2))
        distance = levenshtein(words, source)
        assert edit_distance(words, source, 4) == (distance if distance <= 4 else None)


def test_alignment_splits_at_unrelated_gap_and_skips_false_anchor():
    source = list(range(200))
    words = [*source[:80], *range(1_000, 1_040), *source[120:]]
    chain = [Match(10, 20, 10, 20), Match(90, 98, 90, 98), Match(150, 160, 150, 160)]
    assert list(align(chain, words, source)) == [
        Match(0, 80, 0, 80),
        Match(120, 200, 120, 200),
    ]


def test_minimizers_are_window_minima_within_each_text():
    rng = random.Random(1)
    rows = Ragged.from_lists(
        [rng.choices(range(9), k=rng.randrange(15)) for _ in range(50)], np.uint64
    )
    starts = [
        start
        for first, end in zip(rows.offsets, rows.offsets[1:])
        for start in range(first, end - 3)
    ]
    windows = [range(start, start + 4) for start in starts]
    expected = {
        pos
        for window in windows
        for pos in window
        if rows.values[pos] == rows.values[window].min()
    }
    assert minimizers(rows, 4).tolist() == sorted(expected)


def test_removes_exact_and_fuzzy_duplicates_and_keeps_first_occurrence(spark):
    words = make_unique_words("p", 120).split()
    fuzzy = [
        *words[:20],
        "changed",
        *words[21:45],
        *words[46:70],
        "added",
        *words[70:95],
        "changed",
        *words[96:],
    ]
    docs = [
        f"First. {' '.join(words)} End.",
        f"Before  it\n{' '.join(words).upper()}\n\nafter\tit ",
        f"{make_unique_words('x', 30)} {' '.join(fuzzy)}",
        f"a {' '.join(words[:50])} b",
        f"c {' '.join(words[:49])} d",
        " ".join(reversed(words)),
        f"{make_unique_words('own', 60)} {make_unique_words('own', 60)}",
    ]
    result = collect_sorted_by_id(remove_passages(texts(spark, docs)))
    assert [row["text"] for row in result] == [
        docs[0],
        "Before  it\nafter\tit ",
        make_unique_words("x", 30),
        "a b",
        *docs[4:],
    ]
    assert [row["removed_words"] for row in result] == [0, 120, 120, 50, 0, 0, 0]
    assert [tuple(passage.values()) for passage in result[2]["passages"]] == [
        (30, 150, 1, 121, 4, 0)
    ]


def test_detects_passage_whose_seeds_first_occur_in_other_documents(spark):
    docs = [
        make_unique_words("p", 40),
        make_unique_words("p", 40, first=20),
        f"a {make_unique_words('p', 60)} b",
        f"c {make_unique_words('p', 60)} d",
    ]
    result = collect_sorted_by_id(remove_passages(texts(spark, docs)))
    assert [row["text"] for row in result] == [*docs[:3], "c d"]
    assert {passage["source_id"] for passage in result[3]["passages"]} == {2}


def replace_word(text: str, pos: int) -> str:
    words = text.split()
    return " ".join([*words[:pos], "changed", *words[pos + 1 :]])


@pytest.mark.parametrize("block_excerpts", [None, 2])
def test_detects_edited_copy_despite_partial_matches_in_earlier_documents(
    spark, monkeypatch, block_excerpts
):
    if block_excerpts:
        monkeypatch.setattr("obslake.llm.passages._BLOCK_EXCERPTS", block_excerpts)
    docs, expected = [], {}
    for case_id, (prefix_length, edit_pos) in enumerate(
        [(45, 30), (49, 50), (45, 46), (40, 10)] * 3
    ):
        passage = make_unique_words(f"p{case_id}_", 60)
        docs += [
            f"{make_unique_words(f'p{case_id}_', prefix_length)} {make_unique_words(f'own{case_id}_{copy}_', 20)}"
            for copy in range(6)
        ]
        docs += [passage, replace_word(passage, edit_pos)]
        exact_matches = [(0, 50, 0, 50, 0, len(docs) - 2)] if edit_pos == 50 else []
        expected[len(docs) - 1] = [*exact_matches, (0, 60, 0, 60, 1, len(docs) - 2)]
    result = collect_sorted_by_id(
        remove_passages(texts(spark, docs)).where("removed_words > 0")
    )
    assert {
        row["doc_id"]: [tuple(match.values()) for match in row["passages"]]
        for row in result
    } == expected


def test_removes_entire_edited_copy_when_earliest_source_is_partial(spark):
    docs = [
        make_unique_words("p", 55),
        make_unique_words("p", 65),
        replace_word(make_unique_words("p", 65), 56),
    ]
    assert [
        row["removed_words"]
        for row in collect_sorted_by_id(remove_passages(texts(spark, docs)))
    ] == [0, 55, 65]


def test_detects_edited_passage_of_frequent_lines_at_any_edit_position(spark):
    docs = []
    for edit_pos in range(5, 65):
        lines = [make_unique_words(f"{prefix}{edit_pos}_", 35) for prefix in "ab"]
        docs += [
            f"{line} {make_unique_words(f'own{edit_pos}_{index}_', 20)}"
            for index, line in enumerate(lines)
        ]
        docs += [" ".join(lines), replace_word(" ".join(lines), edit_pos)]
    result = collect_sorted_by_id(remove_passages(texts(spark, docs)))
    assert sum(row["removed_words"] == 70 for row in result) == 60
    assert [row["removed_words"] for row in result] == [0, 0, 0, 70] * 60
    assert all(
        passage["source_id"] == row["doc_id"] - 1
        for row in result
        for passage in row["passages"]
    )


@pytest.mark.usefixtures("without_broadcasts")
def test_removes_all_long_duplicate_spans_without_false_positives(spark):
    rng, min_words = random.Random(2), 20
    lines = [rng.choices("abcdefg", k=rng.randint(4, 22)) for _ in range(14)] + [
        ["z"] * 15,
        list("xy" * 9),
    ]
    docs = [
        [word for line in rng.choices(lines, k=rng.randint(1, 7)) for word in line]
        for _ in range(250)
    ]
    result = collect_sorted_by_id(
        remove_passages(
            texts(spark, map(" ".join, docs)), seeding=SeedConfig(min_words, 5, 4)
        )
    )

    first_doc_by_ngram = {}
    for words, row in zip(docs, result, strict=True):
        removed = set()
        for start, end, source_start, source_end, edits, source_id in (
            passage.values() for passage in row["passages"]
        ):
            assert source_id < row["doc_id"] and min_words <= end - start >= 5 * edits
            assert (
                levenshtein(words[start:end], docs[source_id][source_start:source_end])
                <= edits
            )
            removed.update(range(start, end))
        assert row["text"].split() == [
            word for pos, word in enumerate(words) if pos not in removed
        ]
        for start in range(len(words) - min_words + 1):
            if removed.isdisjoint(range(start, start + min_words)):
                assert (
                    first_doc_by_ngram.setdefault(
                        tuple(words[start : start + min_words]), row["doc_id"]
                    )
                    == row["doc_id"]
                )


def test_handles_edge_case_rows_long_texts_and_conflicting_columns(spark):
    passage = make_unique_words("p", 60)
    long_text = make_unique_words("long", 300_000)
    other_text = make_unique_words("q", 70)
    docs = [
        (None, passage),
        (1, passage),
        (1, passage),
        (2, passage),
        (2, passage),
        (2, other_text),
        (3, None),
        (4, ""),
    ]
    result = remove_passages(
        with_conflicting_columns(texts(spark, [*docs, (5, f"{long_text} {passage}")]))
    )
    assert_columns_preserved(result, "removed_words", "passages")
    assert collect_sorted_tuples(result, "doc_id", "text") == [
        *docs[:3],
        (2, ""),
        (2, ""),
        *docs[5:],
        (5, long_text),
    ]


def test_empty_input_returns_no_rows(spark):
    assert remove_passages(texts(spark, [])).collect() == []
