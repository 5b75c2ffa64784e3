import random

import pytest

from obslake.llm.contamination import flag_contaminated
from tests.llm.corpora import (
    assert_columns_preserved,
    apply_random_edits,
    make_unique_words,
    generate_text,
    texts,
    with_conflicting_columns,
)
from tests.samples import collect_dicts, make_df, collect_sorted_tuples


def items(spark, rows):
    return make_df(spark, rows, "item_id bigint, text string")


def leaks(flagged_df) -> list[tuple]:
    return collect_sorted_tuples(flagged_df.selectExpr("doc_id", "inline(leaks)"))


def extract_five_grams(text: str) -> set[tuple[str, ...]]:
    words = text.split()
    return set(zip(*(words[offset:] for offset in range(5))))


@pytest.mark.parametrize("block_shingles", [1_000_000, 4_000])
def test_detected_leaks_match_brute_force(spark, block_shingles):
    rng = random.Random(0)
    questions = [
        generate_text(rng, num_words)
        for num_words in (5, 6, 9, 20, 21, 37, 70, 150, 600) * 3
    ]
    docs = []
    for question in questions * 6:
        words = apply_random_edits(
            rng, question, rng.randint(0, len(question.split()) // 15)
        ).split()
        split_at = rng.choice([0, len(words) // 2])
        parts = [
            generate_text(rng, rng.randrange(900)),
            *words[:split_at],
            generate_text(rng, rng.randrange(300)),
            *words[split_at:],
        ]
        docs.append(" ".join([*parts, generate_text(rng, rng.choice([0, 500]))]))

    ngrams_by_item = [extract_five_grams(question) for question in questions]
    ngrams_by_doc = [extract_five_grams(text) for text in docs]
    overlaps = [
        (doc_id, item_id, len(doc_ngrams & item_ngrams) / len(item_ngrams))
        for doc_id, doc_ngrams in enumerate(ngrams_by_doc)
        for item_id, item_ngrams in enumerate(ngrams_by_item)
    ]
    result_df = flag_contaminated(
        texts(spark, docs),
        items(spark, enumerate(questions)),
        block_shingles=block_shingles,
    )
    assert leaks(result_df) == [row for row in overlaps if row[2] >= 0.8]
    assert any(0.7 < containment < 0.8 for *_, containment in overlaps)


def test_threshold_is_inclusive_and_matching_ignores_case_and_punctuation(spark):
    docs = [
        make_unique_words("w", 12),
        make_unique_words("w", 11),
        "(" + make_unique_words("W", 14).replace(" ", ",\n") + ")",
    ]
    result_df = flag_contaminated(
        texts(spark, docs), items(spark, [(7, make_unique_words("w", 14))])
    )
    assert leaks(result_df) == [(0, 7, 0.8), (2, 7, 1.0)]


def test_detects_short_item_at_end_of_very_long_text(spark):
    item = make_unique_words("q", 5)
    result_df = flag_contaminated(
        texts(spark, [f"{make_unique_words('w', 400_000)} {item}"]),
        items(spark, [(1, item)]),
    )
    assert leaks(result_df) == [(0, 1, 1.0)]


@pytest.mark.parametrize("block_shingles", [1_000_000, 300])
def test_detects_items_shorter_than_shingle_size_in_longer_texts(spark, block_shingles):
    questions = ["a0", "b0 b1", "c0 c1 c2", "d0 d1 d2 d3", "e0 e1 e2 e3 e4"]
    docs = [
        f"{make_unique_words('w', 40)} ({question.upper()}), {make_unique_words('x', 40)}"
        for question in questions
    ]
    docs += ["b0 b1 a0", "b1 b0 c0 c1 x c2 d0 d1 d2", "d3"]
    result_df = flag_contaminated(
        texts(spark, docs),
        items(spark, enumerate(questions)),
        block_shingles=block_shingles,
    )
    assert leaks(result_df) == [
        *((index, index, 1.0) for index in range(5)),
        (5, 0, 1.0),
        (5, 1, 1.0),
    ]


def test_handles_edge_case_rows_and_conflicting_columns(spark):
    item = make_unique_words("q", 8)
    docs = [
        (None, item),
        (1, item),
        (1, item),
        (1, "say yes or no to it"),
        (2, None),
        (3, ""),
        (4, "Yes."),
    ]
    items_df = items(
        spark, [(5, item), (5, item), (None, item), (6, None), (7, "?"), (8, "yes")]
    )
    result_df = flag_contaminated(
        with_conflicting_columns(texts(spark, docs)), with_conflicting_columns(items_df)
    )
    assert_columns_preserved(result_df, "contaminated", "leaks")
    assert {
        (row["doc_id"], row["text"]): [leak["item_id"] for leak in row["leaks"]]
        for row in collect_dicts(result_df)
    } == dict(zip(docs, [[None, 5], [None, 5], [None, 5], [8], [], [], [8]]))
    assert (result_df.count(), result_df.where("contaminated").count()) == (7, 5)


def test_items_exceeding_one_block_are_joined_without_collecting_to_driver(
    spark, monkeypatch
):
    item = make_unique_words("q", 14)
    other_item = make_unique_words("r", 40)
    docs_df = texts(
        spark,
        [
            (None, item),
            (1, item),
            (1, item),
            (1, f"x {other_item}"),
            (2, None),
            (3, make_unique_words("q", 12)),
        ],
    )
    items_df = items(
        spark,
        [(5, item), (5, item), (None, item), (6, None), (7, other_item), (8, "x")],
    )
    expected = leaks(flag_contaminated(docs_df, items_df))
    with monkeypatch.context() as patch:
        patch.setattr(
            type(items_df), "toArrow", lambda _: pytest.fail("the items were collected")
        )
        result_df = flag_contaminated(docs_df, items_df, block_shingles=200)
    assert leaks(result_df) == expected
    assert len(expected) == 10 and (3, 5, 0.8) in expected


def test_handles_empty_inputs(spark):
    assert (
        flag_contaminated(texts(spark, []), items(spark, [(1, "a b c d e")])).collect()
        == []
    )
    assert collect_sorted_tuples(
        flag_contaminated(texts(spark, ["a b c d e"]), items(spark, [])), "contaminated"
    ) == [(False,)]
    assert collect_sorted_tuples(
        flag_contaminated(texts(spark, [None]), items(spark, [(1, "a")])),
        "contaminated",
    ) == [(False,)]
