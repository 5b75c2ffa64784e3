import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit, nullif

from obslake.llm.columns import SLICE_BYTES, slices
from obslake.llm.matching import certainly_not_among, likely_among
from obslake.llm.ragged import Ragged
from obslake.llm.training import MAX_LABELS, bounded_sample
from obslake.llm.words import (
    tokenize_alphanumeric,
    tokenize_on_whitespace,
    shingles,
    tokenize_words_and_symbols,
)
from tests.samples import collect_sorted_tuples, values

LISTS = st.lists(st.lists(st.integers(0, 5), max_size=6), max_size=6)


def as_lists(ragged: Ragged) -> list[list[int]]:
    return [row.tolist() for row in ragged]


@settings(deadline=None, database=None)
@given(LISTS)
def test_ragged_operations_match_python_lists(lists):
    ragged = Ragged.from_lists(lists, np.int64)
    lookup = [[number] * number for number in range(6)]
    assert as_lists(ragged.distinct()) == [sorted(set(row)) for row in lists]
    assert as_lists(ragged.where(ragged.values > 2)) == [
        [value for value in row if value > 2] for row in lists
    ]
    assert as_lists(ragged.take(np.arange(len(lists))[::-1])) == lists[::-1]
    assert as_lists(ragged.followed_by(ragged.distinct())) == [
        row + sorted(set(row)) for row in lists
    ]
    expanded = ragged.expand(Ragged.from_lists(lookup, np.int64))
    assert as_lists(expanded) == [
        [element for value in row for element in lookup[value]] for row in lists
    ]
    assert ragged.to_arrow().to_pylist() == lists


@settings(deadline=None, database=None)
@given(
    st.lists(st.none() | st.text("aAbÄä \t\n\v\f\r\xa0\x1c", max_size=14), max_size=5),
    st.integers(1, 3),
)
def test_shingle_hashes_map_one_to_one_to_word_ngrams(texts, size):
    words = [(text or "").encode().lower().split() for text in texts]
    expected = [
        list(zip(*(row[offset:] for offset in range(min(size, len(row))))))
        for row in words
    ]
    hashed = as_lists(
        shingles(tokenize_on_whitespace(pa.array(texts, pa.string())), size)
    )
    assert list(map(len, hashed)) == list(map(len, expected))
    pairs = {
        pair for hashes, ngrams in zip(hashed, expected) for pair in zip(hashes, ngrams)
    }
    assert (
        len(pairs)
        == len({shingle_hash for shingle_hash, _ in pairs})
        == len({ngram for _, ngram in pairs})
    )


def test_alphanumeric_tokenizer_ignores_case_and_punctuation_and_symbol_tokenizer_preserves_them():
    texts = pa.array(
        [
            "“Ärger”,well-KNOWN\xa0… 漢字",
            "ärger well known 漢 字",
            "Go!! go",
            "Go !! go",
            "go !! go",
        ]
    )
    normalized = as_lists(tokenize_alphanumeric(texts))
    exact = as_lists(tokenize_words_and_symbols(texts))
    assert normalized[0] == normalized[1] and len(normalized[0]) == 5
    assert exact[2] == exact[3] != exact[4]


def test_slices_cover_batch_and_isolate_long_texts():
    batch = pa.array(["a", None, "x" * 2 * SLICE_BYTES, *["b"] * 5])
    assert [(part.start, part.stop) for part in slices(batch, max_rows=3)] == [
        (0, 2),
        (2, 3),
        (3, 6),
        (6, 8),
    ]


def test_key_filter_has_no_false_negatives_and_few_false_positives(spark):
    df = spark.range(20_000).select(nullif("id", lit(10)).alias("id"))
    keys_df = df.where("id % 10 = 0 OR id IS NULL")
    candidate_ids, excluded_ids = (
        values(filter_fn(df, col("id"), keys_df), "id")
        for filter_fn in (likely_among, certainly_not_among)
    )
    assert (
        set(range(20, 20_000, 10)) <= set(candidate_ids) and len(candidate_ids) < 2_020
    )
    assert None in excluded_ids and len(candidate_ids) + len(excluded_ids) == 20_000


def test_sample_is_bounded_per_label_and_independent_of_partitioning(spark):
    examples_df = spark.range(3_000).selectExpr(
        "if(id < 5, 'rare', 'common') label", "lpad(least(id, 2000), 10) text"
    )
    sample = collect_sorted_tuples(bounded_sample(examples_df, 100, 10_000))
    assert sample == collect_sorted_tuples(
        bounded_sample(examples_df.repartition(5), 100, 10_000)
    )
    assert [label for label, *_ in sample].count("rare") == 5 and 40 < len(
        set(sample)
    ) == len(sample) <= 105
    assert bounded_sample(examples_df, 100, 200).where("label = 'common'").count() <= 20
    with pytest.raises(ValueError):
        bounded_sample(
            spark.range(MAX_LABELS + 1).selectExpr("id AS label", "'' AS text"), 1, 1
        )


def test_sample_includes_every_label_despite_duplicates_and_oversized_texts(spark):
    examples_df = spark.range(9_000).selectExpr(
        "id % 9 AS label", "lpad(id % 9, 500) AS text"
    )
    assert values(bounded_sample(examples_df, 2, 10), "label") == list(range(9))
