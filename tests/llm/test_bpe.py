import os
import random
import unicodedata

import pytest
from tokenizers import Tokenizer

from obslake.llm.bpe import Vocabulary, decode, encode, encode_and_decode
from obslake.llm.queries import VOCABULARY_FILE
from tests.inspection import get_formatted_plan
from tests.llm.corpora import (
    assert_columns_preserved,
    generate_text,
    texts,
    with_conflicting_columns,
)
from tests.samples import collect_dicts, make_df, collect_sorted_tuples

FRAGMENTS = [*"aA1' \t\n\xa0\x1c\x85.é漢½\N{SUN WITH FACE}\0", "  "]
FRAGMENTS += "s t re ve m ll d the '' <|endoftext|> <|".split()


@pytest.fixture(scope="module")
def vocabulary() -> Vocabulary:
    return Vocabulary.load(VOCABULARY_FILE)


@pytest.fixture(scope="module")
def library() -> Tokenizer:
    return Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY_FILE)
    )


def assert_matches_library(spark, vocabulary, library, samples: list[str]) -> None:
    actual = collect_dicts(encode_and_decode(texts(spark, samples), vocabulary))
    expected = library.encode_batch(samples, add_special_tokens=False)
    assert [
        row["text"][:80]
        for row, encoding in zip(actual, expected, strict=True)
        if row["token_ids"] != encoding.ids
    ] == []
    assert all(row["decoded"] == row["text"] for row in actual)


def test_matches_library_on_random_whitespace_contractions_and_special_tokens(
    spark, vocabulary, library
):
    rng = random.Random(0)
    samples = [
        "".join(rng.choices(FRAGMENTS, k=rng.randrange(12))) for _ in range(20_000)
    ]
    assert_matches_library(spark, vocabulary, library, samples)


def test_matches_library_on_assigned_unicode_characters(spark, vocabulary, library):
    assigned_chars = [
        chr(code)
        for code in range(0x20000)
        if unicodedata.category(chr(code)) not in ("Cn", "Cs", "Co")
    ]
    contexts = [f"{character}'s {character} " for character in assigned_chars]
    assert_matches_library(
        spark,
        vocabulary,
        library,
        ["".join(contexts[start::500]) for start in range(500)],
    )


def test_matches_library_on_tied_merges_and_very_long_inputs(
    spark, vocabulary, library
):
    long_texts = [
        generate_text(random.Random(1), 250_000, "bb"),
        "ab" * 100_000,
        " " * 50_001,
    ]
    assert_matches_library(
        spark,
        vocabulary,
        library,
        [*("a" * length for length in range(12)), *long_texts],
    )


def test_decode_matches_library_on_arbitrary_token_ids(spark, vocabulary, library):
    rng = random.Random(2)
    sequences = [rng.choices([*range(300), 50_256, 60_000], k=8) for _ in range(500)]
    actual = collect_dicts(
        decode(make_df(spark, zip(sequences), "token_ids array<int>"), vocabulary)
    )
    assert [row["decoded"] for row in actual] == library.decode_batch(
        sequences, skip_special_tokens=False
    )


def test_decode_skips_null_arrays_and_invalid_token_ids(spark, vocabulary):
    tokens_df = make_df(
        spark, [(None,), ([],), ([None, -1, 64],)], "token_ids array<int>"
    )
    assert [row["decoded"] for row in collect_dicts(decode(tokens_df, vocabulary))] == [
        "",
        "",
        "a",
    ]


def test_handles_nulls_duplicate_rows_and_conflicting_columns(spark, vocabulary):
    docs_df = with_conflicting_columns(texts(spark, [(None, None), (1, "a"), (1, "a")]))
    result_df = decode(encode(docs_df, vocabulary), vocabulary)
    assert_columns_preserved(result_df, "token_ids", "decoded")
    assert collect_sorted_tuples(result_df, "doc_id", "token_ids", "decoded") == [
        (None, [], ""),
        (1, [64], "a"),
        (1, [64], "a"),
    ]
    assert collect_dicts(encode_and_decode(docs_df, vocabulary)) == collect_dicts(
        result_df
    )
    assert "Exchange" not in get_formatted_plan(result_df)


def test_handles_empty_input_and_all_null_text(spark, vocabulary):
    assert decode(encode(texts(spark, []), vocabulary), vocabulary).collect() == []
    assert collect_sorted_tuples(
        encode(texts(spark, [None]), vocabulary), "token_ids"
    ) == [([],)]


def test_load_rejects_non_byte_level_model():
    with pytest.raises(ValueError, match="byte-level"):
        Vocabulary.load("word_bpe_49k.json")
