import random

import pytest
from pyspark.sql import DataFrame

import corpus_pipeline
from obslake.llm import bpe
from obslake.llm.queries import VOCABULARY_FILE
from tests.llm.corpora import (
    DOCUMENT_SCHEMA,
    apply_random_edits,
    generate_text,
    with_conflicting_columns,
    write_folder,
)
from tests.samples import make_df, collect_sorted_tuples, values

RNG = random.Random(0)
ITEM, FOOTER, STORY, LONG = (
    generate_text(RNG, num_words) for num_words in (30, 60, 200, 150_000)
)
STAGES = dict(corpus_pipeline.STAGES)


def documents(spark, rows) -> DataFrame:
    return make_df(spark, [(*row, len(row[1] or "")) for row in rows], DOCUMENT_SCHEMA)


def benchmark(spark) -> DataFrame:
    return make_df(spark, [(1, ITEM)], "item_id bigint, text string")


def test_each_stage_consumes_previous_stage_output(spark, tmp_path):
    clean_texts = {
        doc_id: generate_text(RNG, 40, "aa" if doc_id % 2 else "bb")
        for doc_id in range(24)
    }
    rows = [
        (n, *((f"{text}\n{FOOTER}", "aa") if n % 2 else (text, "bb")), f"site{n}")
        for n, text in clean_texts.items()
    ]
    unlabelled_texts = {
        30: generate_text(RNG, 50, "dd"),
        31: "12345",
        32: FOOTER,
        33: STORY,
        # Becomes a near duplicate only after its footer is removed.
        34: f"{apply_random_edits(RNG, STORY, 1)}\n{FOOTER}",
        35: f"{generate_text(RNG, 300)} {ITEM} {generate_text(RNG, 300)}",
    }
    rows += [(doc_id, text, None, "site0") for doc_id, text in unlabelled_texts.items()]
    data_dir = write_folder(
        tmp_path, documents=documents(spark, rows), benchmark=benchmark(spark)
    )

    result = bpe.decode(
        corpus_pipeline.run(spark, data_dir), bpe.Vocabulary.load(VOCABULARY_FILE)
    )
    expected = [
        (n, text, len(text), "aa" if n % 2 else "bb", True)
        for n, text in (clean_texts | {33: STORY}).items()
    ]
    assert (
        collect_sorted_tuples(
            result, "doc_id", "decoded", "n_chars", "lang", "is_lossless"
        )
        == expected
    )


@pytest.mark.parametrize(
    ("name", "kept"),
    [
        ("language_id", [None, 3, 3, 4, 5]),
        ("line_dedup", [None, None, 1, 2, 3, 3, 4, 5]),
        ("near_dedup", [None, None, 1, 2, 3, 5]),
        ("decontamination", [None, None, 1, 2, 3, 3, 4]),
        ("bpe", [None, None, 1, 2, 3, 3, 4, 5]),
    ],
)
def test_stage_handles_edge_case_rows_conflicting_columns_and_empty_input(
    spark, tmp_path, name, kept
):
    data_dir = write_folder(tmp_path, benchmark=benchmark(spark))
    rows = [
        (None, STORY, "aa", "a"),
        (1, None, "aa", "a"),
        (2, "", None, None),
        *[(3, STORY, "aa", "a")] * 2,
    ]
    rows += [(4, STORY, None, None), (5, f"{LONG} {ITEM}", "aa", "b")]
    docs = with_conflicting_columns(
        documents(spark, rows).union(make_df(spark, [{}], DOCUMENT_SCHEMA))
    )

    result = STAGES[name](spark, docs, data_dir)
    assert values(result, "doc_id") == kept
    assert name == "bpe" or result.dtypes == documents(spark, []).dtypes
    assert STAGES[name](spark, documents(spark, []), data_dir).collect() == []
