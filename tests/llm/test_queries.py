"""Validate corpus queries on a full dataset against SQL, brute force, the tokenizers library or held-out labels."""

import html
import os
import re
import zlib
from hashlib import sha256

import duckdb
import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from obslake.llm import queries
from tests.comparison import assert_same_rows
from tests.llm.corpora import stored_rows, write_folder
from tests.samples import collect_dicts, collect_sorted_tuples


@pytest.fixture(scope="module")
def data(data_root) -> str:
    return f"{data_root}/sf0.01"


@pytest.fixture(scope="module")
def docs(data) -> dict[int, dict]:
    return {
        row["doc_id"]: row
        for row in sorted(stored_rows(data, "documents"), key=lambda row: row["doc_id"])
    }


def assign_fold(doc_id: int, num_folds: int) -> int:
    return zlib.crc32(str(doc_id).encode()) % num_folds


def runs(words: list, length: int) -> list[tuple]:
    return list(zip(*(words[offset:] for offset in range(length))))


@pytest.mark.parametrize(
    ("query", "statement"),
    [
        (queries.near_duplicate_groups, queries.NEAR_DUPLICATE_GROUPS_SQL),
        (
            queries.documents_without_boilerplate,
            queries.DOCUMENTS_WITHOUT_BOILERPLATE_SQL,
        ),
    ],
    ids=["near duplicates", "boilerplate"],
)
def test_query_matches_reference_sql(spark, data, query, statement):
    with duckdb.connect() as connection:
        connection.read_parquet(f"{data}/documents.parquet").create_view("documents")
        assert_same_rows(query(spark, data), connection.sql(statement).to_arrow_table())


def test_predicts_held_out_languages_without_label_leakage(spark, data, docs, tmp_path):
    result = queries.document_languages(spark, data)
    rows = collect_dicts(result)
    assert sorted((row["doc_id"], row["held_out"]) for row in rows) == [
        (n, assign_fold(n, 3) == 1) for n in docs
    ]
    assert (
        np.mean(
            [
                row["lang_pred"] == docs[row["doc_id"]]["lang"]
                for row in rows
                if row["held_out"]
            ]
        )
        > 0.98
    )
    assert np.mean([row["rejected"] for row in rows]) < 0.01

    masked_docs = [
        row | {"lang": "zz"} if assign_fold(n, 3) == 1 else row
        for n, row in docs.items()
    ]
    data_dir = write_folder(tmp_path, documents=pa.Table.from_pylist(masked_docs))
    assert_same_rows(queries.document_languages(spark, data_dir), result)


def test_predicts_held_out_quality_without_label_leakage(spark, data, docs, tmp_path):
    result = queries.document_quality(spark, data)
    labels = stored_rows(data, "labels")
    predicted = dict(collect_sorted_tuples(result, "doc_id", "predicted"))
    assert collect_sorted_tuples(result, "doc_id", "held_out") == [
        (n, assign_fold(n, 4) == 2) for n in docs
    ]
    assert (
        np.mean(
            [
                predicted[row["doc_id"]] == row["quality"]
                for row in labels
                if assign_fold(row["doc_id"], 4) == 2
            ]
        )
        > 0.97
    )

    masked_labels = pa.Table.from_pylist(
        [
            row | {"quality": 0} if assign_fold(row["doc_id"], 4) == 2 else row
            for row in labels
        ]
    )
    data_dir = write_folder(
        tmp_path,
        documents=pa.Table.from_pylist(list(docs.values())),
        labels=masked_labels,
    )
    assert_same_rows(queries.document_quality(spark, data_dir), result)


def test_page_extraction_preserves_visible_characters_in_order(spark, data):
    def remove_separators(text: str) -> str:
        return re.sub(r"[\s-]", "", text)

    markup = re.compile(
        r"<(script|style|title)>.*?</\1>|<!--.*?-->|<[^>]*>?", re.DOTALL
    )
    expected = {
        row["page_id"]: remove_separators(html.unescape(markup.sub("", row["html"])))
        for row in stored_rows(data, "pages")
    }
    assert {
        row["page_id"]: remove_separators(row["text"])
        for row in collect_dicts(queries.page_texts(spark, data))
    } == expected


def test_removes_all_duplicate_fifty_word_spans(spark, data, docs):
    result = {
        row["doc_id"]: row
        for row in collect_dicts(
            queries.documents_without_repeated_passages(spark, data)
        )
    }
    first_doc_by_hash, duplicate_count = {}, 0
    for doc_id, doc in docs.items():
        removed = {
            pos
            for passage in result[doc_id]["passages"]
            for pos in range(passage["start"], passage["end"])
        }
        for start, ngram in enumerate(runs(doc["text"].split(), 50)):
            if first_doc_by_hash.setdefault(hash(ngram), doc_id) != doc_id:
                assert removed.issuperset(range(start, start + 50))
                duplicate_count += 1
        assert (
            result[doc_id]["has_repeats"]
            == bool(removed)
            == (result[doc_id]["text"] != doc["text"])
        )
    assert duplicate_count


def test_nearest_neighbours_meet_recall_target(spark, data):
    rows = stored_rows(data, "embeddings")
    ids = np.array([row["vec_id"] for row in rows])
    vectors = np.array([row["embedding"] for row in rows])
    scores = vectors @ vectors.T
    np.fill_diagonal(scores, -np.inf)
    expected = {
        (ids[n], vec_id)
        for n in np.flatnonzero(ids % 20 == 0)
        for vec_id in ids[np.argsort(-scores[n])[:20]]
    }
    result = collect_sorted_tuples(
        queries.embedding_neighbours(spark, data), "query_id", "vec_id"
    )
    assert len(result) == len(expected) and len(
        expected.intersection(result)
    ) >= 0.9 * len(expected)


def test_token_digests_match_tokenizers_library(spark, data, docs):
    tokenizer = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], queries.VOCABULARY_FILE)
    )
    expected = []
    for doc_id, doc in docs.items():
        ids = tokenizer.encode(doc["text"], add_special_tokens=False).ids
        digest_inputs = ",".join(map(str, ids)), tokenizer.decode(
            ids, skip_special_tokens=False
        )
        expected.append(
            (
                doc_id,
                len(ids),
                *(sha256(text.encode()).hexdigest() for text in digest_inputs),
            )
        )
    assert collect_sorted_tuples(queries.token_digests(spark, data)) == expected


def test_contamination_detection_matches_brute_force(spark, data, docs):
    def extract_five_grams(text: str) -> set[tuple]:
        return set(runs(re.findall(r"[^\W_]+", text.lower()), 5))

    item_ngrams = {
        row["item_id"]: extract_five_grams(row["text"])
        for row in stored_rows(data, "benchmark")
    }
    doc_ngrams = {
        doc_id: extract_five_grams(doc["text"]) for doc_id, doc in docs.items()
    }
    expected = sorted(
        (n, m)
        for n in doc_ngrams
        for m, ngrams in item_ngrams.items()
        if 100 * len(doc_ngrams[n] & ngrams) >= 80 * len(ngrams)
    )
    result = queries.contaminated_documents(spark, data)
    assert (
        expected
        and collect_sorted_tuples(result.selectExpr("doc_id", "explode(leaks.item_id)"))
        == expected
    )
    assert result.count() == len(docs)
