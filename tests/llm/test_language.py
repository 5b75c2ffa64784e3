import random

import numpy as np
import pytest

from obslake.llm.language import fit_language_model, identify_languages
from tests.llm.corpora import (
    assert_columns_preserved,
    generate_text,
    texts,
    with_conflicting_columns,
)
from tests.samples import collect_dicts, make_df, collect_sorted_tuples

KNOWN_LANGUAGES = ["aa", "bb", "cc"]


def make_labelled_df(spark, rows):
    return make_df(spark, rows, "text string, lang string")


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(0)
    rows = [
        (generate_text(rng, rng.randint(3, 200), language), language)
        for language in KNOWN_LANGUAGES
        for _ in range(40)
    ]
    invalid_rows = [
        (None, "zz"),
        ("12 + 3", "zz"),
        (generate_text(rng, 50, "dd"), None),
    ]
    return fit_language_model(
        with_conflicting_columns(
            make_labelled_df(spark, rows + rows[:1] * 60 + invalid_rows)
        )
    )


def test_each_language_has_multiple_unit_norm_centroids(model):
    assert model.languages == KNOWN_LANGUAGES
    assert all(2 <= count <= 4 for count in np.bincount(model.centroid_languages))
    assert np.allclose(np.linalg.norm(model.centroids, axis=0), 1, atol=1e-4)


def test_held_out_texts_of_any_length_are_identified_and_accepted(spark, model):
    rng = random.Random(1)
    rows = [
        (generate_text(rng, num_words, language), language)
        for language in KNOWN_LANGUAGES
        for num_words in (2, 5, 20, 400) * 10
    ]
    predictions = collect_dicts(
        identify_languages(make_labelled_df(spark, rows), model)
    )
    assert [
        row for row in predictions if row["lang_pred"] != row["lang"] or row["rejected"]
    ] == []
    assert all(0 < row["score"] <= 1 for row in predictions)


def test_out_of_distribution_text_is_rejected_but_assigned_nearest_language(
    spark, model
):
    unknown_texts = [
        generate_text(random.Random(2), 80, "dd"),
        "wxy jdw xxjy dwjx yyd wjwd",
    ]
    predictions = collect_dicts(identify_languages(texts(spark, unknown_texts), model))
    assert all(
        row["rejected"] and row["lang_pred"] in KNOWN_LANGUAGES for row in predictions
    )


def test_identifies_language_with_two_scripts(spark):
    rng = random.Random(3)
    rows = [
        (generate_text(rng, 60, script), language)
        for script, language in [("aa", "x"), ("dd", "x"), ("bb", "y")] * 15
    ]
    model = fit_language_model(make_labelled_df(spark, rows))
    predictions = collect_dicts(
        identify_languages(
            texts(spark, [generate_text(rng, 60, "aa"), generate_text(rng, 60, "dd")]),
            model,
        )
    )
    assert all(row["lang_pred"] == "x" and row["score"] > 0.8 for row in predictions)


def test_texts_without_letters_are_undetermined(spark, model):
    result_df = identify_languages(
        texts(spark, [None, "", " \n", "12 + 3 = 15!", "\N{COMBINING ACUTE ACCENT}½"]),
        model,
    )
    assert set(collect_sorted_tuples(result_df, "lang_pred", "score", "rejected")) == {
        ("und", 0.0, True)
    }


def test_very_long_text_is_classified_without_truncation(spark, model):
    rng = random.Random(4)
    text = f"{generate_text(rng, 20_000, 'aa')} {generate_text(rng, 300_000, 'cc')}"
    assert collect_sorted_tuples(
        identify_languages(texts(spark, [text]), model), "lang_pred"
    ) == [("cc",)]


def test_language_ties_are_broken_alphabetically(spark):
    model = fit_language_model(
        make_labelled_df(spark, [("kaki mono", "y"), ("kaki mono", "x")])
    )
    assert collect_sorted_tuples(
        identify_languages(texts(spark, ["kaki", "漢"]), model), "lang_pred"
    ) == [("x",), ("x",)]


def test_handles_duplicate_rows_null_ids_and_conflicting_columns(spark, model):
    docs_df = texts(spark, [(None, "Kaki mono"), *[(1, "KAKI, mono!")] * 2])
    result_df = identify_languages(with_conflicting_columns(docs_df), model)
    assert_columns_preserved(result_df, "lang_pred", "score", "rejected", "n_grams")
    predictions = collect_sorted_tuples(result_df, "lang_pred", "score")
    assert predictions == predictions[:1] * 3


def test_handles_empty_input_and_empty_training_set(spark, model):
    assert identify_languages(texts(spark, []), model).collect() == []
    result_df = identify_languages(
        texts(spark, ["kaki", None]), fit_language_model(make_labelled_df(spark, []))
    )
    assert collect_sorted_tuples(result_df, "doc_id", "lang_pred", "rejected") == [
        (0, "und", False),
        (1, "und", True),
    ]
