"""Tests for the quality classifier. The low-quality texts are synthetic."""

import random

import numpy as np
import pytest

from obslake.llm.quality import (
    dual_coordinate_descent,
    fit_quality_model,
    score_quality,
)
from tests.llm.corpora import (
    assert_columns_preserved,
    generate_text,
    texts,
    with_conflicting_columns,
)
from tests.samples import collect_dicts, make_df, collect_sorted_tuples, values


def generate_examples(seed: int, count: int) -> list[tuple[str, int]]:
    rng = random.Random(seed)
    corruptions = [
        lambda text: text.replace(" ", " | "),
        lambda text: text.upper(),
        lambda text: f"{text[:30]}\n" * 40,
    ]
    positives = [(generate_text(rng, rng.randint(10, 120)), 1) for _ in range(count)]
    return positives + [
        (rng.choice(corruptions)(generate_text(rng, rng.randint(10, 120))), 0)
        for _ in range(count // 2)
    ]


def make_labelled_df(spark, rows):
    return make_df(spark, rows, "text string, quality int")


@pytest.fixture(scope="module")
def model(spark):
    edge_cases = [(None, 0), ("", 1), ("unlabelled", None), ("mislabelled", 7)]
    return fit_quality_model(
        with_conflicting_columns(
            make_labelled_df(spark, generate_examples(0, 300) + edge_cases)
        ),
        sample_texts=200,
    )


def test_classifies_held_out_texts_accurately(spark, model):
    result = collect_dicts(
        score_quality(
            make_labelled_df(spark, generate_examples(1, 200)), model, threshold=0.7
        )
    )
    assert np.mean([row["predicted"] == row["quality"] for row in result]) > 0.97
    assert all(
        0 <= row["score"] <= 1 and row["predicted"] == (row["score"] >= 0.7)
        for row in result
    )


def test_dual_coordinate_descent_minimizes_regularized_hinge_loss():
    rng = np.random.default_rng(0)
    ratios = rng.normal(size=12)
    feature_mask = rng.random((80, 12)) < 0.3
    labels = (feature_mask @ ratios + rng.normal(size=80) > 0).astype(int)
    vectors = (
        feature_mask
        * ratios
        / np.maximum(
            np.linalg.norm(feature_mask * ratios, axis=1, keepdims=True), 1e-12
        )
    )
    signed = (2 * labels - 1)[:, None] * np.column_stack([vectors, np.ones(80)])

    def objective(weights: np.ndarray) -> float:
        return weights @ weights / 2 + np.maximum(1 - signed @ weights, 0).sum()

    duals = np.zeros(80)
    for _ in range(20_000):
        duals = (duals + (1 - signed @ (duals @ signed)) / 160).clip(0, 1)
    fitted = dual_coordinate_descent(
        [np.flatnonzero(row) for row in feature_mask],
        ratios,
        labels,
        1.0,
        tolerance=1e-4,
    )
    assert objective(fitted) == pytest.approx(objective(duals @ signed), rel=1e-3)


def test_detects_low_quality_content_at_end_of_long_text(spark, model):
    rng = random.Random(2)
    prefix = generate_text(rng, 60) + " " * 3_000_000
    clean, corrupted = collect_dicts(
        score_quality(
            texts(spark, [prefix, prefix + generate_text(rng, 2_000).upper()]), model
        )
    )
    assert (clean["predicted"], corrupted["predicted"]) == (1, 0)


def test_null_and_blank_texts_score_equally_with_conflicting_columns(spark, model):
    result = score_quality(
        with_conflicting_columns(
            texts(spark, [(None, None), (1, ""), (1, ""), (2, " \n")])
        ),
        model,
    )
    assert_columns_preserved(result, "score", "predicted")
    scores = values(result, "score")
    assert scores == scores[:1] * 4 and 0 < scores[0] < 1


def test_untrained_model_scores_at_threshold_and_empty_input_returns_no_rows(
    spark, model
):
    untrained = fit_quality_model(make_labelled_df(spark, []))
    assert collect_sorted_tuples(
        score_quality(texts(spark, ["kaki"]), untrained), "score", "predicted"
    ) == [(0.5, 1)]
    assert score_quality(texts(spark, []), model).collect() == []


def test_single_class_model_always_predicts_that_class(spark):
    single_class_model = fit_quality_model(
        make_labelled_df(
            spark, [row for row in generate_examples(3, 40) if row[1] == 0]
        )
    )
    assert values(
        score_quality(texts(spark, ["kaki mono", ""]), single_class_model), "predicted"
    ) == [0, 0]
