"""NBSVM quality classifier: a linear SVM on Naive Bayes features (Wang and Manning, ACL 2012).

Each text is represented by binary indicators of its word and symbol unigrams and bigrams. Each indicator is scaled by
the log-count ratio of the two classes, and a linear model with hinge loss is fitted by dual coordinate descent (Hsieh
et al., ICML 2008). A sigmoid fitted by cross-validation calibrates the margin to a probability (Platt scaling).
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, exp, lit

from obslake.llm.columns import map_text_batches, slices
from obslake.llm.ragged import Ragged
from obslake.llm.training import bounded_sample, aggregate_counts
from obslake.llm.words import ngrams, tokenize_words_and_symbols
from obslake.sources.scratch import staged

_NGRAM_HASH_BITS = 18
# Binary n-gram features cannot capture repetition, so a text gets one extra indicator for each of these thresholds
# that its fraction of repeated n-grams reaches.
_REPETITION_THRESHOLDS = np.linspace(0.3, 0.95, 14)
_NUM_FEATURES = (1 << _NGRAM_HASH_BITS) + len(_REPETITION_THRESHOLDS)
# Minimum document frequency. Rarer n-grams only contribute to overfitting and are ignored.
_MIN_TEXTS = 2
_FOLDS, _MAX_PASSES = 3, 1_000
# Prior for the sigmoid's slope and intercept, which dominates when there is little calibration data.
_PRIOR_SIGMOID = (3.0, 0.0)


@dataclass(frozen=True)
class QualityModel:
    """Fitted NBSVM and calibration parameters. The model has a fixed size of 4 MB."""

    ratios: np.ndarray
    weights: np.ndarray
    bias: float
    sigmoid: tuple[float, float]


def fit_quality_model(
    docs: DataFrame,
    text_col: str = "text",
    label_col: str = "quality",
    *,
    cost: float = 1.0,
    sample_texts: int = 8_000,
    sample_bytes: int = 32 << 20,
) -> QualityModel:
    """Train on rows labelled 0 or 1. Only the text and label columns are read, and null text is treated as empty.

    The log-count ratios are computed over all labelled rows. The SVM and the sigmoid are fitted on a sample capped at
    `sample_texts` texts or `sample_bytes` per class. If there are no labelled rows, every text will score 0.5.
    """
    labelled = docs.select(
        col(label_col).cast("int").alias("label"),
        coalesce(text_col, lit("")).alias("text"),
    )
    with staged(labelled.where("label IN (0, 1)")) as examples:
        counts = aggregate_counts(
            examples, _class_counts, 2 * (_NUM_FEATURES + 1)
        ).reshape(2, -1)

        def fit(sample: pa.Table) -> pa.Table:
            sample = sample.sort_by([("label", "ascending"), ("draw", "ascending")])
            texts = sample["text"].combine_chunks()
            labels = sample["label"].to_numpy()
            features = [
                row for rows in slices(texts) for row in _extract_features(texts[rows])
            ]
            weights = dual_coordinate_descent(
                features, _log_count_ratios(counts[:, :-1]), labels, cost
            )
            sample_weights = counts[labels, -1] / np.bincount(labels)[labels]
            sigmoid = _fit_sigmoid(
                _out_of_fold_margins(features, counts[:, :-1], labels, cost),
                labels,
                sample_weights,
            )
            return pa.table({"weights": [weights], "sigmoid": [sigmoid]})

        sample_df = bounded_sample(examples, sample_texts, sample_bytes)
        fitted = (
            sample_df.groupBy()
            .applyInArrow(fit, "weights array<double>, sigmoid array<double>")
            .first()
        )
    weights, sigmoid = fitted or ([0.0] * (_NUM_FEATURES + 1), _PRIOR_SIGMOID)
    return QualityModel(
        _log_count_ratios(counts[:, :-1]),
        np.array(weights[:-1]),
        weights[-1],
        tuple(sigmoid),
    )


def score_quality(
    docs: DataFrame, model: QualityModel, text_col: str = "text", threshold: float = 0.5
) -> DataFrame:
    """Add `score` (the probability of label 1) and `predicted` (1 if the score is at least `threshold`, else 0).

    Texts are never truncated, and identical texts get identical scores. A null or empty text has no n-grams, so it is
    scored from the model's bias alone.
    """
    model_bc = docs.sparkSession.sparkContext.broadcast(
        (model.ratios, model.weights, model.bias)
    )
    margin = map_text_batches(
        text_col,
        lambda texts: pa.array(_margins(_extract_features(texts), *model_bc.value)),
        "double",
    )
    slope, intercept = model.sigmoid
    score = 1 / (1 + exp(-(slope * margin + intercept)))
    return docs.withColumn("score", score).withColumn(
        "predicted", (col("score") >= threshold).cast("int")
    )


def dual_coordinate_descent(
    feature_sets: list[np.ndarray],
    ratios: np.ndarray,
    labels: np.ndarray,
    cost: float,
    tolerance: float = 0.05,
) -> np.ndarray:
    """Return the weights, with the bias appended, that minimise |w|^2 / 2 + cost * (sum of hinge losses).

    Each example is the L2-normalised vector with `ratios` at its feature indices. Each step solves exactly for one dual
    variable. After a full pass, later passes visit only the variables that changed (the active set). The solver has
    converged when no projected gradient in a full pass exceeds `tolerance`.
    """
    signs = (2.0 * labels - 1).tolist()
    norms = [float(np.linalg.norm(ratios[features])) for features in feature_sets]
    squared_ratios = ratios**2
    # Store the weights premultiplied by the ratios, so computing a margin takes one lookup per feature.
    scaled_weights = np.zeros(len(ratios))
    bias = 0.0
    duals = [0.0] * len(feature_sets)
    rng = np.random.default_rng(0)
    active_rows = range(len(feature_sets))
    for _ in range(_MAX_PASSES):
        max_gradient, updated_rows = 0.0, []
        for row in rng.permutation(active_rows).tolist():
            features, sign, norm = feature_sets[row], signs[row], norms[row] or np.inf
            gradient = sign * (scaled_weights.take(features).sum() / norm + bias) - 1
            new_dual = min(
                max(duals[row] - gradient / (2 if norms[row] else 1), 0.0), cost
            )
            if new_dual != duals[row]:
                step = (new_dual - duals[row]) * sign
                scaled_weights[features] += squared_ratios[features] * (step / norm)
                bias, duals[row], max_gradient = (
                    bias + step,
                    new_dual,
                    max(max_gradient, abs(gradient)),
                )
                updated_rows.append(row)
        if max_gradient < tolerance and len(active_rows) == len(feature_sets):
            break
        active_rows = (
            range(len(feature_sets)) if max_gradient < tolerance else updated_rows
        )
    return np.append(
        np.divide(
            scaled_weights, ratios, out=np.zeros_like(scaled_weights), where=ratios != 0
        ),
        bias,
    )


def _extract_features(texts: pa.Array) -> Ragged:
    tokens = tokenize_words_and_symbols(texts)
    hashes = tokens.followed_by(ngrams(tokens, 2))
    features = Ragged(
        (hashes.values >> (64 - _NGRAM_HASH_BITS)).astype(np.int32), hashes.offsets
    ).distinct()
    repetition_rates = (hashes.lengths - features.lengths) / np.maximum(
        hashes.lengths, 1
    )
    flags = repetition_rates[:, None] >= _REPETITION_THRESHOLDS
    return features.followed_by(
        Ragged.from_lengths(
            (1 << _NGRAM_HASH_BITS) + flags.nonzero()[1], flags.sum(axis=1)
        )
    )


def _class_counts(examples: pa.RecordBatch) -> np.ndarray:
    """Return, for each class, the document frequency of every feature followed by the number of texts."""
    features = _extract_features(examples["text"])
    class_offsets = examples["label"].to_numpy() * (_NUM_FEATURES + 1)
    indices = np.append(
        np.repeat(class_offsets, features.lengths) + features.values,
        class_offsets + _NUM_FEATURES,
    )
    return np.bincount(indices, minlength=2 * (_NUM_FEATURES + 1))


def _log_count_ratios(counts: np.ndarray) -> np.ndarray:
    """Compute log-count ratios. Smoothing scales with class size, so rare n-grams do not favour the minority class."""
    class_totals = counts.sum(axis=1, keepdims=True) + 1
    frequencies = counts / class_totals + 2 / class_totals.sum()
    return np.where(
        counts.sum(axis=0) >= _MIN_TEXTS, np.log(frequencies[1] / frequencies[0]), 0
    )


def _margins(
    features: Ragged, ratios: np.ndarray, weights: np.ndarray, bias: float
) -> np.ndarray:
    values = ratios[features.values]
    norms = np.sqrt(features.sums(values**2))
    return (
        features.sums(values * weights[features.values]) / np.where(norms > 0, norms, 1)
        + bias
    )


def _out_of_fold_margins(
    features: list[np.ndarray], counts: np.ndarray, labels: np.ndarray, cost: float
) -> np.ndarray:
    """Return each example's margin under a model trained with its fold held out."""
    margins = np.zeros(len(features))
    folds = np.arange(len(features)) % _FOLDS
    for fold in np.unique(folds):
        val_rows, train_rows = np.flatnonzero(folds == fold), np.flatnonzero(
            folds != fold
        )
        train_counts = counts.copy()
        for row in val_rows:
            train_counts[labels[row], features[row]] -= 1
        ratios = _log_count_ratios(train_counts)
        weights = dual_coordinate_descent(
            [features[i] for i in train_rows], ratios, labels[train_rows], cost
        )
        val_features = Ragged.from_lengths(
            np.concatenate(features[fold::_FOLDS]), [len(features[i]) for i in val_rows]
        )
        margins[val_rows] = _margins(val_features, ratios, weights[:-1], weights[-1])
    return margins


def _fit_sigmoid(
    margins: np.ndarray, labels: np.ndarray, sample_weights: np.ndarray
) -> np.ndarray:
    """Fit a weighted logistic regression of the label on the margin using Newton's method."""
    inputs = np.stack([margins, np.ones_like(margins)])
    # Initialise at zero, where the curvature is greatest, so the Newton steps do not overshoot.
    params = np.zeros(2)
    for _ in range(50):
        probs = 1 / (1 + np.exp(-params @ inputs))
        gradient = (
            inputs @ (sample_weights * (probs - labels)) + params - _PRIOR_SIGMOID
        )
        hessian = (inputs * (sample_weights * probs * (1 - probs))) @ inputs.T + np.eye(
            2
        )
        params -= np.linalg.solve(hessian, gradient)
    return params
