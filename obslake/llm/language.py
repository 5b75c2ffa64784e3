"""Language identification with a nearest-centroid classifier.

Each text is represented as an L2-normalised TF-IDF vector of letter 1-, 2- and 3-grams. Spherical k-means fits several
centroids per language, and the centroid with the highest cosine similarity determines the prediction. A text is
rejected if it scores far below training texts of the same language and size.
"""

import unicodedata
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, length

from obslake.llm.columns import (
    SLICE_BYTES,
    map_text_batches,
    record,
    slices,
    expand_struct,
)
from obslake.llm.training import bounded_sample, aggregate_counts

UNDETERMINED = "und"

_FEATURE_BITS = 16
_NUM_FEATURES = 1 << _FEATURE_BITS
# Keep batches small, since counts are stored in a dense texts x n-grams matrix.
_TEXT_BATCH_SIZE = 64


@dataclass(frozen=True)
class LanguageModel:
    """A fitted language classifier. Size depends only on the language and centroid counts: 256 kB per centroid."""

    languages: list[str]
    idf: np.ndarray
    centroids: np.ndarray  # features x centroids
    centroid_languages: np.ndarray
    least_scores: np.ndarray  # rejection thresholds, languages x size classes


def fit_language_model(
    docs: DataFrame,
    text_col: str = "text",
    lang_col: str = "lang",
    *,
    centroids: int = 4,
    sample_texts: int = 1_000,
    sample_bytes: int = 32 << 20,
    rejection_ratio: float = 0.4,
) -> LanguageModel:
    """Fit a model on rows with a language label and at least one letter in the text. No other columns are read.

    Document frequencies and baseline scores use all such rows. Only clustering uses a sample, capped at
    `sample_texts` texts or `sample_bytes` per language. The rejection threshold is `rejection_ratio` times the mean
    cosine similarity of training texts with the same language and size.
    """
    examples = docs.select(
        col(lang_col).cast("string").alias("label"), col(text_col).alias("text")
    )
    examples = examples.where(col("label").isNotNull() & col("text").rlike(r"\p{L}"))

    counts = aggregate_counts(
        examples, _document_frequencies, _NUM_FEATURES + 1, _TEXT_BATCH_SIZE
    )
    idf = (np.log((1 + counts[-1]) / (1 + counts[:-1])) + 1).astype(np.float32)

    def fit_centroids(sample: pa.Table) -> pa.Table:
        centres = _cluster_texts(
            sample.sort_by("draw")["text"].combine_chunks(), idf, centroids
        )
        return pa.table(
            {
                "label": pa.repeat(sample["label"][0], len(centres)),
                "centroid": list(centres),
            }
        )

    sample = bounded_sample(examples, sample_texts, sample_bytes)
    fitted = (
        sample.groupBy("label")
        .applyInArrow(fit_centroids, "label string, centroid array<float>")
        .toArrow()
    )
    fitted = fitted.sort_by("label")
    languages, lang_indices = np.unique(
        np.array(fitted["label"].to_pylist(), object), return_inverse=True
    )
    matrix = (
        fitted["centroid"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, _NUM_FEATURES)
        .T.copy()
    )
    model = LanguageModel(
        languages.tolist(),
        idf,
        matrix,
        lang_indices,
        np.zeros((len(languages), _FEATURE_BITS + 1)),
    )
    return replace(
        model, least_scores=rejection_ratio * _compute_baseline_scores(examples, model)
    )


def identify_languages(
    docs: DataFrame, model: LanguageModel, text_col: str = "text"
) -> DataFrame:
    """Add `lang_pred`, `score` (nearest-centroid cosine similarity, 0 to 1), `rejected` and `n_grams` (distinct count).

    Texts are never truncated. Null texts and texts without letters are labelled 'und', score 0 and are rejected. All
    others get the nearest language even when rejected, with ties broken by language sort order. A model with no
    languages labels every text 'und' and rejects only texts without letters.
    """
    return expand_struct(
        docs, _build_prediction_column(docs.sparkSession, model, text_col)
    )


def _build_prediction_column(
    spark: SparkSession, model: LanguageModel, text_col: str
) -> Column:
    broadcast_model = spark.sparkContext.broadcast(vars(model))

    def predict(texts: pa.Array) -> pa.Array:
        local_model = LanguageModel(**broadcast_model.value)
        features, counts = _count_ngrams(texts)
        num_ngrams = np.count_nonzero(counts, axis=1)
        lang_indices = np.full(len(texts), -1)
        scores = np.zeros(len(texts))
        rejected = num_ngrams == 0
        if local_model.languages:
            # Round off floating-point noise from the summation order, which depends on the other texts in the batch.
            cosines = (
                _tfidf_vectors(counts, local_model.idf[features])
                @ local_model.centroids[features]
            ).round(9)
            lang_indices = np.where(
                num_ngrams > 0,
                local_model.centroid_languages[cosines.argmax(axis=1)],
                -1,
            )
            scores = cosines.max(axis=1).clip(0, 1)
            rejected |= (
                scores
                < local_model.least_scores[
                    lang_indices, np.log2(np.maximum(num_ngrams, 1)).astype(int)
                ]
            )
        labels = pa.array(
            np.array([*local_model.languages, UNDETERMINED], object)[lang_indices],
            pa.string(),
        )
        return record(
            lang_pred=labels, score=scores, rejected=rejected, n_grams=num_ngrams
        )

    schema = "lang_pred string, score double, rejected boolean, n_grams bigint"
    return map_text_batches(text_col, predict, schema, _TEXT_BATCH_SIZE)


def _compute_baseline_scores(examples: DataFrame, model: LanguageModel) -> np.ndarray:
    """Return the mean score of correctly classified examples by language and size class (log2 of the n-gram count)."""
    correct_predictions = identify_languages(examples, model).where(
        "lang_pred = label AND n_grams > 0"
    )
    size_class = (length(F.bin("n_grams")) - 1).alias("size_class")
    # Aggregate as decimals so the result does not depend on row order.
    mean_score = avg(col("score").cast("decimal(7, 6)")).cast("double")
    means = correct_predictions.groupBy("label", size_class).agg(mean_score).collect()

    baselines = np.zeros_like(model.least_scores)
    size_classes = np.arange(baselines.shape[1])
    for i, language in enumerate(model.languages):
        if observed := sorted(
            (size, mean) for label, size, mean in means if label == language
        ):
            sizes, scores = zip(*observed)
            # Below the smallest observed size, cosine similarity scales with the square root of the n-gram count.
            baselines[i] = np.interp(size_classes, sizes, scores) * 2.0 ** (
                np.minimum(size_classes - sizes[0], 0) / 2
            )
    return baselines


def _word_characters(text: str) -> np.ndarray:
    """Return the text's code points, zeroing all but letters and combining marks that directly follow a letter."""
    code_points = np.frombuffer(text.encode("utf-32-le"), np.uint32)
    categories = np.zeros(code_points.max() + 1, np.uint8)
    for code_point in np.flatnonzero(np.bincount(code_points)).tolist():
        categories[code_point] = ord(unicodedata.category(chr(code_point))[0])
    categories = categories[code_points]
    is_word_char = categories == ord("L")
    is_word_char[1:] |= (categories[1:] == ord("M")) & is_word_char[:-1]
    return code_points * is_word_char


def _hash_ngrams(code_points: np.ndarray) -> np.ndarray:
    """Hash each word character's unigram, left bigram and centred trigram. The array's endpoints are context only."""
    is_word_char = code_points[1:-1] > 0
    unigrams = code_points[1:-1][is_word_char] * 0x9E3779B1
    bigrams = (
        (unigrams ^ (unigrams >> 15)) + code_points[:-2][is_word_char]
    ) * 0x85EBCA6B
    trigrams = (
        (bigrams ^ (bigrams >> 13)) + code_points[2:][is_word_char]
    ) * 0xC2B2AE35
    return (np.stack([unigrams, bigrams, trigrams]) >> (32 - _FEATURE_BITS)).astype(
        np.uint16
    )


def _count_ngrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashed n-grams present in the batch and their counts per text. N-grams never span two words."""
    lowered = [text.lower() for text in texts.to_pylist()]
    code_points = _word_characters(f" {' '.join(lowered)} ")
    text_indices = np.repeat(
        np.arange(len(texts), dtype=np.int16), [len(text) + 1 for text in lowered]
    )

    # Process long texts in chunks to limit the memory used by intermediate arrays.
    hashed_chunks = []
    is_present = np.zeros(_NUM_FEATURES, bool)
    for start in range(0, len(code_points) - 2, SLICE_BYTES):
        chunk = code_points[start : start + SLICE_BYTES + 2]
        hashed_chunks.append(
            (
                ngrams := _hash_ngrams(chunk),
                text_indices[start : start + len(chunk) - 2][chunk[1:-1] > 0],
            )
        )
        is_present[ngrams.astype(np.intp)] = True

    features = np.flatnonzero(is_present)
    columns = np.cumsum(is_present) - 1
    counts = np.zeros(len(texts) * len(features), np.int64)
    for ngrams, rows in hashed_chunks:
        flat_indices = columns.take(ngrams) + rows.astype(np.intp) * len(features)
        counts += np.bincount(flat_indices.ravel(), minlength=len(counts))
    return features, counts.reshape(len(texts), len(features))


def _document_frequencies(examples: pa.RecordBatch) -> np.ndarray:
    """Return the document frequency of each n-gram, with the total document count as the last element."""
    features, counts = _count_ngrams(examples["text"])
    frequencies = np.zeros(_NUM_FEATURES + 1, np.int64)
    frequencies[features], frequencies[-1] = np.count_nonzero(counts, axis=0), len(
        examples
    )
    return frequencies


def _tfidf_vectors(counts: np.ndarray, idf: np.ndarray) -> np.ndarray:
    return _l2_normalise(np.sqrt(counts) * idf)


def _l2_normalise(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-12)


def _cluster_texts(
    texts: pa.Array, idf: np.ndarray, num_clusters: int, max_iterations: int = 25
) -> np.ndarray:
    """Fit up to `num_clusters` centroids with spherical k-means, initialised from the first texts."""
    batches = [
        (rows, *_count_ngrams(texts[rows])) for rows in slices(texts, _TEXT_BATCH_SIZE)
    ]
    active_features = np.unique(
        np.concatenate([features for _, features, _ in batches])
    )
    vectors = np.zeros((len(texts), len(active_features)), np.float32)
    for rows, features, counts in batches:
        vectors[rows, np.searchsorted(active_features, features)] = _tfidf_vectors(
            counts, idf[features]
        )

    centres, labels = vectors[:num_clusters], None
    for _ in range(max_iterations):
        previous_labels, labels = labels, (vectors @ centres.T).argmax(axis=1)
        if np.array_equal(previous_labels, labels):
            break
        centres = _l2_normalise(
            np.stack(
                [vectors[labels == label].sum(axis=0) for label in np.unique(labels)]
            )
        )

    centroids = np.zeros((len(centres), _NUM_FEATURES), np.float32)
    centroids[:, active_features] = centres
    return centroids
