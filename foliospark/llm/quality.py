"""Quality classification using regularized quadratic discriminant analysis on document statistics.

Each class is modeled as a Gaussian over the statistics. Its covariance is shrunk towards the pooled
covariance and a scaled identity matrix, following Friedman, "Regularized discriminant analysis"
(JASA 1989). Moments are summed over all labeled documents, so fitting takes a single aggregation
and no sampling.
"""

from dataclasses import dataclass
from itertools import combinations_with_replacement

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from foliospark.llm import arrays
from foliospark.llm.frames import select_id_and_text, or_empty

# Byte classes whose proportions are used as features. All other bytes count as lowercase letters.
BYTE_CLASSES = {
    "capitals": b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    "digits": b"0123456789",
    "punctuation": b".,;:?'\"()-",
    "symbols": b"!#$%&*+/<=>@[\\]^_`{|}~",
    "line_breaks": b"\n",
}
WORD_STATISTICS = (
    "words",
    "word_length",
    "short_words",
    "doubled_words",
    "commonest_word",
    "repeated_words",
    "repeated_word_pairs",
)
STATISTICS = (*BYTE_CLASSES, *WORD_STATISTICS)
SHORT_WORD_BYTES = 3

# Statistics of short texts are noisy, so smooth every text with pseudo-counts from typical prose.
PRIOR_WORDS = 50
PRIOR_WORD_BYTES = 5
PRIOR_SHARES = {
    "capitals": 0.02,
    "punctuation": 0.03,
    "line_breaks": 0.005,
    "short_words": 0.4,
}

# Keeps a covariance invertible when its class has one document or a constant statistic.
VARIANCE_FLOOR = 1e-3


@dataclass(frozen=True)
class ClassDensity:
    """A prior-weighted Gaussian; `whitener` is the inverse Cholesky factor of its covariance."""

    mean: np.ndarray
    whitener: np.ndarray
    log_prior: float

    def log_density(self, features: np.ndarray) -> np.ndarray:
        whitened = np.einsum("ij,nj->ni", self.whitener, features - self.mean)
        squared_mahalanobis = np.square(whitened).sum(axis=1)
        return (
            self.log_prior
            + np.log(np.diag(self.whitener)).sum()
            - squared_mahalanobis / 2
        )


@dataclass(frozen=True)
class QualityModel:
    poor: ClassDensity
    good: ClassDensity

    def score(self, text: Column | str) -> Column:
        """Return the probability of good quality from the full text alone; null counts as empty."""

        def predict_proba(texts: pa.Array) -> pa.Array:
            features = compute_text_statistics(texts)
            log_odds = self.good.log_density(features) - self.poor.log_density(features)
            return pa.array(np.exp(-np.logaddexp(0, -log_odds)))

        # Mark as nondeterministic so Spark does not re-evaluate the UDF when filtering on the score.
        return F.arrow_udf(predict_proba, "double").asNondeterministic()(or_empty(text))


def fit_quality_model(
    docs: DataFrame, labels: DataFrame, pooling: float = 0.1, sphering: float = 0.2
) -> QualityModel:
    """Fit the classifier on all documents labeled 0 or 1 in `labels` (`doc_id`, `quality`).

    `pooling` and `sphering` control how far each class covariance is shrunk towards the pooled
    covariance and a scaled identity matrix, respectively.

    Null IDs and other label values are ignored. Labels are deduplicated but documents are not, and
    a document with both labels contributes to both classes. If either class is empty, every text
    scores the smoothed proportion of good labels, or 0.5 if there are no labeled documents.
    """
    if not (0 <= pooling <= 1 and 0 <= sphering <= 1):
        raise ValueError("pooling and sphering must lie between 0 and 1")
    moments = _class_moments(docs, labels)
    counts = moments[:, 0, 0]
    identity = np.eye(len(STATISTICS))
    log_priors = np.log((counts + 1) / (counts.sum() + 2))
    if not counts.all():
        return QualityModel(
            *[
                ClassDensity(identity[0], identity, log_prior)
                for log_prior in log_priors
            ]
        )

    scale = np.sqrt(
        np.maximum(np.diag(_covariance(moments.sum(axis=0))), 0) + VARIANCE_FLOOR
    )
    scale_matrix = np.outer(scale, scale)
    covariances = np.array(
        [_covariance(class_moments) / scale_matrix for class_moments in moments]
    )
    pooled_cov = np.average(covariances, axis=0, weights=counts)

    def fit_class_density(label: int) -> ClassDensity:
        blended_cov = (1 - pooling) * covariances[label] + pooling * pooled_cov
        ridge = (sphering * np.diag(blended_cov).mean() + VARIANCE_FLOOR) * identity
        cholesky_factor = np.linalg.cholesky(
            ((1 - sphering) * blended_cov + ridge) * scale_matrix
        )
        mean = moments[label, 0, 1:] / counts[label]
        return ClassDensity(mean, np.linalg.inv(cholesky_factor), log_priors[label])

    return QualityModel(fit_class_density(0), fit_class_density(1))


def classify_quality(
    docs: DataFrame, model: QualityModel, threshold: float = 0.3
) -> DataFrame:
    """Add a quality `score` and a `predicted` label: 1 if the score meets the threshold, else 0.

    Rows are scored independently, so duplicate rows and identical texts get the same score. Null,
    empty and very long texts are all scored. Existing `score` and `predicted` columns are replaced.
    """
    scored = docs.withColumn("score", model.score("text"))
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def drop_low_quality_documents(
    docs: DataFrame, model: QualityModel, threshold: float = 0.3
) -> DataFrame:
    """Return the rows that `classify_quality` predicts as good, keeping the input schema."""
    return docs.filter(model.score("text") >= threshold)


def compute_text_statistics(texts: pa.Array) -> np.ndarray:
    """Compute one row of `STATISTICS` per text. All are language-agnostic and need no word list."""
    chunks = arrays.slice_texts(texts)
    return np.vstack(
        [
            np.column_stack(
                _compute_byte_statistics(chunk) + _compute_word_statistics(chunk)
            )
            for chunk in chunks
        ]
    )


def _compute_byte_statistics(texts: pa.Array) -> list[np.ndarray]:
    data, offsets = arrays.raw_bytes(texts)
    byte_to_class = np.zeros(256, np.uint8)
    for class_id, class_bytes in enumerate(BYTE_CLASSES.values(), start=1):
        byte_to_class[list(class_bytes)] = class_id
    class_ids = byte_to_class[data]
    positions_by_class = [
        np.flatnonzero(class_ids == class_id)
        for class_id in range(1, len(BYTE_CLASSES) + 1)
    ]
    sizes = np.diff(offsets)
    prior_size = PRIOR_WORDS * (PRIOR_WORD_BYTES + 1)
    return [
        _arcsine_smoothed_ratio(
            np.diff(np.searchsorted(positions, offsets)),
            sizes,
            PRIOR_SHARES.get(name, 0),
            prior_size,
        )
        for name, positions in zip(BYTE_CLASSES, positions_by_class)
    ]


def _compute_word_statistics(texts: pa.Array) -> list[np.ndarray]:
    words = arrays.split_words(texts)
    word_counts = words.counts()
    text_indices = words.owners()
    lengths = words.lengths()
    codes = words.codes.astype(np.int64)
    vocab_size = max(len(words.vocabulary), 1)

    def sum_per_text(
        indices: np.ndarray, weights: np.ndarray | None = None
    ) -> np.ndarray:
        return np.bincount(indices, weights, minlength=len(texts))

    text_word_keys = text_indices * vocab_size + codes
    unigram_keys, unigram_counts = _value_counts(text_word_keys)
    max_repeats = np.zeros(len(texts), np.int64)
    np.maximum.at(max_repeats, unigram_keys // vocab_size, unigram_counts - 1)
    bigram_keys, bigram_counts = _value_counts(
        (text_word_keys[:-1] * vocab_size + codes[1:])[
            text_indices[:-1] == text_indices[1:]
        ]
    )
    word_bytes = sum_per_text(text_indices, lengths) + PRIOR_WORDS * PRIOR_WORD_BYTES
    return [
        np.log(word_counts + PRIOR_WORDS),
        np.log(word_bytes / (word_counts + PRIOR_WORDS)),
        _arcsine_smoothed_ratio(
            sum_per_text(text_indices, lengths <= SHORT_WORD_BYTES),
            word_counts,
            PRIOR_SHARES["short_words"],
        ),
        _arcsine_smoothed_ratio(
            sum_per_text(text_indices[1:], text_word_keys[1:] == text_word_keys[:-1]),
            word_counts,
        ),
        _arcsine_smoothed_ratio(max_repeats, word_counts),
        _arcsine_smoothed_ratio(
            sum_per_text(unigram_keys // vocab_size, unigram_counts - 1), word_counts
        ),
        _arcsine_smoothed_ratio(
            sum_per_text(bigram_keys // vocab_size**2, bigram_counts - 1), word_counts
        ),
    ]


def _value_counts(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    sorted_keys = np.sort(keys)
    boundaries = arrays.run_boundaries(sorted_keys)
    return sorted_keys[boundaries[:-1]], np.diff(boundaries)


def _arcsine_smoothed_ratio(
    counts: np.ndarray,
    totals: np.ndarray,
    prior: float = 0,
    prior_size: int = PRIOR_WORDS,
) -> np.ndarray:
    """Apply the variance-stabilizing arcsine square root transform to a smoothed proportion."""
    return np.arcsin(np.sqrt((counts + prior * prior_size) / (totals + prior_size)))


def _class_moments(docs: DataFrame, labels: DataFrame) -> np.ndarray:
    """Sum the outer product of each (1, statistics) vector with itself, grouped by label."""
    dim = len(STATISTICS) + 1

    def compute_features(texts: pa.Array) -> pa.Array:
        features = np.column_stack(
            [np.ones(len(texts)), compute_text_statistics(texts)]
        )
        return arrays.to_list_array(features.ravel(), np.full(len(texts), dim))

    valid_labels = (
        labels.filter(F.col("quality").isin(0, 1))
        .select("doc_id", "quality")
        .distinct()
    )
    upper_triangle = list(combinations_with_replacement(range(dim), 2))
    moment_sums = (
        select_id_and_text(docs)
        .select(
            "doc_id",
            F.arrow_udf(compute_features, "array<double>")("text").alias("point"),
        )
        .join(valid_labels, "doc_id")
        .groupBy(F.col("quality").cast("int"))
        .agg(*[F.expr(f"sum(point[{i}] * point[{j}])") for i, j in upper_triangle])
    )
    moments = np.zeros((2, dim, dim))
    rows, columns = np.transpose(upper_triangle)
    for label, *values in moment_sums.collect():
        moments[label, rows, columns] = moments[label, columns, rows] = values
    return moments


def _covariance(moments: np.ndarray) -> np.ndarray:
    mean = moments[0, 1:] / moments[0, 0]
    return moments[1:, 1:] / moments[0, 0] - np.outer(mean, mean)
