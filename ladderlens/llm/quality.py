"""Text quality scoring using a support vector machine with naive Bayes features (NBSVM).

The model follows Wang and Manning, "Baselines and Bigrams" (2012): each n-gram present in a text is weighted
by its log-count ratio between good and bad texts. The hinge loss is minimized by the dual coordinate
descent of Hsieh et al. (2008), and Platt scaling converts margins to probabilities.
"""

from __future__ import annotations

import string
from collections.abc import Sequence
from dataclasses import dataclass, replace

import numpy as np
from pyspark.sql import DataFrame

from ladderlens.llm.frames import annotate, wrap_rows, unwrap_rows
from ladderlens.llm.sampling import sample_training_data
from ladderlens.llm.texts import (
    NON_ASCII,
    TextBatch,
    build_byte_class_table,
    chained,
    mix64,
    sizes_to_offsets,
    hash_ranges,
)

_FEATURE_BITS = 20
_TOKEN_BYTES = build_byte_class_table(
    (string.ascii_letters + string.digits).encode() + NON_ASCII,
    string.punctuation.encode(),
)
_SHAPE_BYTES = bytes.maketrans(
    (string.ascii_lowercase + string.ascii_uppercase + string.digits).encode()
    + NON_ASCII,
    b"a" * 26 + b"A" * 26 + b"0" * 10 + b"a" * len(NON_ASCII),
)
_NUM_FOLDS = 3


@dataclass(frozen=True)
class QualityModel:
    """A linear model over hashed n-gram features, which are scaled by ``ratios`` and then L2-normalized."""

    ratios: np.ndarray
    weights: np.ndarray
    bias: float
    slope: float = 1.0
    intercept: float = 0.0

    def margins(self, features: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return each text's signed margin from the decision boundary, given the output of `ngram_features`."""
        scaled = self.ratios[features].astype(np.float64)
        norms = np.sqrt(np.add.reduceat(scaled * scaled, offsets[:-1]))
        return (
            np.add.reduceat(scaled * self.weights[features], offsets[:-1])
            / np.maximum(norms, 1e-9)
            + self.bias
        )

    def scores(self, texts: TextBatch) -> np.ndarray:
        """Return the probability that each text is good."""
        return _sigmoid(
            self.slope * self.margins(*ngram_features(texts)) + self.intercept
        )


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    cost: float = 1.0,
    max_rows: int = 5000,
    max_bytes: int = 20_000_000,
) -> QualityModel:
    """Train on documents whose ``label`` in ``labels`` is 1 (good) or 0 (bad). Other labels are ignored.

    The model is fitted on untruncated texts from `sample_training_data`, limited to ``max_rows`` and ``max_bytes``.
    ``cost`` is the SVM parameter C, which weighs the hinge loss against L2 regularization. With only one class,
    every text scores close to that label; with no labels, every text scores 0.5.
    """
    sample = sample_training_data(
        docs, labels.filter("label IN (0, 1)"), max_rows, max_bytes
    )
    signed_labels = np.where(sample["label"].to_numpy() == 1, 1.0, -1.0)
    feature_chunks = map(ngram_features, TextBatch.chunks(sample["text"]))
    examples = [
        example
        for features, offsets in feature_chunks
        for example in np.split(features, offsets[1:-1])
    ]
    # A model is overconfident on its training data, so the sigmoid is calibrated on out-of-fold margins.
    margins = np.zeros(len(signed_labels))
    folds = np.arange(len(signed_labels)) % _NUM_FOLDS
    for fold in range(_NUM_FOLDS):
        model = _fit(
            [examples[row] for row in np.flatnonzero(folds != fold)],
            signed_labels[folds != fold],
            cost,
        )
        for row in np.flatnonzero(folds == fold):
            (margins[row],) = model.margins(
                examples[row], sizes_to_offsets([len(examples[row])])
            )
    slope, intercept = _fit_sigmoid(margins, signed_labels > 0)
    return replace(
        _fit(examples, signed_labels, cost), slope=slope, intercept=intercept
    )


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Add a ``score`` from 0 to 1, computed over each full text. A null text is scored as an empty string.

    There is no shuffle: duplicate rows get the same score, and empty input gives empty output. A long text is
    processed in overlapping segments and needs less than ten times its size in memory.
    """
    return annotate(docs, lambda texts: {"score": model.scores(texts)}, "score double")


def filter_by_quality(
    docs: DataFrame, model: QualityModel, threshold: float
) -> DataFrame:
    """Return the rows that score at least ``threshold``, with their columns unchanged."""
    scored_df = score_quality(wrap_rows(docs).select("row", "row.text"), model)
    return unwrap_rows(scored_df.filter(scored_df["score"] >= threshold))


def ngram_features(texts: TextBatch) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct hashed n-grams in one flat array, along with the per-text offsets.

    Tokens are words and runs of punctuation. Features are token unigrams and bigrams, plus n-grams of token
    *shapes*: the character class or symbol at each end, and whether the token repeats one of the previous two.
    Shapes generalize to out-of-vocabulary words. One extra feature is the text's log-bucketed length.
    """
    text_keys = (
        np.arange(len(texts) + 1, dtype=np.min_scalar_type(len(texts) << _FEATURE_BITS))
        << _FEATURE_BITS
    )
    keys, token_counts = text_keys[:0], 0

    def pack_keys(text_indices: np.ndarray, hashes: np.ndarray) -> np.ndarray:
        return text_keys[text_indices] | (
            hashes >> np.uint64(64 - _FEATURE_BITS)
        ).astype(text_keys.dtype)

    for segment in texts.stretches(_TOKEN_BYTES, before=2, after=3):
        text_indices, *ngram_hashes = (
            values[segment.own] for values in _hash_ngrams(segment.texts)
        )
        keys = np.concatenate(
            [
                _fast_unique(keys),
                *(pack_keys(text_indices, hashes) for hashes in ngram_hashes),
            ]
        )
        token_counts += np.bincount(text_indices, minlength=len(texts))
    length_hashes = chained(np.frexp(token_counts)[1].astype(np.uint64), 1)
    keys = _fast_unique(
        np.append(keys, pack_keys(np.arange(len(texts)), length_hashes))
    )
    return (keys & (2**_FEATURE_BITS - 1)).astype(np.int32), np.searchsorted(
        keys, text_keys
    )


def log_count_ratios(
    examples: Sequence[np.ndarray], signed_labels: np.ndarray
) -> np.ndarray:
    """Return the log ratio of each feature's document frequency in good versus bad texts, or 0 if it is unseen.

    Both relative frequencies get the same additive smoothing, so rare features do not favour the minority class.
    """
    doc_counts = np.zeros((2, 2**_FEATURE_BITS), np.float32)
    for features, label in zip(examples, signed_labels, strict=True):
        doc_counts[int(label > 0)][features] += 1
    class_sizes = np.maximum(np.bincount(signed_labels > 0, minlength=2), 1).astype(
        np.float32
    )
    bad_freqs, good_freqs = doc_counts / class_sizes[:, None] + 1 / class_sizes.min()
    return np.log(good_freqs / bad_freqs)


def dual_coordinate_descent(
    examples: Sequence[np.ndarray],
    scales: np.ndarray,
    signed_labels: np.ndarray,
    cost: float,
    tolerance: float = 0.05,
) -> tuple[np.ndarray, float]:
    """Return the weights and bias that minimize the regularized hinge loss on L2-normalized examples.

    Each step optimizes one example's dual variable within ``[0, cost]``. Examples far from the margin are dropped
    from the active set (shrinking), and rechecked once the largest remaining violation is below ``tolerance``.
    """
    weights = np.zeros(len(scales), np.float32)
    bias = 0.0
    duals = np.zeros(len(signed_labels))
    active = np.arange(len(signed_labels))
    rng = np.random.default_rng(0)
    while True:
        max_violation, next_active = 0.0, []
        for row in rng.permutation(active).tolist():
            features = examples[row].astype(np.intp)
            values = scales[features]
            norm = float(values @ values) ** 0.5
            gradient = (
                signed_labels[row]
                * (float(weights[features] @ values) / (norm or 1) + bias)
                - 1
            )
            curvature = 2 if norm else 1
            step = min(max(duals[row] - gradient / curvature, 0), cost) - duals[row]
            if step:
                duals[row] += step
                weights[features] += values * float(
                    step * signed_labels[row] / (norm or 1)
                )
                bias += float(step * signed_labels[row])
                max_violation = max(max_violation, abs(step) * curvature)
            if step or abs(gradient) < tolerance:
                next_active.append(row)
        if max_violation < tolerance and len(active) == len(signed_labels):
            return weights, bias
        active = (
            np.arange(len(signed_labels))
            if max_violation < tolerance
            else np.array(next_active)
        )


def _hash_ngrams(texts: TextBatch) -> list[np.ndarray]:
    """Return per-token arrays: the text index, followed by the hash of each n-gram type starting at that token."""
    tokens = texts.tokens(_TOKEN_BYTES)
    token_hashes = hash_ranges(texts.data, tokens.starts, tokens.ends)
    byte_shapes = texts.array(_SHAPE_BYTES)
    shapes = (
        byte_shapes[tokens.starts].astype(np.uint64) * 256
        + byte_shapes[tokens.ends - 1]
    )
    shapes = shapes * 2 + (
        (token_hashes == tokens.shifted(token_hashes, -1))
        | (token_hashes == tokens.shifted(token_hashes, -2))
    )
    shape_bigrams = chained(shapes, tokens.shifted(shapes, 1))
    shape_4grams = chained(mix64(shape_bigrams), tokens.shifted(shape_bigrams, 2))
    return [
        tokens.owners,
        token_hashes,
        chained(token_hashes, tokens.shifted(token_hashes, 1)),
        shape_bigrams,
        shape_4grams,
    ]


def _fast_unique(keys: np.ndarray) -> np.ndarray:
    """Sort and deduplicate ``keys``. Several times faster than the hash-based ``np.unique``."""
    keys = np.sort(keys)
    return np.append(keys[:1], keys[1:][keys[1:] != keys[:-1]])


def _fit(
    examples: Sequence[np.ndarray], signed_labels: np.ndarray, cost: float
) -> QualityModel:
    ratios = log_count_ratios(examples, signed_labels)
    return QualityModel(
        ratios, *dual_coordinate_descent(examples, ratios, signed_labels, cost)
    )


def _fit_sigmoid(margins: np.ndarray, is_good: np.ndarray) -> tuple[float, float]:
    """Fit Platt's slope and intercept by Newton's method. Smoothed targets keep them finite on separable data."""
    targets = np.where(is_good, 1 - 1 / (is_good.sum() + 2), 1 / ((~is_good).sum() + 2))
    inputs = np.column_stack([margins, np.ones(len(margins))])
    coefs = np.zeros(2)
    ridge = np.diag([1e-2, 1e-6])
    for _ in range(50):
        probs = _sigmoid(inputs @ coefs)
        hessian = (inputs.T * probs * (1 - probs)) @ inputs + ridge
        coefs -= np.linalg.solve(hessian, inputs.T @ (probs - targets) + ridge @ coefs)
    return float(coefs[0]), float(coefs[1])


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(logits / 2)
