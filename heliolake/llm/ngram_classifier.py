"""Logistic regression over hashed word and character n-grams, with Platt calibration.

Features are the relative frequencies of word unigrams and bigrams and of character 2-grams and
4-grams. A text's margin is the sum of each feature family's mean weight: one lookup per n-gram.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd

from heliolake.llm.words import Words, sizes_to_offsets, sum_segments, mix64

_SLOT_BITS = 18
_CHARACTER_ORDERS = (2, 4)
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
# Number of characters hashed per chunk, regardless of text length.
_STRETCH = 2**18
_FOLDS = 3
_EPOCHS = 3
_LEARNING_RATE = 1.0


@dataclass(frozen=True)
class NgramClassifier:
    """One weight per hash slot (1 MiB in total) and the Platt scaling parameters."""

    weights: np.ndarray
    slope: float
    intercept: float

    def probabilities(self, texts: Sequence[bytes], words: Words) -> np.ndarray:
        """Return the calibrated positive-class probability of each text, given its ``words``."""
        margins = np.zeros(len(texts))
        for slots, bounds, scale in _iter_hashed_ngrams(texts, words):
            margins += sum_segments(self.weights.take(slots), bounds) * scale
        return _sigmoid(self.slope * margins + self.intercept)


def fit_classifier(texts: Sequence[bytes], targets: np.ndarray) -> NgramClassifier:
    """Fit a classifier to targets between 0 and 1. The texts should already be in random order.

    One model is trained per cross-validation fold, and the models are averaged. Calibration uses
    only out-of-fold margins.
    """
    examples = [_extract_features(text) for text in texts]
    folds = np.arange(len(texts)) % _FOLDS
    margins = np.zeros(len(texts))
    mean_weights = np.zeros(2**_SLOT_BITS, np.float32)
    mean_bias = 0.0
    for fold in range(_FOLDS):
        train_indices = np.flatnonzero(folds != fold)
        weights, bias = _fit_adagrad(
            [examples[i] for i in train_indices], targets[train_indices]
        )
        for i in np.flatnonzero(folds == fold):
            slots, values = examples[i]
            margins[i] = weights.take(slots) @ values + bias
        mean_weights += weights / _FOLDS
        mean_bias += bias / _FOLDS
    slope, intercept = _fit_platt_scaling(margins, targets)
    return NgramClassifier(mean_weights, slope, intercept + slope * mean_bias)


def _iter_hashed_ngrams(
    texts: Sequence[bytes], words: Words
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield (hash slots, text bounds, per-text scale) for each chunk of each n-gram family."""
    hashes = words.hashes()
    scale = 1 / np.maximum(words.counts, 1)
    for gram_hashes in (
        hashes,
        mix64(hashes + words.shifted(hashes, -1) * np.uint64(31)),
    ):
        yield (gram_hashes >> (64 - _SLOT_BITS)).view(np.int64), words.bounds, scale

    # Pad between texts so that no n-gram contains characters from two of them.
    padding = "\n" * (max(_CHARACTER_ORDERS) - 1)
    decoded = [text.decode(errors="replace") + padding for text in texts]
    joined = "".join([padding, *decoded])
    bounds = sizes_to_offsets([len(text) for text in decoded])
    for start in range(0, bounds[-1], _STRETCH):
        chunk = joined[start : start + len(padding) + _STRETCH]
        code_points = gram_hashes = np.frombuffer(chunk.encode("utf-32-le"), "<u4")
        size = len(chunk) - len(padding)
        chunk_bounds = np.clip(bounds - start, 0, size)
        for order in range(2, max(_CHARACTER_ORDERS) + 1):
            gram_hashes = gram_hashes[:-1] * _HASH_MULTIPLIER + code_points[order - 1 :]
            if order in _CHARACTER_ORDERS:
                yield gram_hashes[-size:] * _HASH_MULTIPLIER >> (
                    32 - _SLOT_BITS
                ), chunk_bounds, 1 / np.diff(bounds)


def _extract_features(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Return a sparse feature vector as (hash slots, relative frequencies)."""
    slot_chunks, _, scales = zip(*_iter_hashed_ngrams([text], Words([text])))
    codes, unique_slots = pd.factorize(np.concatenate(slot_chunks, dtype=np.int32))
    values = np.bincount(
        codes, np.repeat(scales, [len(chunk) for chunk in slot_chunks])
    )
    return unique_slots, values.astype(np.float32)


def _fit_adagrad(
    examples: Sequence[tuple[np.ndarray, np.ndarray]], targets: np.ndarray
) -> tuple[np.ndarray, float]:
    """Fit the weights with AdaGrad, holding the bias fixed at the log odds of the labels."""
    bias = float(np.log((targets.sum() + 1) / ((1 - targets).sum() + 1)))
    weights = np.zeros(2**_SLOT_BITS, np.float32)
    # A nonzero initial accumulator damps updates for n-grams that occur in only a few texts.
    grad_sq_sums = np.full(2**_SLOT_BITS, 1e-4, np.float32)
    for _ in range(_EPOCHS):
        for (slots_int32, values), target in zip(examples, targets):
            slots = slots_int32.astype(np.intp)
            active_weights = weights[slots]
            gradient = float(_sigmoid(active_weights @ values + bias) - target) * values
            grad_sq_sums[slots] = updated_sums = grad_sq_sums[slots] + gradient**2
            weights[slots] = active_weights - _LEARNING_RATE * gradient / np.sqrt(
                updated_sums
            )
    return weights, bias


def _fit_platt_scaling(margins: np.ndarray, targets: np.ndarray) -> tuple[float, float]:
    """Fit the sigmoid's slope and intercept by Newton's method, L2-regularized towards (1, 0)."""
    n_pos, n_neg = targets.sum(), (1 - targets).sum()
    smoothed_targets = targets * (n_pos + 1) / (n_pos + 2) + (1 - targets) / (n_neg + 2)
    inputs = np.column_stack([margins, np.ones(len(margins))])
    prior, params = np.array([1.0, 0.0]), np.zeros(2)
    for _ in range(50):
        predicted = _sigmoid(inputs @ params)
        hessian = (inputs.T * predicted * (1 - predicted)) @ inputs + np.eye(2)
        params -= np.linalg.solve(
            hessian, inputs.T @ (predicted - smoothed_targets) + params - prior
        )
    return float(params[0]), float(params[1])


def _sigmoid(margins: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(margins / 2)
