"""Logistic regression model for text quality, using language-agnostic features."""

import math
import operator
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

# Character classes whose relative frequencies are used as features.
CHARACTER_CLASSES = {
    "capitals": b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    "digits": b"0123456789",
    "stops": b".,;:?",
    "exclamations": b"!",
    "separators": b"|/\\>",
    "symbols": b"#$%&*+<=@^_~[]{}",
    "spaces": b" \t",
    "line_breaks": b"\n",
}
FEATURES = [
    *CHARACTER_CLASSES,
    "stutters",
    "repeated_phrases",
    "repeated_lines",
    "length",
]

# Added to the ratio denominators so that short texts do not produce extreme values.
SMOOTHING_WORDS = 5
SMOOTHING_BYTES = 30

NEWTON_STEPS = 50

_BYTE_CLASS_MASKS = np.array(
    [[b in chars for b in range(256)] for chars in CHARACTER_CLASSES.values()]
)


def extract_features(text: bytes) -> list[float]:
    """Compute the feature vector of a text, in :data:`FEATURES` order."""
    class_counts = _BYTE_CLASS_MASKS @ np.bincount(
        np.frombuffer(text, np.uint8), minlength=256
    )
    words = text.split()
    lines = [line for line in text.split(b"\n") if line.strip()]
    consecutive_repeats = sum(map(operator.eq, words, words[1:]))
    repeated_ngrams = len(words[3:]) - len(
        set(zip(words, words[1:], words[2:], words[3:]))
    )
    duplicate_line_bytes = sum(map(len, lines)) - sum(map(len, set(lines)))
    ratios = [
        *class_counts / (len(text) + SMOOTHING_BYTES),
        consecutive_repeats / (len(words) + SMOOTHING_WORDS),
        repeated_ngrams / (len(words) + SMOOTHING_WORDS),
        duplicate_line_bytes / (len(text) + SMOOTHING_BYTES),
    ]
    return [*ratios, math.log1p(len(words)) / 10]


@dataclass(frozen=True)
class QualityModel:
    """Linear model of the log-likelihood ratio of good versus low-quality text."""

    weights: tuple[float, ...]
    bias: float
    prior_log_odds: float
    """Log-odds of a good document in the training data."""

    @classmethod
    def fit(
        cls, features: np.ndarray, labels: np.ndarray, ridge: float = 0.002
    ) -> "QualityModel":
        """Fit the model with Newton's method, given labels between 0 and 1.

        One pseudo-observation per class is added at the feature mean. This keeps the fit finite
        when a class is missing and yields a neutral model when the training set is empty.
        """
        features = features.reshape(-1, len(FEATURES))
        mean = features.mean(axis=0) if len(features) else np.zeros(len(FEATURES))
        design = np.vstack([features, mean, mean]) - mean
        design, labels = np.c_[design, np.ones(len(design))], np.r_[labels, 0, 1]
        penalty = np.r_[np.full(len(FEATURES), ridge), 0]

        def loss(theta: np.ndarray) -> float:
            logits = design @ theta
            return (
                np.logaddexp(0, logits) - labels * logits
            ).sum() + penalty @ theta**2 / 2

        theta = np.zeros(design.shape[1])
        for _ in range(NEWTON_STEPS):
            probs = (1 + np.tanh(design @ theta / 2)) / 2
            hessian = (design.T * (probs * (1 - probs))) @ design + np.diag(penalty)
            step = np.linalg.solve(
                hessian, design.T @ (probs - labels) + penalty * theta
            )
            while loss(theta - step) > loss(theta):
                step /= 2
            theta = theta - step
            if np.abs(step).max() < 1e-6:
                break
        prior_log_odds = math.log(labels.sum() / (1 - labels).sum())
        bias = theta[-1] - theta[:-1] @ mean - prior_log_odds
        return cls(tuple(theta[:-1].tolist()), float(bias), prior_log_odds)

    def evidence(self, features: Column) -> Column:
        """Return the log-likelihood ratio of the features for good versus low-quality text."""
        terms = (features[index] * weight for index, weight in enumerate(self.weights))
        return sum(terms, F.lit(self.bias))
