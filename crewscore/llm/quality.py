"""Document quality scoring with heuristic rules and a calibrated logistic regression.

The features are hashed word and character n-gram counts, normalized by text length.
Log odds are calibrated to probabilities by Platt scaling on held-out labelled rows.
"""

from collections import Counter
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from crewscore.llm.batches import Batches, to_list_array, slice_batches
from crewscore.llm.documents import with_document_key
from crewscore.llm.hashing import WordHasher, code_points, ngram_hashes
from crewscore.llm.training import (
    SampleLimits,
    descend,
    fetched,
    sample_labelled_documents,
    prior_log_odds,
    sigmoid,
)

HASH_BITS = 17
WORD_NGRAMS = (1, 2)
CHARACTER_NGRAMS = (1, 3)

# Each feature vector is scaled to this L1 norm, which keeps informative weights near 1.
_FEATURE_MASS = 100.0

_WHITE_SPACE = b" \t\n\v\f\r"
_SYMBOLS = b"#*$%&|<>"
_METRIC_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
)


@dataclass(frozen=True)
class QualityRules:
    """Inclusive quality thresholds. A document must meet all three to be kept."""

    min_words: int = 50
    max_repeat_percent: int = 50
    min_probability: float = 0.5


@dataclass(frozen=True)
class QualityTrainingConfig:
    """Training hyperparameters. Every ``calibrate_every``-th row of each label is held out for calibration."""

    sample: SampleLimits = SampleLimits(rows=6_000, text_bytes=16 << 20)
    calibrate_every: int = 5
    penalty: float = 0.1
    steps: int = 200
    batch_rows: int = 96
    rate: float = 0.1


@dataclass(frozen=True)
class QualityModel:
    """Linear classifier whose probability of good quality is ``sigmoid(slope * margin + intercept)``."""

    weights: np.ndarray
    bias: float
    slope: float = 1.0
    intercept: float = 0.0

    def probability(self, ngrams: np.ndarray) -> float:
        margin = self.bias + _FEATURE_MASS * self.weights.take(ngrams).sum() / max(
            len(ngrams), 1
        )
        return float(sigmoid(self.slope * margin + self.intercept))


def fit_quality(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "quality",
    config: QualityTrainingConfig = QualityTrainingConfig(),
) -> QualityModel:
    """Fit a quality model on documents labelled 1 (good) or 0 (poor), up to the ``config.sample`` limits.

    If either class is missing, the model always predicts the smoothed positive rate (0.5 for an empty sample).
    """
    sample_df = sample_labelled_documents(docs, labels, label_col, config.sample)
    schema = "key binary, label double, features array<int>, values array<float>"
    sample_labels, vectors = fetched(sample_df.mapInArrow(_with_features, schema))
    return _fit(vectors, sample_labels, config)


def score_quality(
    docs: DataFrame, model: QualityModel, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return quality metrics for each row of ``docs``, without a shuffle. Words are split on ASCII whitespace.

    - ``doc_id``, ``n_words``, and ``word_chars`` (the number of code points in words)
    - ``n_symbols``: number of characters from ``#*$%&|<>``
    - ``n_dup_lines``: number of non-blank lines that duplicate an earlier line
    - ``n_repeat_words``: number of words covered by a word trigram that repeats within the text
    - ``base_failed``: whether the text has too few words or too high a percentage of repeated words
    - ``kept``: whether it passes those rules and its ``probability`` of good quality meets the threshold

    Null or empty text has all-zero metrics and therefore fails the minimum word count.
    """
    schema = f"doc_id bigint, {', '.join(f'{name} bigint' for name in _METRIC_COLUMNS)}, probability double"
    scored_df = (
        with_document_key(docs)
        .select("doc_id", "text")
        .mapInArrow(partial(_measure_and_score, model), schema)
    )
    n_words = col("n_words")
    failed = (n_words < rules.min_words) | (
        100 * col("n_repeat_words") > rules.max_repeat_percent * n_words
    )
    passed = ~failed & (col("probability") >= rules.min_probability)
    return scored_df.select(
        "doc_id",
        *_METRIC_COLUMNS,
        failed.alias("base_failed"),
        passed.alias("kept"),
        "probability",
    )


def _measure_and_score(model: QualityModel, batches: Batches) -> Batches:
    hasher = WordHasher()
    for batch in slice_batches(batches):
        texts = batch["text"].to_pylist()
        metrics = dict(
            zip(
                _METRIC_COLUMNS,
                np.array([_compute_text_metrics(text) for text in texts], np.int64).T,
            )
        )
        probabilities = [
            model.probability(_extract_ngram_features(hasher, text)) for text in texts
        ]
        yield pa.record_batch(
            {"doc_id": batch["doc_id"], **metrics, "probability": probabilities}
        )


def _compute_text_metrics(text: str) -> tuple[int, ...]:
    data = text.encode()
    words = data.split()
    lines = [line for line in data.split(b"\n") if line.strip()]
    n_spaces, n_symbols = (
        len(data) - len(data.translate(None, chars))
        for chars in (_WHITE_SPACE, _SYMBOLS)
    )
    return (
        len(words),
        len(text) - n_spaces,
        n_symbols,
        len(lines) - len(set(lines)),
        _count_repeated_words(words),
    )


def _count_repeated_words(words: list[bytes]) -> int:
    """Count words in repeated trigrams. Candidates are found by hash, then verified by exact comparison."""
    hashes = ngram_hashes(
        np.fromiter(map(hash, words), np.int64, len(words)).view(np.uint64), 3
    )
    order = hashes.argsort()
    same_hash = hashes[order[1:]] == hashes[order[:-1]]
    candidate_starts = {*order[1:][same_hash].tolist(), *order[:-1][same_hash].tolist()}
    trigrams = {start: tuple(words[start : start + 3]) for start in candidate_starts}
    counts = Counter(trigrams.values())
    return len(
        {
            start + offset
            for start, trigram in trigrams.items()
            if counts[trigram] > 1
            for offset in range(3)
        }
    )


def _extract_ngram_features(hasher: WordHasher, text: str) -> np.ndarray:
    """Return the hashed feature index of every word and character n-gram in the text."""
    ngram_specs = (
        (hasher(text), WORD_NGRAMS),
        (code_points(text).astype(np.uint64), CHARACTER_NGRAMS),
    )
    hashes = np.concatenate(
        [ngram_hashes(values, n) for values, sizes in ngram_specs for n in sizes]
    )
    return (hashes >> (64 - HASH_BITS)).view(np.int64)


def _with_features(batches: Batches) -> Batches:
    hasher = WordHasher()
    for batch in slice_batches(batches):
        ngram_counts = [
            np.unique_counts(_extract_ngram_features(hasher, text))
            for text in batch["text"].to_pylist()
        ]
        features = to_list_array([indices for indices, _ in ngram_counts], np.int32)
        values = to_list_array(
            [
                _FEATURE_MASS * counts / max(counts.sum(), 1)
                for _, counts in ngram_counts
            ],
            np.float32,
        )
        yield pa.record_batch(
            {
                "key": batch["key"],
                "label": batch["label"],
                "features": features,
                "values": values,
            }
        )


def _fit(
    vectors: list[tuple[np.ndarray, np.ndarray]],
    labels: np.ndarray,
    config: QualityTrainingConfig,
) -> QualityModel:
    weights = np.zeros(1 << HASH_BITS)
    bias = np.array([prior_log_odds(labels)])
    if not 0 < labels.sum() < len(labels):
        return QualityModel(weights, bias.item())
    is_holdout = np.arange(1, len(labels) + 1) % config.calibrate_every == 0
    train = np.flatnonzero(~is_holdout)
    holdout = np.flatnonzero(is_holdout)

    def margins(rows: np.ndarray) -> np.ndarray:
        return bias + [
            (weights.take(vectors[row][0]) * vectors[row][1]).sum() for row in rows
        ]

    def gradients(batch_idx: np.ndarray) -> tuple[np.ndarray, ...]:
        rows = train[batch_idx]
        errors = (sigmoid(margins(rows)) - labels[rows]) / len(rows)
        features = np.concatenate([vectors[row][0] for row in rows])
        grad_terms = np.concatenate(
            [vectors[row][1] * error for row, error in zip(rows, errors)]
        )
        return (
            np.bincount(features, grad_terms, len(weights))
            + config.penalty / len(train) * weights,
            errors.sum(),
        )

    descend(
        (weights, bias),
        gradients,
        len(train),
        config.steps,
        config.batch_rows,
        config.rate,
    )
    model = QualityModel(weights, bias.item())
    return (
        _calibrate(model, margins(holdout), labels[holdout])
        if 0 < labels[holdout].sum() < len(holdout)
        else model
    )


def _calibrate(
    model: QualityModel, margins: np.ndarray, labels: np.ndarray
) -> QualityModel:
    """Fit Platt scaling with damped Newton steps. Smoothed targets keep the slope finite on separable data."""
    n_positive = labels.sum()
    n_negative = len(labels) - labels.sum()
    targets = np.where(
        labels == 1, (n_positive + 1) / (n_positive + 2), 1 / (n_negative + 2)
    )
    inputs = np.stack([margins, np.ones_like(margins)])
    coeffs = np.array([0.0, prior_log_odds(labels)])
    for _ in range(100):
        predicted = sigmoid(coeffs @ inputs)
        hessian = (inputs * predicted * (1 - predicted)) @ inputs.T + 1e-3 * np.eye(2)
        coeffs -= 0.5 * np.linalg.solve(hessian, inputs @ (predicted - targets))
    # Reject a non-positive slope so that a small calibration set cannot invert the ranking.
    return (
        replace(model, slope=coeffs[0], intercept=coeffs[1]) if coeffs[0] > 0 else model
    )
