"""Toxicity scoring with a factorization machine (Rendle, ICDM 2010).

Each text is represented as a set of hashed terms: its words and their stems, which generalize to unseen
word forms. Each term has a linear weight and a latent vector, and each pair of terms contributes the dot
product of their vectors. This captures interactions that a linear model cannot, such as an insult being
more toxic when it co-occurs with the mention of a group.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf

from crewscore.llm.batches import Batches, to_list_array, release_memory, slice_batches
from crewscore.llm.documents import text_or_empty
from crewscore.llm.hashing import WordHasher
from crewscore.llm.training import (
    SampleLimits,
    descend,
    fetched,
    sample_labelled_documents,
    prior_log_odds,
    sigmoid,
)

HASH_BITS = 22
STEM_CHARACTERS = 5
THRESHOLD = 0.5

# Cap on the summed feature values of a text's non-significant terms. A significant term has value 1.
_NEUTRAL_MASS = 4


@dataclass(frozen=True)
class ToxicityTrainingConfig:
    """Training hyperparameters for the toxicity model.

    Every term found in at least ``min_count`` sampled texts gets a weight and a latent vector, since it may
    matter in interactions even if it is uninformative alone. A term is significant if its chi-square statistic
    against the label is at least ``min_evidence``. The weights of other terms are regularized with
    ``factor_penalty`` to prevent overfitting on rare terms. Each step masks a fraction of the terms
    (``dropout``), so that co-occurring insults are learned independently.
    """

    sample: SampleLimits = SampleLimits(rows=20_000, text_bytes=64 << 20)
    min_evidence: float = 18.0
    min_count: int = 2
    n_factors: int = 8
    weight_penalty: float = 0.1
    factor_penalty: float = 2.0
    dropout: float = 0.3
    steps: int = 400
    batch_rows: int = 256
    rate: float = 0.1


@dataclass(frozen=True)
class ToxicityModel:
    """Fitted parameters. ``weights`` and each row of ``factors`` align with ``terms``. Unknown terms are ignored.

    ``telling`` flags the significant terms, whose weights are summed. The other weights are averaged so that
    they do not dominate the score of long texts.
    """

    terms: np.ndarray
    telling: np.ndarray
    bias: np.ndarray
    weights: np.ndarray
    factors: np.ndarray

    def columns(self, term_hashes: Iterator[np.ndarray]) -> Iterator[np.ndarray]:
        """Map each text's term hashes to distinct feature indices, dropping unknown terms."""
        index_by_hash = np.full(1 << HASH_BITS, -1, np.int32)
        index_by_hash[self.terms] = np.arange(len(self.terms))
        return (
            _distinct(indices[indices >= 0])
            for indices in map(index_by_hash.take, term_hashes)
        )

    def entries(self, features: list[np.ndarray]) -> tuple[np.ndarray, ...]:
        """Return the sparse (COO) row index, column index, linear value and interaction scale of each text's terms."""
        sizes = np.array([len(columns) for columns in features])
        rows = np.repeat(np.arange(len(features)), sizes)
        columns = np.concatenate(features, dtype=np.intp)
        values = np.where(
            self.telling[columns],
            1,
            _NEUTRAL_MASS / np.maximum(sizes[rows], _NEUTRAL_MASS),
        )
        return rows, columns, values, 1 / np.sqrt(sizes[rows])

    def margins(self, features: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's log odds and sum of scaled latent vectors, given its feature indices.

        Pairwise interactions are computed in linear time as (square of sum - sum of squares) / 2. They are
        normalized by the term count, so that text length alone cannot outweigh the linear weights.
        """
        rows, columns, values, scales = self.entries(features)
        term_scores = self.weights[columns] * values
        sums = np.empty((len(self.factors), len(features)))
        for factor, factor_sum in zip(self.factors, sums):
            scaled = factor[columns] * scales
            factor_sum[:] = np.bincount(rows, scaled, len(features))
            term_scores -= 0.5 * scaled**2
        return (
            self.bias
            + np.bincount(rows, term_scores, len(features))
            + 0.5 * (sums**2).sum(axis=0),
            sums,
        )


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    column: str = "toxic",
    config: ToxicityTrainingConfig = ToxicityTrainingConfig(),
) -> ToxicityModel:
    """Fit a model on documents whose ``doc_id`` is labelled 0 or 1 in ``labels``, limited by ``config.sample``.

    Unless both classes are present, the model predicts a constant score: the smoothed fraction of
    toxic rows, or 1/3 if no rows are labelled.
    """
    sample = sample_labelled_documents(docs, labels, column, config.sample)
    model = _fit(
        sample.mapInArrow(_extract_terms, "key binary, label double, terms array<int>"),
        config,
    )
    release_memory()
    return model


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, name: str = "toxicity"
) -> DataFrame:
    """Add a toxicity score from 0 to 1 as column ``name``, replacing any existing column with that name.

    Requires no shuffle. Text that is null, empty or has no known terms is scored using only the bias.
    """
    return docs.withColumn(name, _build_score_column(docs, model))


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the rows that score below ``threshold``, unchanged."""
    return docs.filter(_build_score_column(docs, model) < threshold)


def _build_score_column(docs: DataFrame, model: ToxicityModel) -> Column:
    @arrow_udf("double")
    def predict_toxicity(text_batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        hasher = WordHasher()
        for batch in slice_batches(
            pa.record_batch({"text": texts}) for texts in text_batches
        ):
            features = model.columns(
                _hash_terms(hasher, text) for text in batch["text"].to_pylist()
            )
            yield pa.array(sigmoid(model.margins(list(features))[0]))
        release_memory()

    # Applying the UDF serializes the model, which creates several temporary copies.
    scores = predict_toxicity(text_or_empty(docs))
    release_memory()
    return scores


def _hash_terms(hasher: WordHasher, text: str) -> np.ndarray:
    return (
        hasher.prefixes(text, (2 * len(text), STEM_CHARACTERS)) >> (64 - HASH_BITS)
    ).view(np.int64)


def _distinct(values: np.ndarray) -> np.ndarray:
    values = np.sort(values)
    return np.concatenate([values[:1], values[1:][values[1:] != values[:-1]]])


def _extract_terms(batches: Batches) -> Batches:
    hasher = WordHasher()
    for batch in slice_batches(batches):
        terms = [
            _distinct(_hash_terms(hasher, text)) for text in batch["text"].to_pylist()
        ]
        yield batch.select(["key", "label"]).append_column(
            "terms", to_list_array(terms, np.int32)
        )


def _select_terms(
    features: list[np.ndarray], labels: np.ndarray, config: ToxicityTrainingConfig
) -> tuple[np.ndarray, ...]:
    """Return the model vocabulary and a mask of the terms that meet the chi-square threshold."""
    if not 0 < labels.sum() < len(labels):
        return np.empty(0, int), np.empty(0, bool)
    counts = np.zeros((2, 1 << HASH_BITS), np.int32)
    for terms, label in zip(features, labels.astype(int)):
        counts[label][terms] += 1
    vocab = np.flatnonzero(counts[0] + counts[1] >= config.min_count)
    doc_freq = counts[:, vocab].sum(axis=0)
    positive_rate = labels.mean()
    chi_square = (counts[1, vocab] - doc_freq * positive_rate) ** 2 / (
        doc_freq * positive_rate * (1 - positive_rate)
    )
    return vocab, chi_square >= config.min_evidence


def _fit(sample: DataFrame, config: ToxicityTrainingConfig) -> ToxicityModel:
    """Fit on the driver. ``features`` is rebound so that only one representation stays in memory during training."""
    labels, features = fetched(sample)
    features = [terms for (terms,) in features]
    terms, is_significant = _select_terms(features, labels, config)
    rng = np.random.default_rng(0)
    factors = rng.normal(0, 0.05, (config.n_factors, len(terms)))
    bias = np.array([prior_log_odds(np.append(labels, 0))])
    model = ToxicityModel(terms, is_significant, bias, np.zeros(len(terms)), factors)
    features = list(model.columns(iter(features)))
    penalties = np.where(
        is_significant, config.weight_penalty, config.factor_penalty
    ) / len(labels)

    def compute_gradients(batch_indices: np.ndarray) -> tuple[np.ndarray, ...]:
        batch = [
            features[row][rng.random(len(features[row])) >= config.dropout]
            for row in batch_indices
        ]
        rows, columns, values, scales = model.entries(batch)
        margins, sums = model.margins(batch)
        errors = (sigmoid(margins) - labels[batch_indices]) / len(batch_indices)
        weight_grad = (
            np.bincount(columns, errors[rows] * values, len(terms))
            + penalties * model.weights
        )
        scaled_errors = errors[rows] * scales
        factor_grads = []
        for factor, factor_sum in zip(model.factors, sums):
            grads = scaled_errors * (factor_sum[rows] - factor[columns] * scales)
            factor_grads.append(
                np.bincount(columns, grads, len(terms))
                + config.factor_penalty / len(labels) * factor
            )
        return errors.sum(keepdims=True), weight_grad, *factor_grads

    if len(terms):
        parameters = (model.bias, model.weights, *model.factors)
        descend(
            parameters,
            compute_gradients,
            len(labels),
            config.steps,
            config.batch_rows,
            config.rate,
        )
    return model
