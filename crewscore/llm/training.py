"""Shared classifier training utilities: size-limited sampling of labelled rows and an Adam optimizer."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import avg, broadcast, col, crc32, octet_length

from crewscore.llm.documents import sample_by_hash, with_document_key, staged


@dataclass(frozen=True)
class SampleLimits:
    """Maximum document count and total text size in bytes for a training sample."""

    rows: int
    text_bytes: int


def is_held_out() -> Column:
    """Return a predicate for the deterministic 20% test split on ``doc_id``. False for null IDs."""
    return (crc32(col("doc_id").cast("string")) % 5).eqNullSafe(0)


def sample_labelled_documents(
    docs: DataFrame, labels: DataFrame, column: str, limits: SampleLimits
) -> DataFrame:
    """Sample whole documents by hash within ``limits``, returning ``key``, ``text`` and ``label``.

    Ignores labels other than 0 and 1, and IDs with conflicting labels. Duplicate rows are sampled once.
    """
    valid_labels = labels.select(
        "doc_id", col(column).cast("int").alias("label")
    ).filter("label IN (0, 1)")
    doc_labels = (
        valid_labels.groupBy("doc_id")
        .agg(avg("label").alias("label"))
        .filter("label IN (0, 1)")
    )
    doc_sizes = (
        with_document_key(docs)
        .select("key", "doc_id", octet_length("text").alias("size"))
        .join(doc_labels, "doc_id")
    )
    doc_sizes = staged(doc_sizes.distinct())
    sample = sample_by_hash(
        doc_sizes, limits.rows, one_in=doc_sizes.count() // (2 * limits.rows + 100)
    ).toArrow()
    mask, remaining_bytes = [], limits.text_bytes
    for size in sample["size"].to_pylist():
        mask.append(size <= remaining_bytes)
        remaining_bytes -= size * mask[-1]
    sampled_keys = docs.sparkSession.createDataFrame(
        sample.filter(pa.array(mask, pa.bool_())).select(["key", "label"])
    )
    return (
        with_document_key(docs)
        .join(broadcast(sampled_keys), "key")
        .select("key", "text", "label")
        .distinct()
    )


def fetched(features: DataFrame) -> tuple[np.ndarray, list[tuple[np.ndarray, ...]]]:
    """Collect the labels and each row's array columns to the driver, sorted by ``label`` and then ``key``."""
    table = features.toArrow()
    sort_indices = pc.sort_indices(
        table, [("label", "ascending"), ("key", "ascending")]
    ).to_pylist()
    columns = table.drop_columns(["key", "label"]).columns
    arrays = [
        tuple(column[row].values.to_numpy() for column in columns)
        for row in sort_indices
    ]
    return table["label"].to_numpy()[sort_indices], arrays


def sigmoid(margins: np.ndarray) -> np.ndarray:
    return 0.5 * (1 + np.tanh(0.5 * margins))


def prior_log_odds(labels: np.ndarray) -> float:
    """Return the log odds of the positive class, smoothed to stay finite even with no labels."""
    return float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1)))


def descend(
    parameters: Sequence[np.ndarray],
    compute_gradients: Callable[[np.ndarray], Sequence[np.ndarray]],
    n_rows: int,
    steps: int,
    batch_size: int,
    learning_rate: float,
) -> None:
    """Optimize ``parameters`` in place with Adam, using random mini-batches and linear learning rate decay."""
    rng = np.random.default_rng(0)
    moments = [(np.zeros_like(param), np.zeros_like(param)) for param in parameters]
    for step in range(1, steps + 1):
        step_size = (
            learning_rate
            * (1 - (step - 1) / steps)
            * np.sqrt(1 - 0.999**step)
            / (1 - 0.9**step)
        )
        batch_indices = rng.choice(n_rows, min(batch_size, n_rows), replace=False)
        for param, grad, (first_moment, second_moment) in zip(
            parameters, compute_gradients(batch_indices), moments
        ):
            first_moment += 0.1 * (grad - first_moment)
            second_moment += 0.001 * (grad**2 - second_moment)
            param -= step_size * first_moment / (np.sqrt(second_moment) + 1e-8)
