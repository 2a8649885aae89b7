"""ProbMinHash signatures and similarity measures for weighted shingle sets.

The probability Jaccard similarity (Moulton and Jiang, 2018) compares two weighted sets as distributions. For
unweighted sets it reduces to the ordinary Jaccard similarity. It also equals the probability that two
ProbMinHash signatures (Ertl, 2020) collide in any given slot.
"""

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from crewscore.llm.hashing import BASE, mix64, ngram_hashes

_COLUMNS_PER_CHUNK = 2048


class Shingles(NamedTuple):
    """Sorted distinct shingle hashes and their occurrence counts."""

    hashes: np.ndarray
    weights: np.ndarray


def build_shingles(word_hashes: np.ndarray, width: int) -> Shingles:
    """Build shingles from word hashes. Input shorter than ``width`` yields one shingle, or none if empty."""
    return Shingles(
        *np.unique_counts(
            ngram_hashes(word_hashes, max(1, min(width, len(word_hashes))))
        )
    )


def compute_signature(shingles: Shingles, n_slots: int) -> np.ndarray:
    """Compute the ProbMinHash signature: the hash of the shingle with the earliest arrival in each slot.

    Each shingle drives a Poisson process, with its hash as the seed and its weight as the rate, whose arrivals
    are assigned to random slots. A shingle is pruned once its latest arrival exceeds every slot's minimum,
    since it can no longer change the signature. The cost is roughly ``n_shingles + n_slots * log(n_slots)``.
    """
    hashes, rates = shingles
    seeds = mix64(hashes)
    last_times = np.zeros(len(hashes))
    min_times = np.full(n_slots, np.inf)
    signature = np.zeros(n_slots, np.uint64)
    n_arrivals = math.ceil(n_slots * math.log(2 * n_slots) / len(hashes))
    while len(hashes):
        states = np.arange(1, n_arrivals + 1, dtype=np.uint64)[:, None] * BASE + seeds
        random_bits = mix64(states)
        interarrival_times = -np.log(
            ((random_bits >> 24).view(np.int64) + 0.5) / 2.0**40
        )
        times = last_times + interarrival_times.cumsum(axis=0) / rates
        slots = ((random_bits & 0xFFFFFF) * n_slots >> 24).view(np.int64)
        np.minimum.at(min_times, slots.ravel(), times.ravel())
        arrival_idx, shingle_idx = (times == min_times[slots]).nonzero()
        signature[slots[arrival_idx, shingle_idx]] = hashes[shingle_idx]
        active = (times[-1] < min_times.max()).nonzero()[0]
        hashes = hashes[active]
        rates = rates[active]
        seeds = states[-1, active]
        last_times = times[-1, active]
        n_arrivals = max(n_arrivals + 1, n_slots // max(len(active), 1))
    return signature


def probability_jaccard(left: Shingles, right: Shingles) -> float:
    """Return the sum over shared shingles i of 1 / sum over all j of max(left[j] / left[i], right[j] / right[i]).

    With shingles sorted by descending left/right ratio, the max is the first term up to i and the second after.
    """
    right_idx = np.minimum(
        right.hashes.searchsorted(left.hashes), len(right.hashes) - 1
    )
    is_shared = right.hashes[right_idx] == left.hashes
    left_w = left.weights[is_shared]
    right_w = right.weights[right_idx[is_shared]]
    order = np.argsort(right_w / left_w)
    left_w, right_w = left_w[order], right_w[order]
    prefix_sum = left.weights.sum() - left_w.sum() + left_w.cumsum()
    suffix_sum = right.weights.sum() - right_w.cumsum()
    return float((1 / (prefix_sum / left_w + suffix_sum / right_w)).sum())


def similarity_bounds(
    left_sets: list[Shingles], right_sets: list[Shingles]
) -> np.ndarray:
    """Return an upper bound on the similarity of every left/right pair. The bound is exact for equal weights.

    If fractions a and b of the two sets' weight fall on shared shingles, the bound is 1 / (1/a + 1/b - 1). The
    fractions for all pairs are computed with matrix products.
    """
    hashes = [
        np.concatenate([shingles.hashes for shingles in side])
        for side in (left_sets, right_sets)
    ]
    common_hashes = np.intersect1d(*hashes)

    def iter_weight_matrices(
        side: list[Shingles], side_hashes: np.ndarray
    ) -> Iterator[np.ndarray]:
        rows = np.repeat(
            np.arange(len(side)), [len(shingles.hashes) for shingles in side]
        )
        normalized_weights = np.concatenate(
            [shingles.weights / shingles.weights.sum() for shingles in side]
        )
        columns = np.where(
            np.isin(side_hashes, common_hashes),
            common_hashes.searchsorted(side_hashes),
            -1,
        )
        for start in range(0, len(common_hashes), _COLUMNS_PER_CHUNK):
            matrix = np.zeros(
                (len(side), min(_COLUMNS_PER_CHUNK, len(common_hashes) - start))
            )
            in_chunk = (columns >= start) & (columns < start + _COLUMNS_PER_CHUNK)
            matrix[rows[in_chunk], columns[in_chunk] - start] = normalized_weights[
                in_chunk
            ]
            yield matrix

    left_overlap, right_overlap = np.full((2, len(left_sets), len(right_sets)), 1e-30)
    for left, right in zip(*map(iter_weight_matrices, (left_sets, right_sets), hashes)):
        left_overlap += left @ np.sign(right).T
        right_overlap += np.sign(left) @ right.T
    return 1 / (1 / left_overlap + 1 / right_overlap - 1)
