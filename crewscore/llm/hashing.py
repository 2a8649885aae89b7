"""Vectorized hashing of words and n-grams. All arithmetic wraps around at 64 bits."""

import sys

import numpy as np
import regex

from crewscore.llm.documents import WORD_CHARACTERS

# Constants from the SplitMix64 generator.
BASE = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))

_INVERSE_BASE = np.uint64(pow(int(BASE), -1, 2**64))
_N_CODE_POINTS = sys.maxunicode + 1


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection in which every output bit depends on all input bits."""
    values = (values ^ (values >> 30)) * _MIX_MULTIPLIERS[0]
    values = (values ^ (values >> 27)) * _MIX_MULTIPLIERS[1]
    return values ^ (values >> 31)


def powers(count: int, base: np.uint64 = BASE) -> np.ndarray:
    """Return the first ``count`` positive powers of ``base``."""
    return np.full(count, base).cumprod()


def code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), "<u4")


def ngram_hashes(values: np.ndarray, n: int) -> np.ndarray:
    """Compute a polynomial hash of every ``n`` consecutive values. Only the high bits are well mixed."""
    n_ngrams = max(len(values) - n + 1, 0)
    hashes = np.full(n_ngrams, n, np.uint64)
    for offset in range(n):
        hashes += values[offset : offset + n_ngrams]
        hashes *= BASE
    return hashes


def _compute_word_char_run_lengths() -> np.ndarray:
    """Return the lengths of the alternating runs of non-word and word characters across all code points."""
    all_chars = (
        np.arange(_N_CODE_POINTS, dtype="<u4")
        .tobytes()
        .decode("utf-32-le", "surrogatepass")
    )
    boundaries = [
        boundary
        for run in regex.finditer(f"[{WORD_CHARACTERS}]+", all_chars)
        for boundary in run.span()
    ]
    return np.diff([0, *boundaries, _N_CODE_POINTS])


_WORD_CHAR_RUN_LENGTHS = _compute_word_char_run_lengths()


class WordHasher:
    """Hashes the words of a text. It caches lookup tables, so create one instance per task and reuse it."""

    def __init__(self):
        self._is_word = np.repeat(
            np.arange(len(_WORD_CHAR_RUN_LENGTHS)) % 2 == 1, _WORD_CHAR_RUN_LENGTHS
        )
        self._powers = self._inverse_powers = powers(0)

    def __call__(self, text: str) -> np.ndarray:
        """Return one hash per word, in order."""
        return self.prefixes(text, (len(text) * 2,))

    def prefixes(self, text: str, lengths: tuple[int, ...]) -> np.ndarray:
        """For each length, return the hashes of the words truncated to that many characters."""
        codes = code_points(f" {text.lower()} ")
        if len(codes) > len(self._powers):
            self._powers, self._inverse_powers = powers(len(codes)), powers(
                len(codes), _INVERSE_BASE
            )
        is_word_char = self._is_word.take(codes)
        before_starts, word_ends = (
            (is_word_char[1:] != is_word_char[:-1]).nonzero()[0].reshape(-1, 2).T
        )
        prefix_sums = (codes * self._powers[: len(codes)]).cumsum()
        prefix_ends = np.minimum(word_ends, np.add.outer(lengths, before_starts))
        return mix64(
            (prefix_sums[prefix_ends] - prefix_sums[before_starts])
            * self._inverse_powers[before_starts]
        ).ravel()
