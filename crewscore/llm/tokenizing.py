"""Encoding batches of texts with a tokenizer of the tokenizers library, inside a task."""

import json
import sys
from array import array
from collections.abc import Callable
from itertools import chain, filterfalse, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

MAX_CACHED_WORDS = 500_000

# The steps of tokenizers that drop white space and keep letters apart from punctuation.
_WORD_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_WORD_PRE_TOKENIZERS = [
    {
        "type": "Split",
        "pattern": {"Regex": _WORD_PATTERN},
        "behavior": "Removed",
        "invert": True,
    },
    {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "trim_offsets": True,
        "use_regex": False,
    },
]

# Full stops and commas after a letter that stays a letter when it is normalized.
_TRAILING_PUNCTUATION = r"([A-Za-zÀ-ÖØ-öø-ÿ])([.,]+)$"
_WORDS_PER_SEQUENCE, _WORDS_PER_CALL = 128, 8192


def token_id_dtype(definition: str) -> str:
    """The narrowest little-endian type that holds every ID of a tokenizer."""
    return (
        "<u2"
        if max(Tokenizer.from_str(definition).get_vocab().values()) < 1 << 16
        else "<u4"
    )


class TextEncoder:
    """Turns whole texts into serialized arrays of IDs, without adding special tokens.

    Where no token can reach across white space, the library is asked once for each word and its answers are
    remembered. That gives the same IDs several times faster.
    """

    def __init__(self, definition: str, dtype: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._dtype = np.dtype(dtype)
        self._known = {}
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._by_word = sys.byteorder == "little" and _supports_encoding_by_word(
            json.loads(definition)
        )

    def __call__(self, texts: pa.Array) -> list[bytes]:
        if not self._by_word:
            encodings = self._tokenizer.encode_batch_fast(
                texts.to_pylist(), add_special_tokens=False
            )
            return [
                np.array(encoding.ids, self._dtype).tobytes() for encoding in encodings
            ]
        return _encode_by_word(texts, self._without_marks).to_pylist()

    def _without_marks(self, words: pa.Array) -> pa.Array:
        return _encode_by_word(
            pc.replace_substring_regex(words, _TRAILING_PUNCTUATION, r"\1 \2"),
            self._remembered,
        )

    def _remembered(self, distinct: pa.Array) -> pa.Array:
        words = distinct.to_numpy(zero_copy_only=False)
        known = self._known
        tokenize = self._tokenizer.model.tokenize
        # Common words come early, so the latest are forgotten.
        while len(known) > MAX_CACHED_WORDS:
            known.popitem()
        others = []
        for word in filterfalse(known.__contains__, words):
            if word.isascii() and word.isalpha():
                # Such a word would reach the model in one piece, and only lower-cased.
                known[word] = array(
                    self._dtype.char, [token.id for token in tokenize(word.lower())]
                ).tobytes()
            else:
                others.append(word)
        for start in range(0, len(others), _WORDS_PER_CALL):
            self._learn(others[start : start + _WORDS_PER_CALL])
        return pa.array(list(map(known.__getitem__, words)), pa.binary())

    def _learn(self, words: list[str]) -> None:
        sequences = [
            words[start : start + _WORDS_PER_SEQUENCE]
            for start in range(0, len(words), _WORDS_PER_SEQUENCE)
        ]
        encodings = [
            self._tokenizer.encode(one, is_pretokenized=True, add_special_tokens=False)
            for one in sequences
        ]
        ids = np.fromiter(
            chain.from_iterable(encoding.ids for encoding in encodings), self._dtype
        ).tobytes()
        counts = [
            np.bincount(np.array(found.word_ids, int), minlength=_WORDS_PER_SEQUENCE)
            for found in encodings
        ]
        edges = (
            np.cumulative_sum(np.concatenate(counts), include_initial=True)
            * self._dtype.itemsize
        )
        self._known.update(
            zip(words, [ids[start:end] for start, end in pairwise(edges.tolist())])
        )


def _encode_by_word(
    texts: pa.Array, encode: Callable[[pa.Array], pa.Array]
) -> pa.Array:
    """Split texts at white space, ``encode`` each distinct word, and string the results together again."""
    split = pc.ascii_split_whitespace(texts)
    coded = split.flatten().dictionary_encode()
    return pc.binary_join(
        pa.ListArray.from_arrays(
            split.offsets, encode(coded.dictionary).take(coded.indices)
        ),
        b"",
    )


def _supports_encoding_by_word(definition: dict) -> bool:
    def is_unaffected(added: dict) -> bool:
        is_cut = any(
            character.isspace() or character in ".," for character in added["content"]
        )
        return not (
            is_cut
            or added["content"].isalpha()
            or added["single_word"]
            or added["normalized"]
        )

    return (
        (definition["normalizer"] or {}).get("normalizers") == _WORD_NORMALIZERS
        and (definition["pre_tokenizer"] or {}).get("pretokenizers")
        == _WORD_PRE_TOKENIZERS
        and not definition["model"].get("dropout")
        and all(map(is_unaffected, definition["added_tokens"]))
    )
