"""Byte-level BPE that encodes each distinct word of the corpus once.

A word is a match of the split pattern. Texts are pre-tokenized in blocks and dictionary-encoded: each block
stores its distinct words, plus a layout that maps each position to a dictionary index (slot). Words are
hash-partitioned so that all occurrences of a word land in one bucket and it is encoded only once. The token
IDs are then joined back to the layouts and restored to document order. Each word is shuffled once per block,
regardless of its frequency. Decoding joins each ID to a lookup table of token bytes.
"""

import base64
import math
import uuid
from array import array
from collections import defaultdict
from collections.abc import Iterator, Mapping
from dataclasses import dataclass, field
from functools import partial
from itertools import chain, count
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    collect_list,
    concat,
    explode,
    get,
    greatest,
    isnotnull,
    lit,
    sequence,
    size,
    sort_array,
    struct,
    when,
)
from pyspark.sql.types import BinaryType, StructField, StructType
from xxhash import xxh32_intdigest

from crewscore.functions.text import quoted
from crewscore.llm.batches import (
    Batches,
    chunk_ranges,
    pack,
    slice_batches,
    iter_rows,
    unpack,
)
from crewscore.llm.documents import (
    with_document_key,
    staged,
    text_bytes,
    hint_merge_join,
)

# The split pattern used with the public 50,256-token rank files.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

BLOCK_BYTES = 16 << 20

# Cap the vocabulary size because it is sent to every executor.
MAX_TOKENS = 1 << 20
MAX_VOCABULARY_BYTES = 32 << 20

_WORDS_PER_BATCH = 1 << 17
_INVALID_UTF8_BYTE = b"\xff"
_RARE_SLOT_MARKER = 255

# Passing a row to Python costs far more than a join, so decoding looks up several IDs per row.
_IDS_PER_CHUNK = 8


@dataclass(frozen=True)
class BytePairEncoding:
    """A BPE vocabulary and its split pattern. Each token's rank is both its ID and its merge priority."""

    ranks: Mapping[bytes, int] = field(repr=False)
    pattern: str = SPLIT_PATTERN

    def __post_init__(self):
        if (
            len(self.ranks) > MAX_TOKENS
            or sum(map(len, self.ranks)) > MAX_VOCABULARY_BYTES
        ):
            raise ValueError(
                f"a vocabulary has at most {MAX_TOKENS} tokens and {MAX_VOCABULARY_BYTES} bytes"
            )
        if not all(bytes([value]) in self.ranks for value in range(256)):
            raise ValueError("a byte-level vocabulary needs a token for every byte")

    @classmethod
    def from_file(
        cls, path: str | Path, pattern: str = SPLIT_PATTERN
    ) -> "BytePairEncoding":
        """Load a rank file with one Base64-encoded token and its rank per line."""
        lines = map(bytes.split, filter(None, Path(path).read_bytes().splitlines()))
        return cls(
            {base64.b64decode(token): int(rank) for token, rank in lines}, pattern
        )


def encode(
    docs: DataFrame, encoding: BytePairEncoding, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Tokenize each row and return its ``doc_id`` and token ``ids``.

    Null or empty text yields an empty array. Special tokens are treated as ordinary text.
    Each task holds one block of about ``block_bytes`` of text in memory, or a single larger document.
    """
    texts = with_document_key(docs).select("doc_id", "text")
    n_buckets = max(
        docs.sparkSession.sparkContext.defaultParallelism,
        math.ceil(text_bytes(texts) / block_bytes / 2),
    )
    pretokenize = partial(_pretokenize_blocks, encoding.pattern, block_bytes, n_buckets)
    blocks = staged(
        texts.mapInArrow(
            pretokenize, "block binary, layout binary, bucket int, words binary"
        )
    )

    block_words = blocks.filter("words IS NOT NULL").select("block", "bucket", "words")
    word_ids = block_words.groupBy("bucket").applyInArrow(
        _make_word_encoder(encoding.ranks), "block binary, bucket int, ids binary"
    )
    ids_by_block = word_ids.groupBy("block").agg(
        sort_array(collect_list(struct("bucket", "ids"))).alias("answers")
    )
    joined = (
        blocks.filter("layout IS NOT NULL")
        .select("block", "layout")
        .join(hint_merge_join(ids_by_block), "block", "left")
    )
    return joined.select("layout", "answers.ids").mapInArrow(
        _reassemble_documents, "doc_id bigint, ids array<int>"
    )


def decode(encoded: DataFrame, encoding: BytePairEncoding) -> DataFrame:
    """Replace ``ids`` with a binary ``decoded`` column, without a shuffle. Other columns are preserved.

    A null or empty array decodes to empty bytes. An array containing a null or unknown ID decodes to null.
    """
    vocab_table = pa.table(
        {
            "id": pa.array(encoding.ranks.values(), pa.int32()),
            "bytes": list(encoding.ranks),
        }
    )
    vocab_df = broadcast(
        staged(encoded.sparkSession.createDataFrame(vocab_table).coalesce(1))
    )
    passthrough = encoded.drop("ids", "decoded")
    # The filter prevents Spark from recomputing the passthrough columns for every chunk.
    row = F.filter(
        F.array(struct(*map(quoted, passthrough.columns), lit(True).alias("decoded"))),
        isnotnull,
    )
    rows = encoded.select(row.alias("row"), coalesce("ids", F.array()).alias("ids"))
    chunk_starts = sequence(
        lit(0), greatest(size("ids") - 1, lit(0)), lit(_IDS_PER_CHUNK)
    )
    chunks = rows.withColumn("start", explode(chunk_starts))
    token_bytes = []
    for offset in range(_IDS_PER_CHUNK):
        position = col("start") + offset
        lookup = vocab_df.toDF("id", f"bytes{offset}")
        chunks = chunks.join(lookup, get("ids", position) == col("id"), "left").drop(
            "id"
        )
        token_bytes.append(
            when(position < size("ids"), col(f"bytes{offset}")).otherwise(b"")
        )
    first_chunk_row = when(col("start") == 0, col("row")).otherwise(F.array())
    chunks = chunks.select(
        first_chunk_row.alias("row"), concat(*token_bytes).alias("piece")
    )
    return chunks.mapInArrow(
        _concat_row_chunks,
        StructType([*passthrough.schema, StructField("decoded", BinaryType())]),
    )


def _pretokenize_blocks(
    pattern: str, block_bytes: int, n_buckets: int, batches: Batches
) -> Batches:
    """Split texts into words. For each block, yield one layout row and one row of distinct words per bucket."""
    splitter = regex.compile(pattern)
    rows = iter_rows(slice_batches(batches))
    for first_row in rows:
        word_to_slot = defaultdict(count().__next__)
        slots = array("I")
        doc_ids = []
        n_words = []
        block_size = 0
        for doc_id, text in chain([first_row], rows):
            words = (
                [match[0] for match in splitter.finditer(text)]
                if splitter.groups
                else splitter.findall(text)
            )
            slots.extend(map(word_to_slot.__getitem__, words))
            doc_ids.append(doc_id)
            n_words.append(len(words))
            if (block_size := block_size + len(text) + 64) >= block_bytes:
                break
        distinct_words, words_by_bucket = list(
            map(str.encode, word_to_slot)
        ), defaultdict(list)
        buckets = [xxh32_intdigest(word) % n_buckets for word in distinct_words]
        for word, bucket in zip(distinct_words, buckets):
            words_by_bucket[bucket].append(word)
        layout = pack(
            (
                doc_ids,
                n_words,
                _to_byte_planes(np.array(buckets)),
                _compress_slots(np.asarray(slots)),
            )
        )
        packed_words = [
            pack(_INVALID_UTF8_BYTE.join(words), level=3)
            for words in words_by_bucket.values()
        ]
        yield pa.record_batch(
            {
                "block": [uuid.uuid4().bytes] * (len(words_by_bucket) + 1),
                "layout": [layout] + [None] * len(words_by_bucket),
                "bucket": pa.array([None, *words_by_bucket], pa.int32()),
                "words": pa.array([None, *packed_words], pa.binary()),
            }
        )


def _to_byte_planes(values: np.ndarray) -> bytes:
    """Split uint32 values into byte planes, least significant first, to improve compression."""
    return values.astype("<u4", copy=False).view(np.uint8).reshape(-1, 4).T.tobytes()


def _from_byte_planes(planes: bytes) -> np.ndarray:
    return np.frombuffer(planes, np.uint8).reshape(4, -1).T.copy().view("<u4").ravel()


def _compress_slots(slots: np.ndarray) -> tuple[np.ndarray, np.ndarray, bytes]:
    """Compress a slot sequence, using one-byte codes for the most frequent slots and storing the rest separately.

    Slots are numbered in order of first occurrence, so a first occurrence needs no index and is encoded as 0.
    """
    codes = slots + 1
    codes[:1] = 0
    codes[1:][slots[1:] > np.maximum.accumulate(slots)[:-1]] = 0
    counts = np.bincount(codes, minlength=_RARE_SLOT_MARKER + 1)
    frequent_codes = np.argsort(-counts)[: _RARE_SLOT_MARKER + 1].astype(np.uint32)
    code_to_byte = np.full(len(counts), _RARE_SLOT_MARKER, np.uint8)
    code_to_byte[frequent_codes] = np.arange(_RARE_SLOT_MARKER + 1)
    byte_codes = code_to_byte[codes]
    return (
        frequent_codes,
        byte_codes,
        _to_byte_planes(codes[byte_codes == _RARE_SLOT_MARKER]),
    )


def _decompress_slots(
    frequent_codes: np.ndarray, byte_codes: np.ndarray, rare_codes: bytes
) -> np.ndarray:
    codes = frequent_codes[byte_codes]
    codes[byte_codes == _RARE_SLOT_MARKER] = _from_byte_planes(rare_codes)
    first_occurrences = np.flatnonzero(codes == 0)
    codes[first_occurrences] = np.arange(1, len(first_occurrences) + 1)
    return codes - 1


def _make_word_encoder(ranks: Mapping[bytes, int]):
    tokenizer_cache = []
    id_dtype = np.min_scalar_type(max(ranks.values()))

    def encode_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if not tokenizer_cache:
            tokenizer_cache.append(
                tiktoken.Encoding(
                    "words",
                    pat_str=r"(?s).+",
                    mergeable_ranks=dict(ranks),
                    special_tokens={},
                )
            )
        ids_by_word = {}
        for batch in batches:
            packed_ids = []
            for packed_words in batch["words"]:
                words = unpack(packed_words.as_py()).split(_INVALID_UTF8_BYTE)
                for word in set(words).difference(ids_by_word):
                    ids_by_word[word] = array(
                        "I", tokenizer_cache[0].encode_ordinary(word.decode())
                    ).tobytes()
                ids = [ids_by_word[word] for word in words]
                lengths = np.fromiter(map(len, ids), int) // 4
                flat_ids = np.frombuffer(b"".join(ids), np.uint32)
                packed_ids.append(
                    pack((_to_byte_planes(lengths), flat_ids.astype(id_dtype)), level=7)
                )
            yield batch.select(["block", "bucket"]).append_column(
                "ids", pa.array(packed_ids, pa.binary())
            )

    return encode_words


def _reassemble_documents(batches: Batches) -> Batches:
    for layout, packed_ids in iter_rows(
        batch[row : row + 1] for batch in batches for row in range(batch.num_rows)
    ):
        doc_ids, n_words, buckets, slots = unpack(layout)
        lengths, ids = zip(*map(unpack, packed_ids)) if packed_ids else ([b""], [[]])
        lengths, ids = (
            np.concatenate(parts).astype(np.int32)
            for parts in (list(map(_from_byte_planes, lengths)), ids)
        )
        ids_by_bucket = pa.ListArray.from_arrays(
            np.cumulative_sum(lengths, include_initial=True), ids
        )
        ids_by_slot = ids_by_bucket.take(
            np.argsort(np.argsort(_from_byte_planes(buckets), kind="stable"))
        )
        slots = _decompress_slots(*slots)
        doc_offsets = np.cumulative_sum(n_words, include_initial=True)
        for start, end in chunk_ranges(np.array(n_words), _WORDS_PER_BATCH):
            word_ids = ids_by_slot.take(slots[doc_offsets[start] : doc_offsets[end]])
            ids = pa.ListArray.from_arrays(
                word_ids.offsets.take(
                    doc_offsets[start : end + 1] - doc_offsets[start]
                ),
                word_ids.values,
            )
            yield pa.record_batch(
                {"doc_id": pa.array(doc_ids[start:end], pa.int64()), "ids": ids}
            )


def _concat_row_chunks(batches: Batches) -> Batches:
    """Concatenate the decoded chunks of each row. The first chunk carries the row's passthrough columns.

    Broadcast joins preserve chunk order, but a row's chunks may span batches.
    """

    def build_batch(
        rows: pa.StructArray, row_chunks: list[list[bytes | None]]
    ) -> pa.RecordBatch:
        decoded = pa.array(
            [None if None in chunks else b"".join(chunks) for chunks in row_chunks],
            pa.binary(),
        )
        return (
            pa.RecordBatch.from_struct_array(rows)
            .drop_columns("decoded")
            .append_column("decoded", decoded)
        )

    pending_row, pending_chunks = None, []
    for batch in batches:
        row_starts = pc.indices_nonzero(batch["row"].value_lengths()).to_pylist()
        offsets = pa.array([0, *row_starts, batch.num_rows], pa.int32())
        continuation, *new_row_chunks = pc.binary_join(
            pa.ListArray.from_arrays(offsets, batch["piece"]), b""
        ).to_pylist()
        pending_chunks.append(continuation)
        if new_row_chunks:
            rows = batch["row"].flatten()
            if pending_row is not None:
                yield build_batch(pending_row, [pending_chunks])
            yield build_batch(rows[:-1], [[chunk] for chunk in new_row_chunks[:-1]])
            pending_row = rows[-1:]
            pending_chunks = new_row_chunks[-1:]
    if pending_row is not None:
        yield build_batch(pending_row, [pending_chunks])
