"""Binary storage for token IDs with random access to individual documents.

Each document is one zstandard frame of little-endian IDs. Short documents compress poorly on their own,
so all frames share a dictionary trained on sampled token arrays. A store is a directory containing:

- ``frames/``: frame files, in document order within and across files
- ``index/``: Parquet with each document's ``doc_id``, ``file``, ``offset``, ``n_bytes``, ``start`` and ``n_tokens``
- ``manifest.json``: the ID dtype, the end token ID, the dictionary and its SHA-256. It is written last.

Each task attempt writes a unique file, and the index references only files from successful attempts.
"""

import base64
import hashlib
import json
import math
import uuid
from dataclasses import dataclass
from functools import partial
from itertools import chain, groupby
from pathlib import Path

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, expr, octet_length

from crewscore.folders import Folder
from crewscore.llm.batches import (
    Batches,
    chunk_ranges,
    to_list_array,
    slice_batches,
    iter_rows,
)
from crewscore.llm.documents import (
    sample_by_hash,
    with_document_key,
    staged,
    text_bytes,
)
from crewscore.llm.tokenizing import TextEncoder, token_id_dtype
from crewscore.sources.storage import resolve_filesystem

_TOKENS_PER_BATCH = 1 << 20
_INDEX_ENTRY_SCHEMA = "doc_id bigint, file string, offset bigint, n_bytes bigint, start bigint, n_tokens bigint"


@dataclass(frozen=True)
class StoreLayout:
    """File size and compression settings. Each file covers about ``file_text_bytes`` of input text.

    The dictionary is trained on at most ``sample_rows`` documents of at most ``sample_text_bytes`` each, sampled
    by hash. It only affects the compression ratio, and is left empty if there is too little training data.
    """

    file_text_bytes: int = 72 << 20
    dictionary_bytes: int = 64 << 10
    sample_rows: int = 2_000
    sample_text_bytes: int = 4 << 10
    level: int = 3


@dataclass(frozen=True)
class TokenStore:
    """Reader for a fully written token store. Executors open the frame files through PyArrow."""

    spark: SparkSession
    path: str

    def index(self) -> DataFrame:
        """Return the location of each document. ``start`` is its global token offset."""
        return self.spark.read.schema(_INDEX_ENTRY_SCHEMA).parquet(f"{self.path}/index")

    def read(
        self, entries: DataFrame | None = None, as_bytes: bool = False
    ) -> DataFrame:
        """Return ``doc_id``, ``start`` and ``ids`` for the given index entries (default: all).

        Only the requested frames are read. ``ids`` is a list of integers or, if ``as_bytes`` is set, a buffer
        of little-endian unsigned 32-bit integers. Fails on a dictionary hash or frame checksum mismatch.
        """
        folder = Folder(self.spark, self.path).qualified()
        manifest = json.loads(folder.read_text("manifest.json"))
        dictionary = base64.b64decode(manifest["dictionary"])
        if hashlib.sha256(dictionary).hexdigest() != manifest["dictionary_sha256"]:
            raise ValueError(f"the dictionary of {self.path} does not match its hash")
        read_frames = partial(
            _read_frames,
            (folder / "frames").path,
            dictionary,
            manifest["dtype"],
            as_bytes,
        )
        entries = self.index() if entries is None else entries
        ids_type = "binary" if as_bytes else "array<int>"
        return entries.mapInArrow(
            read_frames, f"doc_id bigint, start bigint, ids {ids_type}"
        )


def write_tokens(
    docs: DataFrame,
    path: str,
    tokenizer_file: str | Path,
    end_id: int,
    layout: StoreLayout = StoreLayout(),
) -> TokenStore:
    """Tokenize every row, append ``end_id``, and write a store in document order to a new directory.

    Null or empty text is stored as just the end token ID. Duplicate rows are preserved, and an empty
    input produces a store with an empty index.
    """
    spark = docs.sparkSession
    definition = Path(tokenizer_file).read_text("utf-8")
    folder = Folder(spark, path).qualified()
    if not 0 <= end_id < 2**31:
        raise ValueError(f"not a token ID: {end_id}")
    if folder.names():
        raise FileExistsError(f"{path} is not empty")
    dtype = token_id_dtype(definition) if end_id < 1 << 16 else "<u4"
    serialize = partial(_tokenize_and_serialize, definition, dtype, end_id)
    keyed_docs = with_document_key(docs)
    n_bytes = text_bytes(docs)
    dictionary = _train_compression_dictionary(keyed_docs, n_bytes, serialize, layout)

    n_files = max(1, math.ceil(n_bytes / layout.file_text_bytes))
    sorted_docs = keyed_docs.repartitionByRange(n_files, "key").sortWithinPartitions(
        "key"
    )
    write_frames = partial(
        _write_frames,
        (folder / "frames").create().path,
        dictionary,
        dtype,
        layout.level,
    )
    entries = staged(
        sorted_docs.mapInArrow(
            lambda batches: write_frames(serialize(batches)), _INDEX_ENTRY_SCHEMA
        )
    )

    # The unpartitioned window processes only one row per file.
    totals = entries.groupBy("file").agg(F.sum("n_tokens").alias("total"))
    file_starts = totals.select(
        "file",
        (F.sum("total").over(Window.orderBy("file")) - col("total")).alias("base"),
    )
    index = (
        entries.join(file_starts, "file")
        .withColumn("start", expr("base + start"))
        .select(entries.columns)
    )
    index.repartitionByRange(n_files, "start").sortWithinPartitions(
        "start"
    ).write.parquet((folder / "index").path)

    digest = hashlib.sha256(dictionary).hexdigest()
    dictionary_b64 = base64.b64encode(dictionary).decode()
    manifest = {
        "dtype": dtype,
        "end_id": end_id,
        "dictionary_sha256": digest,
        "dictionary": dictionary_b64,
    }
    folder.publish_text("manifest.json", json.dumps(manifest))
    return TokenStore(spark, folder.path)


def _tokenize_and_serialize(
    definition: str, dtype: str, end_id: int, batches: Batches
) -> Batches:
    encoder, end_bytes = None, np.array([end_id], dtype).tobytes()
    for batch in slice_batches(batches):
        encoder = encoder or TextEncoder(definition, dtype)
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "ids": [ids + end_bytes for ids in encoder(batch["text"])],
            }
        )


def _train_compression_dictionary(
    docs: DataFrame, n_bytes: int, serialize: partial, layout: StoreLayout
) -> bytes:
    short_docs = docs.filter(octet_length("text") <= layout.sample_text_bytes)
    downsample_factor = n_bytes // (
        4 * layout.sample_rows * layout.sample_text_bytes + 1
    )
    sampled_keys = sample_by_hash(
        short_docs.select("key"), layout.sample_rows, downsample_factor
    )
    sample = short_docs.join(broadcast(sampled_keys), "key", "left_semi").distinct()
    buffers = (
        sample.mapInArrow(serialize, "doc_id bigint, ids binary")
        .toArrow()["ids"]
        .to_pylist()
    )
    try:
        zstd_dict = zstandard.train_dictionary(
            layout.dictionary_bytes, sorted(buffers), k=256, d=8, level=layout.level
        )
    except zstandard.ZstdError:
        return b""
    return zstd_dict.as_bytes()


def _write_frames(
    folder: str, dictionary: bytes, dtype: str, level: int, batches: Batches
) -> Batches:
    """Write a partition to one file and yield its index entries, with ``start`` relative to that file."""
    if (first_batch := next(batches, None)) is None:
        return
    zstd_dict = zstandard.ZstdCompressionDict(dictionary)
    compressor = zstandard.ZstdCompressor(
        level, zstd_dict, write_checksum=True, write_dict_id=False
    )
    fs, path = resolve_filesystem(folder)
    file_name = f"{TaskContext.get().partitionId():08d}-{uuid.uuid4().hex}.zst"
    offset = 0
    start = 0
    with fs.open_output_stream(f"{path}/{file_name}", compression=None) as stream:
        for batch in chain([first_batch], batches):
            buffers = batch["ids"].to_pylist()
            frames = list(map(compressor.compress, buffers))
            stream.write(b"".join(frames))
            offsets = np.cumsum([offset, *map(len, frames)])
            starts = (
                start + np.cumsum([0, *map(len, buffers)]) // np.dtype(dtype).itemsize
            )
            offset, start = offsets[-1], starts[-1]
            location_columns = {
                "file": [file_name] * len(frames),
                "offset": offsets[:-1],
                "n_bytes": np.diff(offsets),
            }
            token_columns = {"start": starts[:-1], "n_tokens": np.diff(starts)}
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], **location_columns, **token_columns}
            )


def _read_frames(
    folder: str, dictionary: bytes, dtype: str, as_bytes: bool, batches: Batches
) -> Batches:
    decompressor = zstandard.ZstdDecompressor(zstandard.ZstdCompressionDict(dictionary))
    fs, path = resolve_filesystem(folder)
    for batch in batches:
        for start, end in chunk_ranges(batch["n_tokens"].to_numpy(), _TOKENS_PER_BATCH):
            entries, arrays = batch[start:end], []
            frame_sizes = entries["n_bytes"].to_numpy()
            # Contiguous frames in a file share the same gap value and are coalesced into one range read.
            gaps = pa.array(
                entries["offset"].to_numpy() + frame_sizes - frame_sizes.cumsum()
            )
            byte_ranges = entries.append_column("gap", gaps).select(
                ["file", "gap", "offset", "n_bytes"]
            )
            for (file_name, _), contiguous_ranges in groupby(
                iter_rows([byte_ranges]), lambda entry: entry[:2]
            ):
                *_, offsets, lengths = zip(*contiguous_ranges)
                with fs.open_input_file(f"{path}/{file_name}") as source:
                    frames = pa.BufferReader(source.read_at(sum(lengths), offsets[0]))
                arrays += [
                    np.frombuffer(decompressor.decompress(frames.read(length)), dtype)
                    for length in lengths
                ]
            ids = (
                pa.array([ids.astype("<u4").tobytes() for ids in arrays])
                if as_bytes
                else to_list_array(arrays, np.int32)
            )
            yield entries.select(["doc_id", "start"]).append_column("ids", ids)
