"""Batching and serialization helpers that limit task memory usage and shuffle size."""

import ctypes
import pickle
import sys
from collections.abc import Iterable, Iterator
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard

Batches = Iterator[pa.RecordBatch]

SLICE_BYTES = 2 << 20


def chunk_ranges(sizes: np.ndarray, target_size: int) -> Iterator[tuple[int, int]]:
    """Return consecutive index ranges whose sizes each sum to about ``target_size``. Items are never split."""
    starts = np.flatnonzero(
        np.diff((np.cumsum(sizes) - sizes) // target_size, prepend=-1)
    ).tolist()
    return zip(starts, [*starts[1:], len(sizes)])


def slice_batches(batches: Iterable[pa.RecordBatch]) -> Batches:
    """Split record batches into slices with about ``SLICE_BYTES`` of ``text`` each."""
    for batch in batches:
        for start, end in chunk_ranges(
            pc.binary_length(batch["text"]).to_numpy(), SLICE_BYTES
        ):
            yield batch[start:end]


def iter_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    """Yield each row of the record batches as a tuple."""
    for batch in batches:
        yield from zip(*(column.to_pylist() for column in batch.columns))


def to_list_array(arrays: list[np.ndarray], dtype: type) -> pa.ListArray:
    """Build an Arrow list array from one NumPy array per row."""
    offsets = np.cumsum([0, *map(len, arrays)], dtype=np.int32)
    return pa.ListArray.from_arrays(
        offsets, np.concatenate(arrays).astype(dtype, copy=False)
    )


def release_memory() -> None:
    """Release freed memory to the OS. Arrow and glibc would otherwise retain it until the process exits."""
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and (
        malloc_trim := getattr(ctypes.CDLL(None), "malloc_trim", None)
    ):
        malloc_trim(ctypes.c_size_t(0))


def pack(value: Any, level: int = 1) -> bytes:
    """Pickle and compress a plain value for transfer between tasks."""
    return zstandard.compress(pickle.dumps(value), level)


def unpack(packed: bytes) -> Any:
    return pickle.loads(zstandard.decompress(packed))
