"""Document sharding with Maglev consistent hashing.

Each shard has its own permutation of the slots in a prime-sized lookup table, and shards are assigned their
next free slot in round-robin order (Eisenbud et al., NSDI 2016). Slot counts therefore differ by at most
one, and adding or removing a shard moves few documents between the other shards.
"""

import hashlib
import math
from collections.abc import Iterator, Sequence
from itertools import cycle, islice

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, pmod, xxhash64

from crewscore.llm.documents import document_key

TABLE_SIZE = 65_537

# These limits cap the size of the broadcast lookup table.
MAX_TABLE_SIZE = 1 << 20
MAX_NAME_BYTES = 64


def make_shard_names(n_shards: int) -> list[str]:
    """Generate ``n_shards`` shard names. Existing names remain stable when shards are added."""
    return [f"shard-{index:05d}" for index in range(n_shards)]


def build_lookup_table(shards: Sequence[str], size: int = TABLE_SIZE) -> list[str]:
    """Build the slot-to-shard lookup table. The result is independent of the order of ``shards``."""
    if not 2 <= size <= MAX_TABLE_SIZE or any(
        size % factor == 0 for factor in range(2, math.isqrt(size) + 1)
    ):
        raise ValueError(
            f"the table size must be a prime of at most {MAX_TABLE_SIZE}, not {size}"
        )
    if not 0 < len(set(shards)) == len(shards) <= size:
        raise ValueError(f"there must be 1 to {size} shards, each with its own name")
    if not all(0 < len(shard.encode()) <= MAX_NAME_BYTES for shard in shards):
        raise ValueError(f"a shard's name must have 1 to {MAX_NAME_BYTES} bytes")
    permutations = {shard: _slot_permutation(shard, size) for shard in sorted(shards)}
    table = [""] * size
    for shard in islice(cycle(permutations), size):
        table[next(slot for slot in permutations[shard] if not table[slot])] = shard
    return table


def assign_shards(
    docs: DataFrame, shards: Sequence[str], table_size: int = TABLE_SIZE
) -> DataFrame:
    """Add or replace the ``slot`` and ``shard`` columns, without a shuffle.

    The slot is a hash of ID and text, so duplicate texts, large sources and documents without an ID are
    distributed evenly, while duplicate rows go to the same shard. Null text is treated as empty.
    """
    slots = pa.table(
        {
            "slot": pa.array(range(table_size), pa.int32()),
            "shard": build_lookup_table(shards, table_size),
        }
    )
    lookup_df = broadcast(docs.sparkSession.createDataFrame(slots))
    slotted_df = docs.drop("slot", "shard").withColumn(
        "slot", pmod(xxhash64(document_key(docs)), table_size).cast("int")
    )
    return slotted_df.join(
        lookup_df, slotted_df["slot"] == lookup_df["slot"], "left"
    ).drop(lookup_df["slot"])


def write_shards(
    docs: DataFrame, path: str, shards: Sequence[str], table_size: int = TABLE_SIZE
) -> DataFrame:
    """Write Parquet partitioned by shard to a new ``path``, and return the data read back from it.

    Oversized shards are split across multiple write tasks.
    """
    sharded_df = assign_shards(docs, shards, table_size)
    sharded_df.hint("rebalance", "shard").write.partitionBy("shard").parquet(
        path, compression="zstd"
    )
    return docs.sparkSession.read.schema(sharded_df.schema).parquet(path)


def _slot_permutation(shard: str, size: int) -> Iterator[int]:
    """Iterate over slots in the shard's preference order. Any stride covers all slots because ``size`` is prime."""
    digest = hashlib.sha256(shard.encode()).digest()
    offset = int.from_bytes(digest[:16]) % size
    stride = int.from_bytes(digest[16:]) % (size - 1) + 1
    return ((offset + rank * stride) % size for rank in range(size))
