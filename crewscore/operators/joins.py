"""Salted joins for skewed keys, plus semi-joins and Bloom filters for finding the rows affected by a change."""

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    ceil,
    coalesce,
    col,
    desc,
    explode,
    expr,
    isnotnull,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from crewscore.folders import checkpoint
from crewscore.functions.text import quoted

# Settings tables up to this size are inlined into the plan. Larger ones are joined.
MAX_INLINE_ROWS = 256
SHARDS = 16

ROWS_PER_TASK = 250_000
MAX_HOT_KEYS = 1024

# The Bloom filter uses one 64-bit word per few keys, up to 16 MiB. Beyond that, only the false positive rate grows.
KEYS_PER_WORD = 6
MAX_SIEVE_WORDS = 1 << 21
CANDIDATE = "_candidate"


def collect_if_small(
    settings: DataFrame, limit: int = MAX_INLINE_ROWS
) -> list[Row] | None:
    """Collect all rows of a small table, or return None if it has more than ``limit`` rows."""
    rows = settings.take(limit + 1)
    return rows if len(rows) <= limit else None


def hash_salt(columns: Sequence[str]) -> Column:
    """Return a salt in ``[0, SHARDS)``. It is deterministic, so a retried task partitions rows the same way."""
    return pmod(F.hash(*columns), lit(SHARDS))


def spread_join(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    spread_by: Sequence[str],
    how: str = "inner",
    rows_per_task: int | None = None,
    counts: DataFrame | None = None,
) -> DataFrame:
    """Run an inner or left join, salting hot keys with a hash of ``spread_by`` to mitigate skew.

    Keys with more than ``rows_per_task`` rows are hot, and the top ``MAX_HOT_KEYS`` are inlined into the plan.
    Only their ``lookup`` rows are replicated, once per salt bucket of that size. Any further hot key has under
    0.1% of the rows and is left to adaptive query execution. Streams cannot be counted upfront and are not salted.

    If a DataFrame of the ``keys`` and their ``count`` is already available, pass it as ``counts`` to avoid a shuffle.
    """
    key_hash = xxhash64(*(col(key).cast(rows.schema[key].dataType) for key in keys))
    key_counts = (
        rows.groupBy(key_hash).count()
        if counts is None
        else counts.select(key_hash, "count")
    )
    required_buckets = ceil(col("count") / (rows_per_task or ROWS_PER_TASK))
    skewed_counts = (
        key_counts.toDF("digest", "count")
        .withColumn("shares", required_buckets)
        .filter("shares > 1")
    )
    hot_keys = (
        []
        if rows.isStreaming
        else skewed_counts.orderBy(desc("shares"), "digest").take(MAX_HOT_KEYS)
    )
    if not hot_keys:
        return rows.join(lookup, list(keys), how)
    buckets_by_hash = expr(
        f"map({', '.join(f'{key.digest}L, {key.shares}' for key in hot_keys)})"
    )
    n_buckets = when(
        key_hash.isin([key.digest for key in hot_keys]), buckets_by_hash[key_hash]
    ).otherwise(1)
    salted = rows.withColumn("_share", pmod(F.hash(*spread_by), n_buckets))
    replicated_lookup = lookup.withColumn(
        "_share", explode(sequence(lit(0), n_buckets - 1))
    )
    return salted.join(replicated_lookup, [*keys, "_share"], how).drop("_share")


def semi_join_keys(df: DataFrame, keys: DataFrame) -> DataFrame:
    """Return the rows of ``df`` that match ``keys``. If Spark broadcasts the keys, ``df`` is not shuffled."""
    return df.join(keys.distinct(), keys.columns, "left_semi")


def split_by_keys(df: DataFrame, keys: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into the rows that match ``keys`` and the rows that do not."""
    return semi_join_keys(df, keys), df.join(keys.distinct(), keys.columns, "left_anti")


@dataclass(frozen=True)
class KeyFilter:
    """A Bloom filter over ``keys`` that may be too large to broadcast.

    Each key sets four bits in the small ``words`` table.
    """

    keys: DataFrame
    words: DataFrame
    n_words: int

    @classmethod
    def of(cls, keys: "DataFrame | KeyFilter") -> "KeyFilter":
        if isinstance(keys, KeyFilter):
            return keys
        return cls._sized(keys, min(keys.count() // KEYS_PER_WORD + 1, MAX_SIEVE_WORDS))

    def computed(self) -> "KeyFilter":
        """Return a copy with ``words`` checkpointed for reuse across jobs."""
        return replace(self, words=checkpoint(self.words))

    def mark(self, df: DataFrame) -> DataFrame:
        """Add the ``CANDIDATE`` flag, which is true for rows that may match one of the keys."""
        # Keys of different types only hash equally once cast to the common type that a join would use.
        coerced_keys = df.select(self.keys.columns).limit(0).union(self.keys)
        words = (
            self.words
            if coerced_keys.dtypes == self.keys.dtypes
            else self._sized(coerced_keys, self.n_words).words
        )
        word_index, mask = _bloom_word_and_mask(coerced_keys, self.n_words)
        probed = df.join(broadcast(words), word_index == col("_word"), "left")
        return probed.withColumn(
            CANDIDATE, col("_bits").bitwiseAND(mask).eqNullSafe(mask)
        ).drop(*words.columns)

    @classmethod
    def _sized(cls, keys: DataFrame, n_words: int) -> "KeyFilter":
        word_index, mask = _bloom_word_and_mask(keys, n_words)
        return cls(
            keys,
            keys.groupBy(word_index.alias("_word")).agg(bit_or(mask).alias("_bits")),
            n_words,
        )


def _bloom_word_and_mask(keys: DataFrame, n_words: int) -> tuple[Column, Column]:
    hash_sql = f"xxhash64({', '.join(f'CAST({quoted(name)} AS {dtype})' for name, dtype in keys.dtypes)})"
    mask_sql = " | ".join(
        f"shiftleft(1L, int(shiftright({hash_sql}, {shift}) & 63))"
        for shift in (0, 6, 12, 18)
    )
    return expr(f"pmod(shiftright({hash_sql}, 24), {n_words})"), expr(mask_sql)


def split_by_bloom_filter(
    df: DataFrame, keys: DataFrame | KeyFilter
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into candidate matches for ``keys`` and definite non-matches, without shuffling it.

    The candidates contain every match, including null keys, plus about 2% of the other rows as false positives,
    so an exact join must follow. Pass a ``KeyFilter`` when filtering by the same keys more than once.
    """
    flagged = KeyFilter.of(keys).mark(df)
    is_candidate = col(CANDIDATE)
    return flagged.filter(is_candidate).drop(CANDIDATE), flagged.filter(
        ~is_candidate
    ).drop(CANDIDATE)


def add_lookup_flag(
    rows: DataFrame,
    name: str,
    value: Column,
    lookup_values: DataFrame,
    spread_by: Sequence[str],
) -> DataFrame:
    """Add a boolean column indicating whether ``value`` is in the single-column table ``lookup_values``.

    The flag is never null, null values never match, and duplicate lookup entries do not add rows.
    """
    entries = lookup_values.toDF("_entry").filter("_entry IS NOT NULL")
    inlined = collect_if_small(entries)
    if inlined is not None:
        return rows.withColumn(
            name, coalesce(value.isin(sorted({row[0] for row in inlined})), lit(False))
        )
    lookup = entries.distinct().withColumn("_listed", lit(True))
    joined = spread_join(
        rows.withColumn("_entry", value), lookup, ["_entry"], spread_by, "left"
    )
    return joined.withColumn(name, isnotnull("_listed")).drop("_entry", "_listed")
