"""Near-duplicate document grouping with ProbMinHash, LSH banding and exact verification.

Two documents share an edge if their signatures match in a band and the probability Jaccard similarity of their
weighted word shingles meets the threshold. Groups are the connected components of the resulting graph.

An LSH bucket can be very large, so its candidate pairs are never fully materialized:

1. Exact duplicates are collapsed before bucketing.
2. Every member is compared with the bucket's leader. This resolves most buckets, regardless of size.
3. Oversized buckets caused by a common passage are pruned: a member is dropped if it shares too little of its
   shingle weight with other groups.
4. Buckets that still contain multiple groups are split into tiles of bounded size. Each task takes two tiles, unless
   both belong to the largest group, prunes pairs with a matrix product, and emits only edges that merge groups.

The result is identical to an all-pairs comparison within each bucket. Joins handle skew by distributing large
buckets and groups across multiple tasks.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    coalesce,
    col,
    count,
    explode,
    expr,
    greatest,
    inline,
    least,
    row_number,
    sort_array,
    struct,
    to_json,
    xxhash64,
)
from xxhash import xxh3_128_digest

from crewscore.llm.batches import Batches, to_list_array, slice_batches, iter_rows
from crewscore.llm.documents import (
    document_key,
    with_document_key,
    staged,
    hint_merge_join,
)
from crewscore.llm.hashing import WordHasher, mix64, powers
from crewscore.llm.probminhash import (
    Shingles,
    probability_jaccard,
    build_shingles,
    compute_signature,
    similarity_bounds,
)
from crewscore.operators.graphs import connected_components
from crewscore.operators.joins import spread_join

_ROUNDING = 1e-9
_TEXTS_PER_TASK = 2_000

# Per-member overhead added to the word count, so the tile size bounds both members and words.
_MEMBER_WORDS = 250
_TILE_WORDS = 250_000
_CROWD_TILES = 4


@dataclass(frozen=True)
class SimilarityRule:
    """Shingling, LSH banding and threshold settings for near-duplicate detection.

    Shingles are weighted by frequency. With the defaults, banding misses 6 in 100,000 pairs at similarity 0.8.
    """

    shingle_words: int = 5
    min_similarity: float = 0.8
    bands: int = 32
    band_slots: int = 6

    def __post_init__(self):
        if (
            min(self.shingle_words, self.bands, self.band_slots) < 1
            or not 0 < self.min_similarity <= 1
        ):
            raise ValueError(
                f"sizes must be positive, and similarity lies in (0, 1]: {self}"
            )


def near_duplicate_groups(
    docs: DataFrame, rule: SimilarityRule = SimilarityRule()
) -> DataFrame:
    """Assign each row to a near-duplicate group, returning ``key``, ``doc_id``, ``group_id`` and ``is_first``.

    ``group_id`` is the ``doc_id`` of the group's earliest document, and ``is_first`` flags that document.
    A text shorter than the shingle width is treated as a single shingle. Texts with no words, including null and
    empty texts, are grouped only with exact duplicates.
    """
    texts = with_document_key(docs)
    schema = "key binary, doc_id bigint, digest binary, n_words bigint, buckets array<bigint>"
    sketches = staged(texts.mapInArrow(partial(_compute_sketches, rule), schema))
    earliest = F.min(struct("key", "doc_id", "n_words", "buckets")).alias("first")
    digest_groups = sketches.groupBy("digest").agg(earliest, count("*").alias("count"))
    distinct_sketches = staged(digest_groups.select("digest", "count", "first.*"))

    roots = _link_near_duplicates(texts, distinct_sketches, rule).toDF(
        "original", "root"
    )
    roots_with_ids = spread_join(
        roots,
        distinct_sketches.selectExpr("key AS root", "doc_id AS root_id"),
        ["root"],
        ["original"],
    )
    groups = (
        distinct_sketches.withColumnRenamed("key", "original")
        .join(roots_with_ids, "original", "left")
        .selectExpr(
            "digest",
            "coalesce(root, original) AS root",
            "IF(root IS NULL, doc_id, root_id) AS group_id",
        )
    )
    grouped = spread_join(
        sketches, groups, ["digest"], ["key"], counts=distinct_sketches
    )
    return grouped.selectExpr("key", "doc_id", "group_id", "key = root AS is_first")


def drop_near_duplicates(
    docs: DataFrame, rule: SimilarityRule = SimilarityRule()
) -> DataFrame:
    """Return the earliest document of each group, unchanged and exactly once even if it has duplicate rows."""
    root_keys = staged(
        near_duplicate_groups(docs, rule).filter("is_first").select("key")
    )
    keyed_rows = docs.select(document_key(docs).alias("key"), struct("*").alias("row"))
    # Rows with the same key may differ in other columns of any type, so break ties by hashing their JSON.
    # Spark keeps one row per key in each task before the shuffle.
    dedup_window = Window.partitionBy("key").orderBy(
        xxhash64(to_json(col("row").dropFields("text")))
    )
    deduplicated = keyed_rows.withColumn(
        "number", row_number().over(dedup_window)
    ).filter("number = 1")
    return deduplicated.join(root_keys.distinct(), "key", "left_semi").select("row.*")


def _link_near_duplicates(
    texts: DataFrame, distinct_sketches: DataFrame, rule: SimilarityRule
) -> DataFrame:
    """Map each distinct text to its root, the earliest document in its group. Roots themselves are omitted."""
    bucket_entries = distinct_sketches.select(
        "key", "n_words", explode("buckets").alias("bucket")
    )
    shared_buckets = staged(
        bucket_entries.groupBy("bucket").count().filter("count > 1")
    )
    members = staged(
        spread_join(
            bucket_entries,
            hint_merge_join(shared_buckets.select("bucket")),
            ["bucket"],
            ["key"],
            counts=shared_buckets,
        )
    )
    texts = staged(
        texts.select("key", "text")
        .join(hint_merge_join(members.select("key")), "key", "left_semi")
        .distinct()
    )

    # Use the shortest member as leader: it has the least unique content, so it is the most likely to match the rest.
    leaders = staged(
        members.groupBy("bucket").agg(
            F.min(struct("n_words", "key"))["key"].alias("leader")
        )
    )
    candidates = spread_join(
        members, leaders, ["bucket"], ["key"], counts=shared_buckets
    ).filter("key != leader")
    roots = connected_components(staged(_verified(candidates, texts, rule)))

    candidates_with_roots = candidates.join(
        roots.toDF("key", "root"), "key", "left"
    ).withColumn("root", coalesce("root", "key"))
    members = _tile_unresolved_buckets(candidates_with_roots, shared_buckets)
    is_oversized = col("n_tiles") > _CROWD_TILES
    if not (oversized_buckets := members.filter(is_oversized)).isEmpty():
        retained_members = oversized_buckets.join(
            _filter_by_shared_weight(oversized_buckets, texts, rule), "key", "left_semi"
        )
        members = _tile_unresolved_buckets(
            members.filter(~is_oversized).unionByName(retained_members), shared_buckets
        )
    edges = staged(_tile_links(members, texts, rule))
    return roots if edges.isEmpty() else connected_components(roots.union(edges))


def _tile_unresolved_buckets(members: DataFrame, bucket_counts: DataFrame) -> DataFrame:
    """Return the members of buckets with multiple groups, each assigned a ``tile`` out of the bucket's ``n_tiles``.

    The first ``n_mixed`` tiles may contain any group. Any remaining tiles contain only the largest group.
    """
    members = members.select("bucket", "key", "root", "n_words")
    size_in_tiles = F.sum(col("n_words") + _MEMBER_WORDS) / _TILE_WORDS
    group_sizes = members.groupBy("bucket", "root").agg(size_in_tiles.alias("size"))
    bucket_stats = group_sizes.groupBy("bucket").agg(
        count("*").alias("n_groups"),
        F.sum("size").alias("size"),
        F.max(struct("size", "root")).alias("main"),
    )
    tile_counts = (
        bucket_stats.filter("n_groups > 1")
        .withColumn("main", expr("IF(size > 1, main, NULL)"))
        .selectExpr(
            "bucket",
            "main.root AS main_root",
            "ceil(size - coalesce(main.size, 0)) AS n_mixed",
            "n_mixed + ceil(coalesce(main.size, 0)) AS n_tiles",
        )
    )
    tile_expr = "IF(root = main_root, n_mixed + pmod(xxhash64(key), n_tiles - n_mixed), pmod(xxhash64(key), n_mixed))"
    unresolved_members = spread_join(
        members, staged(tile_counts), ["bucket"], ["key"], counts=bucket_counts
    )
    return staged(unresolved_members.withColumn("tile", expr(tile_expr)))


def _filter_by_shared_weight(
    members: DataFrame, texts: DataFrame, rule: SimilarityRule
) -> DataFrame:
    """Keep members that share enough shingle weight with other groups to reach the similarity threshold."""
    compute_shingles = partial(_compute_weighted_shingles, rule.shingle_words)
    member_texts = texts.join(
        members.select("key", xxhash64("root").alias("group")).distinct(), "key"
    )
    schema = "key binary, group bigint, shingle array<bigint>, share array<double>"
    weighted_shingles = staged(member_texts.mapInArrow(compute_shingles, schema))
    occurrences = weighted_shingles.select(
        "key", "group", inline(arrays_zip("shingle", "share"))
    )
    agg_exprs = (
        (F.min("group") != F.max("group")).alias("is_shared"),
        count("*").alias("count"),
    )
    shared_shingles = staged(
        occurrences.groupBy("shingle")
        .agg(*agg_exprs)
        .filter("is_shared")
        .select("shingle", "count")
    )
    shared_occurrences = spread_join(
        occurrences,
        hint_merge_join(shared_shingles.select("shingle")),
        ["shingle"],
        ["key"],
        counts=shared_shingles,
    )
    shared_weights = shared_occurrences.groupBy("key").agg(
        F.sum("share").alias("share")
    )
    return staged(
        shared_weights.filter(col("share") >= rule.min_similarity - 2 * _ROUNDING)
    )


def _tile_links(
    members: DataFrame, texts: DataFrame, rule: SimilarityRule
) -> DataFrame:
    """Compare tile pairs within each bucket and return the edges that merge groups with similar members."""

    def compare_tiles(table: pa.Table) -> pa.Table:
        hasher = WordHasher()
        tiles = table["tile"].to_numpy()
        shingles = [
            build_shingles(hasher(text), rule.shingle_words)
            for text in table["text"].to_pylist()
        ]
        groups = np.array(table["root"].combine_chunks().dictionary_encode().indices)
        left_rows = np.flatnonzero(tiles == tiles.min())
        right_rows = np.flatnonzero(tiles == tiles.max())
        upper_bounds = similarity_bounds(
            [shingles[row] for row in left_rows], [shingles[row] for row in right_rows]
        )
        edges = []
        for left, is_candidate in zip(
            left_rows, upper_bounds >= rule.min_similarity - 2 * _ROUNDING
        ):
            for right in right_rows[
                is_candidate & (groups[right_rows] != groups[left])
            ]:
                if groups[left] != groups[right] and _is_similar(
                    shingles[left], shingles[right], rule
                ):
                    groups[groups == groups[right]] = groups[left]
                    edges.append((left, right))
        return pa.table(
            [
                table["key"].take(endpoints)
                for endpoints in np.array(edges, int).reshape(-1, 2).T
            ],
            ["key", "other"],
        )

    partner_tiles = expr(
        "explode(sequence(0, IF(tile < n_mixed, n_tiles, n_mixed) - 1)) AS partner"
    )
    replicated = members.join(texts, "key").select(
        "bucket", "key", "root", "tile", "text", partner_tiles
    )
    tile_pairs = replicated.withColumn(
        "partner", sort_array(array("tile", "partner"))
    ).groupBy("bucket", "partner")
    return _pairs_to_edges(
        tile_pairs.applyInArrow(compare_tiles, "key binary, other binary")
    )


def _verified(
    candidates: DataFrame, texts: DataFrame, rule: SimilarityRule
) -> DataFrame:
    """Return ``(high, low)`` edges for the ``(key, leader)`` candidate pairs that meet the similarity threshold."""
    pairs = staged(candidates.select("key", "leader").distinct())
    with_leader_text = spread_join(
        pairs,
        texts.toDF("leader", "leader_text"),
        ["leader"],
        ["key"],
        rows_per_task=_TEXTS_PER_TASK,
    )
    text_pairs = with_leader_text.join(texts, "key").select(
        "key", "leader", "text", "leader_text"
    )
    return _pairs_to_edges(
        text_pairs.mapInArrow(
            partial(_filter_similar_pairs, rule), "key binary, leader binary"
        )
    )


def _pairs_to_edges(pairs: DataFrame) -> DataFrame:
    return pairs.select(
        greatest(*pairs.columns).alias("high"), least(*pairs.columns).alias("low")
    )


def _is_similar(left: Shingles, right: Shingles, rule: SimilarityRule) -> bool:
    return probability_jaccard(left, right) >= rule.min_similarity - _ROUNDING


def _compute_sketches(rule: SimilarityRule, batches: Batches) -> Batches:
    hasher = WordHasher()
    n_slots = rule.bands * rule.band_slots
    salts = powers(n_slots)
    for batch in slice_batches(batches):
        digests, n_words, buckets = [], [], []
        for text in batch["text"].to_pylist():
            word_hashes = hasher(text)
            signature = (
                compute_signature(
                    build_shingles(word_hashes, rule.shingle_words), n_slots
                )
                + salts
                if len(word_hashes)
                else word_hashes
            )
            buckets.append(mix64(signature).reshape(-1, rule.band_slots).sum(axis=1))
            digests.append(xxh3_128_digest(word_hashes.tobytes() or text.encode()))
            n_words.append(len(word_hashes))
        sketch_cols = {
            "digest": digests,
            "n_words": n_words,
            "buckets": to_list_array(buckets, np.int64),
        }
        yield pa.record_batch(
            {"key": batch["key"], "doc_id": batch["doc_id"], **sketch_cols}
        )


def _compute_weighted_shingles(width: int, batches: Batches) -> Batches:
    hasher = WordHasher()
    for batch in slice_batches(batches):
        doc_shingles = [
            build_shingles(hasher(text), width) for text in batch["text"].to_pylist()
        ]
        hashes = to_list_array([shingles.hashes for shingles in doc_shingles], np.int64)
        normalized_weights = to_list_array(
            [shingles.weights / shingles.weights.sum() for shingles in doc_shingles],
            np.float64,
        )
        yield pa.record_batch(
            {
                "key": batch["key"],
                "group": batch["group"],
                "shingle": hashes,
                "share": normalized_weights,
            }
        )


def _filter_similar_pairs(rule: SimilarityRule, batches: Batches) -> Batches:
    hasher = WordHasher()
    for batch in slice_batches(batches):
        pairs = list(iter_rows([batch.select(["text", "leader_text"])]))
        shingles = {
            text: build_shingles(hasher(text), rule.shingle_words)
            for text in set().union(*pairs)
        }
        is_match = [
            _is_similar(shingles[left], shingles[right], rule) for left, right in pairs
        ]
        yield batch.select(["key", "leader"]).filter(is_match)
