"""Corpus-wide line deduplication, by exact match or bounded edit distance.

Distinct lines are joined on their deletion neighbourhoods (Bocek et al., "Fast Similarity Search in Large
Dictionaries", 2007). A variant of a line contains ``max_edits`` placeholders, each replacing a character or
inserted where the other line may have an extra one. Two lines are within the edit distance threshold if and
only if they share a variant. All lines with the same variant are therefore within the threshold of each other,
so each is compared only with the earliest eligible one, avoiding an all-pairs comparison.

Lines within the threshold also share one of ``max_edits + 1`` segments. A line that shares no segment has no
near-duplicate, so it is pruned before variant generation. This prefilter does not affect the result.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    array,
    array_append,
    array_compact,
    array_distinct,
    array_join,
    array_prepend,
    array_repeat,
    array_size,
    btrim,
    coalesce,
    col,
    collect_set,
    concat,
    conv,
    count,
    explode,
    first,
    flatten,
    floor,
    lit,
    lpad,
    md5,
    posexplode,
    size,
    sort_array,
    split,
    substr,
    substring,
    transform,
    unhex,
    when,
    xxhash64,
    zip_with,
)

from crewscore.llm.batches import Batches, to_list_array, slice_batches, iter_rows
from crewscore.llm.documents import (
    document_key,
    with_document_key,
    staged,
    hint_merge_join,
)
from crewscore.llm.hashing import BASE, code_points, mix64, powers
from crewscore.operators.joins import spread_join

_MARK = np.uint64(1)
_VARIANTS_PER_BATCH = 1 << 19


@dataclass(frozen=True)
class LineDedupRule:
    """Line deduplication settings. Lines match within ``max_edits`` character insertions, deletions or substitutions.

    Leading and trailing spaces, tabs and carriage returns are ignored. Two lines that are both shorter than
    ``min_fuzzy_chars`` are often similar by chance, so they must match exactly. A line of n characters has
    about (2n) ** max_edits / max_edits! variants.
    """

    max_edits: int = 1
    min_fuzzy_chars: int = 12

    def __post_init__(self):
        if not 0 <= self.max_edits <= 2 or self.min_fuzzy_chars <= 2 * self.max_edits:
            raise ValueError(
                f"allow 0 to 2 edits, in lines more than twice that long: {self}"
            )


def find_duplicate_lines(
    docs: DataFrame, rule: LineDedupRule = LineDedupRule()
) -> DataFrame:
    """Return the document ``key`` and zero-based ``line_numbers`` of lines that duplicate an earlier line.

    Lines are split on line feeds and ordered by document, then by line number. The earlier line may itself be a
    duplicate. Blank lines never match. Duplicate rows count as one document and do not match each other.
    """
    lines = _explode_lines(docs)
    line_index = staged(
        lines.select(
            "place",
            unhex(md5("text")).alias("digest"),
            _segment_hashes(rule).alias("segments"),
        )
    )
    agg_exprs = (
        F.min("place").alias("first"),
        count("*").alias("count"),
        any_value("segments").alias("segments"),
    )
    distinct_lines = staged(line_index.groupBy("digest").agg(*agg_exprs))
    repeated_lines = distinct_lines.filter("count > 1")
    occurrences = spread_join(
        line_index,
        repeated_lines.select("digest", "first"),
        ["digest"],
        ["place"],
        counts=repeated_lines,
    )
    duplicates = occurrences.filter("place != first").select("place")
    if rule.max_edits:
        duplicates = duplicates.union(
            _find_near_duplicate_lines(lines, distinct_lines, rule)
        )
    line_number = conv(F.hex(substring("place", 17, 4)), 16, 10).cast("int")
    by_document = duplicates.groupBy(substring("place", 1, 16).alias("key"))
    return by_document.agg(sort_array(collect_set(line_number)).alias("line_numbers"))


def drop_duplicate_lines(
    docs: DataFrame,
    rule: LineDedupRule = LineDedupRule(),
    count_as: str | None = None,
    drop_emptied: bool = False,
) -> DataFrame:
    """Remove the lines reported by ``find_duplicate_lines`` from each row's ``text``.

    Null text stays null, and other columns are unchanged. If ``drop_emptied`` is set, rows left blank by the removal
    are dropped. ``count_as`` names a column for the number of lines removed, overwriting it if it already exists.
    """
    duplicates = staged(find_duplicate_lines(docs, rule))
    line_numbers = duplicates["line_numbers"]
    lines = split(docs["text"], "\n")
    joined = docs.join(
        hint_merge_join(duplicates), document_key(docs) == duplicates["key"], "left"
    )
    if drop_emptied:
        n_non_blank = size(F.filter(lines, lambda line: _trim_line(line) != ""))
        joined = joined.filter(
            line_numbers.isNull() | (size(line_numbers) < n_non_blank)
        )
    updates = {
        "text": when(line_numbers.isNull(), docs["text"]).otherwise(
            array_join(_mask_lines(lines, line_numbers), "\n")
        )
    }
    if count_as:
        updates[count_as] = coalesce(array_size(line_numbers), lit(0)).cast("bigint")
    return joined.withColumns(updates).drop(duplicates["key"], line_numbers)


def edit_variant_hashes(
    codes: np.ndarray, edits: int, start: int = 0
) -> Iterator[np.ndarray]:
    """Yield hashes of all variants of ``codes`` with ``edits`` placeholders substituted or inserted from ``start`` on."""
    if edits > 1:
        for position in range(start, len(codes) + 1):
            for suffix_start in range(position, min(position + 1, len(codes)) + 1):
                yield from edit_variant_hashes(
                    np.concatenate([codes[:position], [_MARK], codes[suffix_start:]]),
                    edits - 1,
                    position + 1,
                )
        return
    weights = powers(len(codes) + 1)
    prefix_hashes = np.cumulative_sum(codes * weights[:-1], include_initial=True)
    marked_prefixes = (prefix_hashes + _MARK * weights)[start:]
    suffix_hashes = (prefix_hashes[-1] - prefix_hashes)[start:]
    yield np.concatenate(
        [
            marked_prefixes[:-1] + suffix_hashes[1:],
            marked_prefixes + suffix_hashes * BASE,
        ]
    )


def is_within_edit_distance(left: np.ndarray, right: np.ndarray, edits: int) -> bool:
    """Check whether two code arrays are within edit distance ``edits`` by trying each edit at the first mismatch.

    Runs in linear time in the array length. Spark's ``levenshtein`` is quadratic even with a threshold.
    """
    if abs(len(left) - len(right)) > edits:
        return False
    mismatches = left[: len(right)] != right[: len(left)]
    if not mismatches.any():
        return True
    index = mismatches.argmax()
    suffix_pairs = (
        (left[index + 1 :], right[index + 1 :]),
        (left[index + 1 :], right[index:]),
        (left[index:], right[index + 1 :]),
    )
    return edits > 0 and any(
        is_within_edit_distance(*pair, edits - 1) for pair in suffix_pairs
    )


def _mask_lines(lines: Column, line_numbers: Column) -> Column:
    """Set the lines at ``line_numbers`` (which must be sorted) to null, using a boolean mask to run in linear time."""

    def build_mask_segment(previous: Column, current: Column) -> Column:
        return array_append(array_repeat(lit(False), current - previous - 1), True)

    mask = flatten(
        array_compact(
            zip_with(array_prepend(line_numbers, -1), line_numbers, build_mask_segment)
        )
    )
    return zip_with(
        lines, mask, lambda line, is_masked: when(~is_masked.eqNullSafe(True), line)
    )


def _explode_lines(docs: DataFrame) -> DataFrame:
    """Return one row per non-blank line, identified by ``place``: the document key followed by the line number."""
    trimmed = transform(split("text", "\n"), _trim_line)
    lines = with_document_key(docs).select(
        "key", posexplode(trimmed).alias("number", "text")
    )
    line_id = concat("key", unhex(lpad(F.hex("number"), 8, "0")))
    return lines.filter("text != ''").select(line_id.alias("place"), "text")


def _trim_line(line: Column) -> Column:
    return btrim(line, lit(" \t\r"))


def _segment_hashes(rule: LineDedupRule) -> Column:
    """Hash the segments that a line could share with a near-duplicate of equal or shorter length.

    At least one segment is unedited and has no more edits than segments on either side of it.
    This bounds how far the segment can shift (Li et al., "Pass-Join", 2011).
    """
    edits = rule.max_edits
    length = F.length("text").cast("bigint")
    hashes = []
    for length_diff in range(edits + 1):
        other_length = length - length_diff
        for index in range(edits + 1):
            start, end = (
                floor(other_length * boundary / (edits + 1))
                for boundary in (index, index + 1)
            )
            for shift in range(
                max(-index, length_diff - edits + index),
                min(index, length_diff + edits - index) + 1,
            ):
                segment = substr(
                    "text", (start + shift + 1).cast("int"), (end - start).cast("int")
                )
                hashes.append(xxhash64(other_length, lit(index), segment))
    return when(
        (length + edits >= rule.min_fuzzy_chars) & lit(edits > 0),
        array_distinct(array(*hashes)),
    )


def _find_near_duplicate_lines(
    lines: DataFrame, distinct_lines: DataFrame, rule: LineDedupRule
) -> DataFrame:
    """Return the first occurrence (``place``) of each distinct line that is a near-duplicate of an earlier line."""
    segments = distinct_lines.select(
        col("first").alias("place"), explode("segments").alias("segment")
    )
    shared_segments = staged(
        segments.groupBy("segment").count().filter("count > 1").select("segment")
    )
    candidates = staged(
        segments.join(hint_merge_join(shared_segments), "segment").select("place")
    )
    candidates = staged(
        lines.join(hint_merge_join(candidates), "place", "left_semi").distinct()
    )

    variant_hashes = candidates.mapInArrow(
        partial(_compute_variant_hashes, rule),
        "place binary, is_long boolean, hashes array<bigint>",
    )
    # Lines sharing a variant are distinct and differ only at its placeholders, so alphabet size bounds the partition size.
    variant_window = (
        Window.partitionBy("variant")
        .orderBy("place")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    earliest_long = first(when(col("is_long"), col("place")), ignorenulls=True).over(
        variant_window
    )
    earliest = when(col("is_long"), first("place").over(variant_window)).otherwise(
        earliest_long
    )
    variants = variant_hashes.select(
        "place", "is_long", explode("hashes").alias("variant")
    )
    earliest_matches = variants.select("place", earliest.alias("earlier"))
    pairs = (
        earliest_matches.filter("earlier < place")
        .distinct()
        .join(candidates.toDF("earlier", "earlier_text"), "earlier")
    )
    text_pairs = pairs.join(candidates, "place").select("place", "text", "earlier_text")
    return text_pairs.mapInArrow(
        partial(_filter_by_edit_distance, rule.max_edits), "place binary"
    )


def _filter_by_edit_distance(edits: int, batches: Batches) -> Batches:
    for batch in slice_batches(batches):
        pairs = iter_rows([batch.select(["text", "earlier_text"])])
        yield batch.select(["place"]).filter(
            [is_within_edit_distance(*map(code_points, pair), edits) for pair in pairs]
        )


def _compute_variant_hashes(rule: LineDedupRule, batches: Batches) -> Batches:
    line_ids = []
    is_long = []
    hashes = []
    n_variants = 0
    for line_id, text in iter_rows(slice_batches(batches)):
        for variant_hashes in edit_variant_hashes(
            mix64(code_points(text) + BASE), rule.max_edits
        ):
            line_ids.append(line_id)
            is_long.append(len(text) >= rule.min_fuzzy_chars)
            hashes.append(variant_hashes)
            n_variants += len(variant_hashes)
            if n_variants >= _VARIANTS_PER_BATCH:
                yield pa.record_batch(
                    {
                        "place": line_ids,
                        "is_long": is_long,
                        "hashes": to_list_array(hashes, np.int64),
                    }
                )
                line_ids = []
                is_long = []
                hashes = []
                n_variants = 0
    if line_ids:
        yield pa.record_batch(
            {
                "place": line_ids,
                "is_long": is_long,
                "hashes": to_list_array(hashes, np.int64),
            }
        )
