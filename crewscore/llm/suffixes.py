"""Exact substring deduplication using a distributed suffix sort.

Only a subset of suffixes is sorted. Each window of ``min_bytes`` selects a content-defined anchor near its
start (Schleimer et al., "Winnowing", 2003), so identical windows select the same anchor and adjacent windows
usually share one. A suffix runs from an anchor to the end of its last window, and includes the left context
back to the start of its first window. The result is identical to sorting all suffixes.

1. Each task sorts its suffixes into bounded runs, recording spans for duplicates and emitting only one copy.
2. Runs are hash-partitioned into buckets by each suffix's prefix, front-coded and shuffled.
3. Each bucket's runs are merged with a loser tree, over multiple levels if they exceed the fan-in.
4. Longest common prefixes (LCPs) in the merged order are extended backwards from the anchors to give the repeats.

A prefix shared by many distinct suffixes would skew its bucket. The affected windows therefore select
anchors closer to their start, lengthening the partition prefix until it distinguishes them.

Repeated word-level passages are found by running the same sort on a fixed-width code for each word.
"""

import math
from bisect import bisect
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_join,
    array_prepend,
    coalesce,
    col,
    collect_list,
    count_if,
    desc,
    length,
    pmod,
    sort_array,
    struct,
    substr,
    xxhash64,
    zip_with,
)
from xxhash import xxh3_64_intdigest

from crewscore.llm.batches import Batches, slice_batches, iter_rows
from crewscore.llm.documents import (
    with_document_key,
    staged,
    text_bytes,
    hint_merge_join,
)
from crewscore.llm.hashing import BASE, WordHasher
from crewscore.llm.string_sort import (
    SortedRun,
    common_prefix,
    front_encode,
    merge_runs,
    read_run,
)

# Skew detection samples one in CROWD_SAMPLING documents and sends tasks at most MAX_CROWDED skewed prefixes
# per prefix length. Both settings affect only load balancing.
CROWD_SAMPLING = 64
MAX_CROWDED = 50_000

# Word codes store six hash bits per ASCII byte. Only the first byte has the marker bit, keeping matches aligned.
_CODE_BYTES = 6
_CODE_MASK = 0x3F3F3F3F3F3F
_CODE_MARK = 0x40

_GRAM = 8
_PIECE_BYTES = 1 << 18
_EXCHANGED = (
    "bucket bigint, cohort bigint, run binary, key binary, start bigint, end bigint"
)
_SPANS = pa.schema({"key": pa.binary(), "start": pa.int64(), "end": pa.int64()})
_ROWS = pa.schema(
    [("bucket", pa.int64()), ("cohort", pa.int64()), ("run", pa.binary()), *_SPANS]
)

# (depth byte + bytes from the anchor onward, reversed left context, document key, anchor offset)
Suffix = tuple[bytes, bytes, bytes, int]

# Encodes text inside the sort task to avoid materializing an encoded copy of the corpus.
BatchEncoder = Callable[[Batches], Batches]


@dataclass(frozen=True)
class RepeatRule:
    """Minimum repeat length (``min_bytes``), target run size (``run_bytes``) and target runs per merge (``fan_in``)."""

    min_bytes: int = 400
    run_bytes: int = 24 << 20
    fan_in: int = 2048

    def __post_init__(self):
        if self.min_bytes < _GRAM or self.run_bytes < 1 or self.fan_in < 2:
            raise ValueError(
                f"repeats have at least {_GRAM} bytes, runs one, and a merge two runs: {self}"
            )

    @property
    def reaches(self) -> list[int]:
        """Number of candidate anchor positions at the start of a window, for each depth."""
        widths = [min(self.min_bytes * 4 // 5, self.min_bytes - _GRAM + 1)]
        while widths[-1] > 1:
            widths.append(max(1, widths[-1] // 8))
        return widths

    @property
    def beginnings(self) -> list[int]:
        """Minimum LCP length of two suffixes that share a window, for each depth."""
        return [self.min_bytes - width + 2 for width in self.reaches]


def find_repeated_spans(docs: DataFrame, rule: RepeatRule = RepeatRule()) -> DataFrame:
    """Return ``key`` and maximal ``spans`` (``start``/``end`` UTF-8 byte offsets) for each document with repeats.

    Spans cover every substring of ``min_bytes`` that also occurs elsewhere, in the same document or another.
    Occurrences may overlap, all are reported (including the first), and duplicate rows count separately.
    """
    texts_df = with_document_key(docs).select("key", "text")
    return _find_spans_by_suffix_sort(texts_df, text_bytes(texts_df), rule)


def find_repeated_passages(
    docs: DataFrame, min_words: int, rule: RepeatRule = RepeatRule()
) -> DataFrame:
    """Like ``find_repeated_spans`` for ``min_words`` words. ``passages`` are zero-based, half-open word ranges.

    Case, whitespace, punctuation and ``rule.min_bytes`` are ignored. Words are compared by a 36-bit hash.
    """
    if min_words < 2:
        raise ValueError(f"a passage has at least two words: {min_words}")
    texts_df = with_document_key(docs).select("key", "text")
    n_bytes = text_bytes(texts_df.mapInArrow(_encode_words, "key binary, text string"))
    spans = _find_spans_by_suffix_sort(
        texts_df,
        n_bytes,
        replace(rule, min_bytes=min_words * _CODE_BYTES),
        _encode_words,
    )
    start = f"(span.start + {_CODE_BYTES - 1}) DIV {_CODE_BYTES}"
    end = f"span.end DIV {_CODE_BYTES}"
    return spans.selectExpr(
        "key",
        f"transform(spans, span -> struct({start} AS start, {end} AS end)) AS passages",
    )


def remove_repeats(
    docs: DataFrame, rule: RepeatRule = RepeatRule(), passage_words: int | None = None
) -> DataFrame:
    """Remove ``find_repeated_spans`` matches, returning ``doc_id``, ``n_bytes``, ``spans`` and ``kept`` per row.

    ``kept`` is the remaining text, as binary because a span may split a character. Null text is treated as empty.
    ``passage_words`` adds ``passages`` from ``find_repeated_passages``, which are reported but not removed.
    """
    joined_df = with_document_key(docs).join(
        hint_merge_join(staged(find_repeated_spans(docs, rule))), "key", "left"
    )
    passage_cols = []
    if passage_words is not None:
        joined_df = joined_df.join(
            hint_merge_join(staged(find_repeated_passages(docs, passage_words, rule))),
            "key",
            "left",
        )
        passage_cols = [coalesce("passages", array()).alias("passages")]
    binary_df = joined_df.withColumns(
        {"data": col("text").cast("binary"), "spans": coalesce("spans", array())}
    )
    kept_segments = zip_with(
        array_prepend("spans.end", 0),
        array_append("spans.start", length("data")),
        lambda start, end: substr(
            "data", (start + 1).cast("int"), (end - start).cast("int")
        ).cast("string"),
    )
    kept_bytes = array_join(kept_segments, "").cast("binary")
    n_bytes = length("data").cast("bigint")
    return binary_df.select(
        "doc_id",
        n_bytes.alias("n_bytes"),
        "spans",
        kept_bytes.alias("kept"),
        *passage_cols,
    )


def iter_anchor_spans(
    data: bytes, window_size: int, search_width: int
) -> Iterator[tuple[int, int, int]]:
    """Iterate over ``(start, anchor, end)`` tuples, each spanning all windows that select that anchor."""
    n_windows = len(data) - window_size + 1
    ngrams = np.ndarray(n_windows + search_width - 1, "<u8", data, strides=(1,))
    minimizers = (ngrams * BASE + BASE) >> 24 << 24 | np.arange(
        len(ngrams), dtype=np.uint64
    )
    width = 1
    while width < search_width:
        step = min(width, search_width - width)
        minimizers = np.minimum(minimizers[:-step], minimizers[step:])
        width = width + step
    boundaries = ((minimizers[1:] != minimizers[:-1]).nonzero()[0] + 1).tolist()
    starts = [0, *boundaries]
    ends = [stop - 1 + window_size for stop in (*boundaries, n_windows)]
    return zip(starts, (minimizers[starts] & 0xFFFFFF).tolist(), ends)


def _find_spans_by_suffix_sort(
    texts_df: DataFrame, n_bytes: int, rule: RepeatRule, encoder: BatchEncoder = iter
) -> DataFrame:
    suffix_bytes = n_bytes * (1 + 2 * rule.min_bytes / (rule.reaches[0] + 1))
    n_runs = max(2, math.ceil(suffix_bytes / rule.run_bytes))
    n_levels = math.ceil(math.log(n_runs, rule.fan_in))
    fan_out = math.ceil(n_runs ** (1 / n_levels))
    first_shape, *merge_shapes = (
        (fan_out**level, fan_out ** (n_levels - level))
        for level in range(1, n_levels + 1)
    )

    # Sort within partitions so that a retried task produces the same runs.
    make_runs = partial(
        _emit_sorted_runs,
        rule,
        _find_skewed_prefixes(texts_df, rule, encoder),
        *first_shape,
    )
    runs_df = texts_df.sortWithinPartitions("key").mapInArrow(
        lambda batches: make_runs(encoder(batches)), _EXCHANGED
    )
    for shape in merge_shapes:
        runs_df = runs_df.groupBy("bucket", "cohort").applyInArrow(
            _make_merge_and_partition(rule, *shape), _EXCHANGED
        )
    spans = runs_df.groupBy("bucket").applyInArrow(
        _make_merge_and_match(rule), "key binary, start bigint, end bigint"
    )
    return _merge_overlapping_spans(spans)


def _encode_words(batches: Batches) -> Batches:
    hasher = WordHasher()
    for batch in slice_batches(batches):
        doc_codes = (
            (hasher(text) & _CODE_MASK | _CODE_MARK).astype("<u8")
            for text in batch["text"].to_pylist()
        )
        encoded_texts = [
            codes.view(np.uint8).reshape(-1, 8)[:, :_CODE_BYTES].tobytes()
            for codes in doc_codes
        ]
        yield batch.select(["key"]).append_column(
            "text", pa.array(encoded_texts, pa.string())
        )


class _SpanAccumulator:
    """Collects repeated byte ranges per document, merging each with the previous range if they overlap or touch."""

    def __init__(self):
        self._ranges = defaultdict(list)

    def add(self, suffix: Suffix, backward_lcp: int, shared: int) -> None:
        _, _, key, anchor = suffix
        ranges = self._ranges[key]
        start = anchor - backward_lcp
        end = anchor + shared - 1
        if ranges and start <= ranges[-1][1] and end >= ranges[-1][0]:
            previous = ranges.pop()
            start = min(start, previous[0])
            end = max(end, previous[1])
        ranges.append((start, end))

    def add_whole(self, suffix: Suffix) -> None:
        self.add(suffix, len(suffix[1]), len(suffix[0]))

    def rows(self) -> list[dict]:
        return [
            {"key": key, "start": start, "end": end}
            for key, spans in self._ranges.items()
            for start, end in spans
        ]


class _RunBuilder:
    """Collects the distinct suffixes for one run and records the spans of duplicates."""

    def __init__(self, rule: RepeatRule, crowded: frozenset[int]):
        self._window = rule.min_bytes
        self._reaches = rule.reaches
        self._beginnings = rule.beginnings
        self._crowded, self._seen = crowded, {}
        self.suffixes = []
        self.spans = _SpanAccumulator()
        self.size = 0

    def add(self, key: bytes, data: bytes, offset: int, depth: int = 0) -> None:
        depth_tag = bytes([depth])
        prefix_len = self._beginnings[depth]
        for start, anchor, end in iter_anchor_spans(
            data, self._window, self._reaches[depth]
        ):
            suffix = (
                depth_tag + data[anchor:end],
                data[start:anchor][::-1],
                key,
                offset + anchor,
            )
            self.size += end - start
            first_seen = self._seen.setdefault(suffix[:2], suffix)
            if first_seen is not suffix:
                self.spans.add_whole(suffix)
                if first_seen:
                    self.spans.add_whole(first_seen)
                    self._seen[suffix[:2]] = None
            elif self._crowded and _hash(suffix[0][:prefix_len]) in self._crowded:
                self.add(key, data[start:end], offset + start, depth + 1)
            else:
                self.suffixes.append(suffix)


def _hash(data: bytes) -> int:
    return xxh3_64_intdigest(data) >> 1


def _build_runs(
    rule: RepeatRule, crowded: frozenset[int], batches: Batches
) -> Iterator[_RunBuilder]:
    run = _RunBuilder(rule, crowded)
    for key, text in iter_rows(slice_batches(batches)):
        data = text.encode()
        for offset in range(0, len(data) - rule.min_bytes + 1, _PIECE_BYTES):
            run.add(
                key, data[offset : offset + _PIECE_BYTES + rule.min_bytes - 1], offset
            )
            if run.size >= rule.run_bytes:
                yield run
                run = _RunBuilder(rule, crowded)
    yield run


def _find_skewed_prefixes(
    texts_df: DataFrame, rule: RepeatRule, encoder: BatchEncoder = iter
) -> frozenset[int]:
    """Return the hashes of prefixes estimated to have enough distinct suffixes to fill a run on their own."""
    sample_df = staged(texts_df.filter(pmod(xxhash64("key"), CROWD_SAMPLING) == 0))
    skewed = frozenset()
    prefix_lens = rule.beginnings
    threshold = max(1, rule.run_bytes // rule.min_bytes // CROWD_SAMPLING)

    def hash_suffixes(
        depth: int, known_skewed: frozenset[int], batches: Batches
    ) -> Batches:
        for run in _build_runs(rule, known_skewed, encoder(batches)):
            suffixes = [
                (string, left_context)
                for string, left_context, *_ in run.suffixes
                if string[0] == depth
            ]
            prefix_hashes = pa.array(
                [_hash(string[: prefix_lens[depth]]) for string, _ in suffixes],
                pa.int64(),
            )
            suffix_hashes = pa.array(
                [_hash(string + left_context) for string, left_context in suffixes],
                pa.int64(),
            )
            yield pa.record_batch({"beginning": prefix_hashes, "suffix": suffix_hashes})

    for depth in range(len(prefix_lens) - 1):
        hashes_df = sample_df.mapInArrow(
            partial(hash_suffixes, depth, skewed), "beginning bigint, suffix bigint"
        ).distinct()
        counts_df = (
            hashes_df.groupBy("beginning").count().filter(col("count") > threshold)
        )
        top_prefixes = (
            counts_df.orderBy(desc("count"), "beginning").limit(MAX_CROWDED).collect()
        )
        if not top_prefixes:
            break
        skewed |= {row["beginning"] for row in top_prefixes}
    return skewed


def _partition_run(
    rule: RepeatRule,
    suffixes: Iterable[Suffix],
    spans: _SpanAccumulator,
    n_buckets: int,
    cohort: int,
) -> pa.Table:
    """Partition sorted suffixes into one front-coded run per bucket, passing through spans already found."""
    prefix_lens = rule.beginnings
    buckets = defaultdict(list)
    for suffix in suffixes:
        string = suffix[0]
        buckets[_hash(string[: prefix_lens[string[0]]]) % n_buckets].append(suffix)
    rows = [
        {"bucket": bucket, "run": front_encode(run)} for bucket, run in buckets.items()
    ]
    rows += [
        {"bucket": _hash(span["key"]) % n_buckets, **span} for span in spans.rows()
    ]
    return pa.Table.from_pylist([{"cohort": cohort, **row} for row in rows], _ROWS)


def _emit_sorted_runs(
    rule: RepeatRule,
    crowded: frozenset[int],
    n_buckets: int,
    n_cohorts: int,
    batches: Batches,
) -> Batches:
    first_run_id = _hash(TaskContext.get().partitionId().to_bytes(4))
    for run_id, run in enumerate(_build_runs(rule, crowded, batches), first_run_id):
        yield from _partition_run(
            rule, sorted(run.suffixes), run.spans, n_buckets, run_id % n_cohorts
        ).to_batches()


def _merge_packed_runs(rows: pa.Table) -> SortedRun:
    return merge_runs([read_run(run) for run in rows["run"].drop_null().to_pylist()])


def _make_merge_and_partition(rule: RepeatRule, n_buckets: int, n_cohorts: int):
    def merge_and_partition(rows: pa.Table) -> pa.Table:
        spans = _SpanAccumulator()
        cohort = rows["cohort"][0].as_py() % n_cohorts
        partitioned = _partition_run(
            rule,
            _deduplicate_suffixes(_merge_packed_runs(rows), spans),
            spans,
            n_buckets,
            cohort,
        )
        prior_spans = rows.select(_SPANS.names).drop_null().to_pylist()
        span_rows = [
            {"bucket": _hash(span["key"]) % n_buckets, "cohort": cohort, **span}
            for span in prior_spans
        ]
        return pa.concat_tables([partitioned, pa.Table.from_pylist(span_rows, _ROWS)])

    return merge_and_partition


def _deduplicate_suffixes(
    merged_run: SortedRun, spans: _SpanAccumulator
) -> Iterator[Suffix]:
    seen_by_context = {}
    for lcp, suffix in merged_run:
        if lcp < len(suffix[0]):
            seen_by_context = {}
        first_seen = seen_by_context.setdefault(suffix[1], suffix)
        if first_seen is suffix:
            yield suffix
        else:
            spans.add_whole(first_seen)
            spans.add_whole(suffix)


def _make_merge_and_match(rule: RepeatRule):
    def merge_and_match(rows: pa.Table) -> pa.Table:
        matched_spans = pa.Table.from_pylist(
            _find_matching_spans(rule, _merge_packed_runs(rows)).rows(), _SPANS
        )
        return pa.concat_tables(
            [matched_spans, rows.select(_SPANS.names).drop_null().cast(_SPANS)]
        )

    return merge_and_match


def _find_matching_spans(rule: RepeatRule, merged_run: SortedRun) -> _SpanAccumulator:
    """Find spans where suffixes match over a full window, extending in both directions from their anchors.

    Adjacent intervals of the sorted order are merged by descending LCP, smaller into larger. Each interval
    stays sorted by reversed left context, so the longest backward match is always with a neighbour.
    """
    spans, prefix_lens, stack, interval = _SpanAccumulator(), rule.beginnings, [], []

    def merge_intervals(min_lcp: int, interval: list) -> list:
        while stack and stack[-1][0] >= min_lcp:
            lcp, previous = stack.pop()
            smaller, interval = sorted((interval, previous), key=len)
            for entry in smaller:
                insert_idx = bisect(interval, entry)
                for neighbour in interval[max(insert_idx - 1, 0) : insert_idx + 1]:
                    backward_lcp = common_prefix(entry[0], neighbour[0])
                    if backward_lcp + lcp > rule.min_bytes:
                        spans.add(entry[1], backward_lcp, lcp)
                        spans.add(neighbour[1], backward_lcp, lcp)
                interval.insert(insert_idx, entry)
        return interval

    for lcp, suffix in merged_run:
        if lcp >= prefix_lens[suffix[0][0]]:
            stack.append((lcp, merge_intervals(lcp, interval)))
        elif stack:
            merge_intervals(0, interval)
        interval = [(suffix[1], suffix)]
    merge_intervals(0, interval)
    return spans


def _merge_overlapping_spans(spans: DataFrame) -> DataFrame:
    window = Window.partitionBy("key").orderBy("start", "end")
    prev_max_end = F.max("end").over(window.rowsBetween(Window.unboundedPreceding, -1))
    flagged_df = spans.distinct().withColumn("opens", col("start") > prev_max_end)
    numbered_df = flagged_df.withColumn("number", count_if("opens").over(window))
    merged_df = numbered_df.groupBy("key", "number").agg(
        F.min("start").alias("start"), F.max("end").alias("end")
    )
    return merged_df.groupBy("key").agg(
        sort_array(collect_list(struct("start", "end"))).alias("spans")
    )
