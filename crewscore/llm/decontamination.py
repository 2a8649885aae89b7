"""Detect benchmark contamination in documents with SimHash, using only DataFrame functions.

For each distinct item length, a window of that many words slides over each document. Windows and items get
a 64-bit SimHash of their words (Charikar, STOC 2002). Fingerprints are split into four blocks, and two within
Hamming distance ``radius`` differ in at most ``radius // 4`` bits of some block (multi-index hashing, Norouzi
et al., CVPR 2012). One side is expanded to all such block values, so an equi-join finds every pair within the
radius. A few similar pairs fall outside any practical radius, and are found by joining on each item's rarest
shingles. Candidate pairs are then verified by the weighted Jaccard similarity of their shingles.

Most windows need no fingerprint. A matching window must share most of its shingles with items of its length,
so spans with too few such shingles are pruned. Pruning does not affect the results.

In scripts that are written without spaces, each character counts as a word.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_intersect,
    array_position,
    array_remove,
    array_repeat,
    bit_count,
    broadcast,
    call_function,
    col,
    collect_list,
    collect_set,
    concat_ws,
    count,
    count_if,
    explode,
    explode_outer,
    expr,
    flatten,
    floor,
    get,
    getbit,
    greatest,
    inline,
    lag,
    least,
    lit,
    lower,
    min_by,
    posexplode,
    posexplode_outer,
    regexp_replace,
    row_number,
    sequence,
    shiftleft,
    shiftrightunsigned,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from crewscore.llm.documents import (
    WORD_CHARACTERS,
    document_key,
    with_document_key,
    staged,
    hint_merge_join,
)

# Broadcast threshold for benchmark-derived tables, whose rows are at most 32 bytes. Larger tables are shuffled.
MAX_BROADCAST_ROWS = 2_000_000

_BLOCKS, _BLOCK_BITS = 4, 16
_ROUNDING = 1e-9

# Thai and Lao, Myanmar, Khmer, kana and Han.
_UNSPACED = (
    r"\x{E00}-\x{EFF}\x{1000}-\x{109F}\x{1780}-\x{17FF}\x{3005}-\x{30FF}\x{31F0}-\x{31FF}"
    r"\x{3400}-\x{9FFF}\x{F900}-\x{FAFF}\x{FF66}-\x{FF9F}\x{20000}-\x{3FFFF}"
)


@dataclass(frozen=True)
class ContaminationRule:
    """Matching criteria: a window matches an item if their similarity is at least ``min_similarity``.

    Shingles are weighted by frequency. An item shorter than one shingle requires an exact word sequence match.
    ``radius`` affects performance only, not results.
    """

    shingle_words: int = 5
    min_similarity: float = 0.8
    radius: int = 15

    def __post_init__(self):
        if (
            self.shingle_words < 1
            or not 0 < self.min_similarity <= 1
            or not 0 <= self.radius < 20
        ):
            raise ValueError(
                f"shingles need a word, similarity lies in (0, 1] and the radius in 0 to 19: {self}"
            )


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, rule: ContaminationRule = ContaminationRule()
) -> DataFrame:
    """Return one row per document and matching ``(item_id, text)`` item of ``benchmark``.

    The columns are ``key``, ``doc_id``, ``item_id``, and the ``similarity`` and zero-based ``first_word`` of the
    best window. Ties go to the earliest window. A text shorter than an item is treated as a single window.
    Null and empty texts on either side never match, and duplicate rows count once.
    """
    numbered_items = staged(_assign_item_numbers(benchmark))
    distinct_items = numbered_items.select("item", "words").distinct()
    is_short = size("words") < rule.shingle_words
    items = staged(_add_fingerprints(distinct_items.filter(~is_short), rule))
    windows = _add_fingerprints(
        _explode_windows(staged(_find_candidate_spans(docs, items, rule))), rule
    )
    pair_cols = ("key", "doc_id", "first_word", "shingles", "item")
    within_radius = _find_candidates_within_radius(windows, items, rule.radius).select(
        *pair_cols
    )
    beyond_radius = _find_candidates_beyond_radius(windows, items, rule).select(
        *pair_cols
    )
    candidates = within_radius.union(beyond_radius).join(
        items.select("item", col("shingles").alias("item_shingles")), "item"
    )
    scored = candidates.withColumn(
        "similarity", weighted_jaccard(col("shingles"), col("item_shingles"))
    )
    if not (short_items := distinct_items.filter(is_short)).isEmpty():
        exact_matches = _find_exact_matches(docs, short_items)
        scored = scored.select(*exact_matches.columns).union(exact_matches)
    best_window = F.max(
        struct("similarity", (-col("first_word")).alias("earliness"))
    ).alias("best")
    matches = (
        scored.join(numbered_items.select("item", "item_id"), "item")
        .groupBy("key", "doc_id", "item_id")
        .agg(best_window)
    )
    return matches.filter(
        col("best.similarity") >= rule.min_similarity - _ROUNDING
    ).selectExpr(
        "key", "doc_id", "item_id", "best.similarity", "-best.earliness AS first_word"
    )


def flag_contaminated(
    docs: DataFrame, benchmark: DataFrame, rule: ContaminationRule = ContaminationRule()
) -> DataFrame:
    """Return each row's ``doc_id``, ``contaminated``, ``n_items``, and best-matching ``item_id`` and ``similarity``.

    Ties go to the smallest item ID. The last two columns are null for uncontaminated documents.
    """
    best_item = min_by("item_id", struct(-col("similarity"), "item_id")).alias(
        "item_id"
    )
    aggregations = (
        count("*").alias("n_items"),
        best_item,
        F.max("similarity").alias("similarity"),
    )
    match_summary = staged(
        find_contamination(docs, benchmark, rule).groupBy("key").agg(*aggregations)
    )
    return (
        with_document_key(docs)
        .join(match_summary, "key", "left")
        .selectExpr(
            "doc_id",
            "n_items IS NOT NULL AS contaminated",
            "coalesce(n_items, 0) AS n_items",
            "item_id",
            "similarity",
        )
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, rule: ContaminationRule = ContaminationRule()
) -> DataFrame:
    """Return the rows that match no benchmark item, unchanged."""
    contaminated_keys = staged(find_contamination(docs, benchmark, rule).select("key"))
    return docs.join(
        contaminated_keys, document_key(docs) == contaminated_keys["key"], "left_anti"
    )


def simhash(hashes: Column) -> Column:
    """Compute a 64-bit SimHash, setting each bit that is set in a majority of ``hashes``."""

    def add_votes(votes: Column, value: Column) -> Column:
        return transform(votes, lambda tally, bit: tally + 2 * getbit(value, bit) - 1)

    def to_fingerprint(votes: Column) -> Column:
        bits = transform(
            votes,
            lambda tally, bit: call_function(
                "shiftleft", (tally > 0).cast("bigint"), bit
            ),
        )
        return aggregate(
            bits,
            lit(0).cast("bigint"),
            lambda fingerprint, bit: fingerprint.bitwiseOR(bit),
        )

    return aggregate(hashes, array_repeat(lit(0), 64), add_votes, to_fingerprint)


def weighted_jaccard(left: Column, right: Column) -> Column:
    """Compute the weighted Jaccard similarity of two arrays: sum(min count) / sum(max count) over their values."""

    def count_occurrences(values: Column, value: Column) -> Column:
        return size(values) - size(array_remove(values, value))

    intersection = array_intersect(left, right)
    min_count_sum = aggregate(
        intersection,
        lit(0),
        lambda acc, x: acc
        + least(count_occurrences(left, x), count_occurrences(right, x)),
    )
    n_shared = when(
        size(array_distinct(right)) == size(right), size(intersection)
    ).otherwise(min_count_sum)
    return n_shared / (size(left) + size(right) - n_shared)


def _split_words() -> Column:
    spaced_text = regexp_replace(lower("text"), f"[{_UNSPACED}]", " $0 ")
    return F.filter(
        split(spaced_text, f"[^{WORD_CHARACTERS}]+"), lambda word: word != ""
    ).alias("words")


def _assign_item_numbers(benchmark: DataFrame) -> DataFrame:
    """Hash each item's words into an ``item`` key, so that duplicate items are searched for only once."""
    items = benchmark.select("item_id", _split_words()).filter(size("words") > 0)
    return items.withColumn("item", xxhash64("words")).distinct()


def _find_exact_matches(docs: DataFrame, items: DataFrame) -> DataFrame:
    """Return each ``first_word`` offset at which a document contains the exact word sequence of an ``item``."""
    lengths = [length for (length,) in items.select(size("words")).distinct().collect()]
    doc_words = with_document_key(docs).select("key", "doc_id", _split_words())
    starts = doc_words.select(
        "*", posexplode_outer("words").alias("first_word", "word")
    )
    ngrams = array(
        *(F.slice("words", col("first_word") + 1, length) for length in lengths)
    )
    windows = starts.select(
        "key", "doc_id", "first_word", explode_outer(ngrams).alias("words")
    )
    candidates = windows.withColumn("item", xxhash64("words")).join(
        _broadcast_if_small(items.select("item")), "item"
    )
    return candidates.join(items, ["item", "words"]).selectExpr(
        "key", "doc_id", "first_word", "item", "1D AS similarity"
    )


def _add_fingerprints(passages: DataFrame, rule: ContaminationRule) -> DataFrame:
    """Add ``fingerprint`` and ``shingles`` columns computed from ``words``."""
    starts = sequence(lit(1), size("words") - rule.shingle_words + 1)
    shingles = transform(
        starts,
        lambda start: concat_ws(" ", F.slice("words", start, rule.shingle_words)),
    )
    fingerprint = simhash(transform("words", lambda word: xxhash64(word)))
    return passages.withColumns({"fingerprint": fingerprint, "shingles": shingles})


def _explode_shingle_hashes(passages: DataFrame, rule: ContaminationRule) -> DataFrame:
    """Explode ``words`` into one row per shingle, with its ``position`` and hash."""
    position = col("position")
    next_words = (
        get("words", position + offset) for offset in range(1, rule.shingle_words)
    )
    exploded = passages.select("*", posexplode_outer("words").alias("position", "word"))
    shingle_starts = exploded.filter(position + rule.shingle_words <= size("words"))
    return shingle_starts.withColumn("shingle", xxhash64("word", *next_words))


def _find_shingle_matches(
    docs: DataFrame, items: DataFrame, rule: ContaminationRule
) -> DataFrame:
    """Return the ``position``, item ``length`` and document ``words`` for each shingle shared with an item."""
    doc_words = with_document_key(docs).select("key", "doc_id", _split_words())
    item_shingles = _explode_shingle_hashes(items.select("words"), rule).select(
        "shingle", size("words").alias("length")
    )
    if item_shingles.count() <= MAX_BROADCAST_ROWS:
        return _explode_shingle_hashes(doc_words, rule).join(
            broadcast(item_shingles.distinct()), "shingle"
        )
    # Shuffle the shingles without the document's words, then join the words back once.
    matches = _explode_shingle_hashes(doc_words, rule).join(
        hint_merge_join(staged(item_shingles.distinct())), "shingle"
    )
    match_positions = staged(
        matches.groupBy("key").agg(
            collect_set(struct("position", "length")).alias("places")
        )
    )
    return doc_words.join(hint_merge_join(match_positions), "key").select(
        *doc_words.columns, inline("places")
    )


def _find_candidate_spans(
    docs: DataFrame, items: DataFrame, rule: ContaminationRule
) -> DataFrame:
    """Return the document spans in which a window of a given ``length`` could reach the similarity threshold.

    An item of n shingles and a window of m must share t(n + m) / (1 + t) to reach similarity t. So at most
    n(1 - t) / (1 + t) of the window's shingles are unmatched, which bounds how far it extends past matched ones.
    """
    shingle_size = rule.shingle_words
    threshold = rule.min_similarity
    n_shingles = col("length") - shingle_size + 1
    max_unmatched = floor(
        n_shingles * ((1 - threshold) / (1 + threshold)) + _ROUNDING
    ).cast("int")
    start = greatest(col("position") - max_unmatched, lit(0))
    end = least(col("position") + shingle_size + max_unmatched, size("words"))
    group_cols = ("key", "doc_id", "length", "window_words")
    context_words = F.slice("words", start + 1, end - start).alias("words")
    contexts = (
        _find_shingle_matches(docs, items, rule)
        .withColumn("window_words", least("length", size("words")))
        .select(
            *group_cols,
            "position",
            start.alias("start"),
            end.alias("end"),
            context_words,
        )
    )

    window_spec = Window.partitionBy("key", "length").orderBy("position")
    overlap = greatest(lag("end").over(window_spec) - col("start"), lit(0))
    with_overlap = contexts.distinct().withColumn("overlap", overlap)
    segments = with_overlap.withColumn(
        "stretch", count_if(col("overlap") == 0).over(window_spec)
    )
    segment = struct(
        "position", F.slice("words", col("overlap") + 1, size("words")).alias("words")
    )
    spans = segments.groupBy(*group_cols, "stretch").agg(
        F.min("start").alias("start"), sort_array(collect_list(segment)).alias("pieces")
    )
    min_shared = (n_shingles + col("window_words") - shingle_size + 1) * (
        threshold / (1 + threshold)
    ) - _ROUNDING
    return spans.filter(size("pieces") >= min_shared).select(
        *group_cols, "start", flatten("pieces.words").alias("words")
    )


def _explode_windows(spans: DataFrame) -> DataFrame:
    eligible_spans = spans.filter("size(words) >= window_words")
    return eligible_spans.selectExpr(
        "*", "explode(sequence(0, size(words) - window_words)) AS offset"
    ).selectExpr(
        "key",
        "doc_id",
        "length",
        "start + offset AS first_word",
        "slice(words, offset + 1, window_words) AS words",
    )


def _split_fingerprint(fingerprint: Column) -> list[Column]:
    mask = (1 << _BLOCK_BITS) - 1
    return [
        shiftrightunsigned(fingerprint, index * _BLOCK_BITS).bitwiseAND(mask)
        for index in range(_BLOCKS)
    ]


def _explode_blocks(passages: DataFrame) -> DataFrame:
    """Return one row per ``fingerprint`` block. The join key ``slot`` packs ``length``, ``block`` and its bits."""
    exploded = passages.select(
        "*",
        posexplode(array(*_split_fingerprint(col("fingerprint")))).alias(
            "block", "slot"
        ),
    )
    hash_table_id = col("length").cast("bigint") * _BLOCKS + col("block")
    return exploded.withColumn(
        "slot", shiftleft(hash_table_id, _BLOCK_BITS) + col("slot")
    )


def _expand_probes(blocks: DataFrame, block_radius: int) -> DataFrame:
    """Replicate each row for every ``slot`` whose block is within Hamming distance ``block_radius`` of its own."""
    flip_masks = [
        mask for mask in range(1 << _BLOCK_BITS) if mask.bit_count() <= block_radius
    ]
    exploded = blocks.withColumn(
        "flip", explode(expr(f"array({', '.join(map(str, flip_masks))})"))
    )
    return exploded.withColumn("slot", expr("slot ^ flip")).drop("flip")


def _find_candidates_within_radius(
    windows: DataFrame, items: DataFrame, radius: int
) -> DataFrame:
    """Pair each window with every same-length ``item`` whose fingerprint is within Hamming distance ``radius``.

    Probe expansion turns each row into hundreds, so it is never applied to the broadcast side of the join.
    """
    block_radius = radius // _BLOCKS
    probes = _explode_blocks(windows)
    item_index = _explode_blocks(items.withColumn("length", size("words"))).selectExpr(
        "item", "fingerprint AS sought", "slot"
    )
    if items.count() * _BLOCKS <= MAX_BROADCAST_ROWS:
        pairs = _expand_probes(probes, block_radius).join(broadcast(item_index), "slot")
    else:
        pairs = probes.join(
            hint_merge_join(_expand_probes(item_index, block_radius)), "slot"
        )

    diff_bits = expr("fingerprint ^ sought")
    block_matches = array(
        *(bit_count(block) <= block_radius for block in _split_fingerprint(diff_bits))
    )
    is_first_match = array_position(block_matches, True) == col("block") + 1
    return pairs.filter((bit_count(diff_bits) <= radius) & is_first_match)


def _find_candidates_beyond_radius(
    windows: DataFrame, items: DataFrame, rule: ContaminationRule
) -> DataFrame:
    """Pair each window with every same-length ``item`` that is outside the radius but could still match.

    Uses prefix filtering: a window with similarity t is missing at most n(1 - t) of an item's n shingles, so it
    contains at least one from any larger subset. The shingles shared by the fewest items are indexed.
    The result may contain duplicate pairs.
    """
    item_shingles = items.select(
        "item",
        "words",
        size("words").alias("length"),
        col("fingerprint").alias("sought"),
    )
    item_shingles = _explode_shingle_hashes(item_shingles, rule).select(
        "item", "length", "sought", "shingle"
    )
    with_counts = item_shingles.join(
        item_shingles.groupBy("length", "shingle").count(), ["length", "shingle"]
    )
    ranked = with_counts.withColumn(
        "rank",
        row_number().over(Window.partitionBy("item").orderBy("count", "shingle")),
    )
    max_missing = (col("length") - rule.shingle_words + 1) * (
        1 - rule.min_similarity + _ROUNDING
    )
    prefix_index = _broadcast_if_small(
        ranked.filter(col("rank") <= max_missing + 1).select(*item_shingles.columns)
    )
    pairs = _explode_shingle_hashes(windows, rule).join(
        prefix_index, ["length", "shingle"]
    )
    return pairs.filter(bit_count(expr("fingerprint ^ sought")) > rule.radius)


def _broadcast_if_small(table: DataFrame) -> DataFrame:
    """Stage a benchmark-derived table and broadcast it if it is small enough, otherwise hint a sort-merge join."""
    table = staged(table)
    return (
        broadcast(table)
        if table.count() <= MAX_BROADCAST_ROWS
        else hint_merge_join(table)
    )
