"""Licence detection with ordered signature rules, using only built-in DataFrame functions.

Text is tokenized into words: runs of ASCII letters, digits and non-ASCII characters, with A to Z
lower-cased. Words are joined to the rules by keyword, so each pattern is evaluated only where its
keyword occurs. Overlapping detections are then resolved by priority and containment.
"""

import string
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    broadcast,
    col,
    collect_list,
    collect_set,
    concat,
    concat_ws,
    count_if,
    exists,
    least,
    lit,
    lower,
    posexplode_outer,
    regexp_count,
    regexp_substr,
    sort_array,
    split,
    struct,
    substring_index,
    translate,
    when,
)

from crewscore.llm.documents import with_document_key
from crewscore.llm.license_rules import CONTEXT_WORDS, RULES, Rule

# Keep the rule table small enough to broadcast.
MAX_RULES = 100_000

_NOT_WORD = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]"
_WORD = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]"


def detect_licenses(docs: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """Return one row per rule match.

    The columns are ``key``, ``doc_id``, ``rule`` (the rule index), ``label``, ``priority``, ``confidence``,
    ``first_word`` and ``last_word`` (zero-based) and ``suppressed``. A detection is suppressed by an overlapping one
    of higher priority, or by one of equal priority that contains it. If both priority and span are equal,
    the earlier rule wins. Null and empty texts have no detections, and duplicate rows count once.
    """
    if not 0 < len(rules) <= MAX_RULES:
        raise ValueError(f"there must be 1 to {MAX_RULES} rules")
    rule_rows = [
        {"rule": index, "keyword": rule.keyword, **vars(rule)}
        for index, rule in enumerate(rules)
    ]
    broadcast_rules = broadcast(
        docs.sparkSession.createDataFrame(pa.Table.from_pylist(rule_rows))
    )

    words = F.filter(split("text", f"{_NOT_WORD}+"), lambda word: word != "")
    tokenized = with_document_key(docs).select("key", "doc_id", words.alias("words"))
    exploded = tokenized.select(
        "*", posexplode_outer("words").alias("position", "word")
    )
    candidates = exploded.join(broadcast_rules, lower("word") == col("keyword"))
    whole_word_pattern = concat(lit("(?<![^ ])(?:"), "pattern", lit(")(?![^ ])"))
    matches = candidates.withColumn(
        "match", regexp_substr(_keyword_context(), whole_word_pattern)
    ).filter("contains(match, '<')")

    def count_spaces(text: Column) -> Column:
        return regexp_count(text, lit(" "))

    first_word = col("position") - count_spaces(substring_index("match", "<", 1))
    last_word = col("position") + count_spaces(substring_index("match", ">", -1))
    metadata_cols = ("key", "doc_id", "rule", "label", "priority", "confidence")
    return _resolve_overlaps(
        matches.select(
            *metadata_cols, first_word.alias("first_word"), last_word.alias("last_word")
        ).distinct()
    )


def scan_licenses(
    docs: DataFrame, rules: Sequence[Rule] = RULES, phrases: Sequence[Rule] = ()
) -> DataFrame:
    """Summarize the matches of ``rules`` and ``phrases``, returning one row per input row.

    - ``doc_id`` and ``n_words``
    - ``n_base``: the number of ``phrases`` matches, including those suppressed by another detection
    - ``first_word`` and ``last_word``: the minimum and maximum start position of the phrase matches, or null
    - ``base_labels``: the matched phrase labels; ``labels``: those plus the labels of all unsuppressed detections
    - ``score``: the highest confidence among phrase matches and unsuppressed detections, or 0

    Labels are deduplicated, sorted and comma-separated, so a text with no labels gets an empty string.
    """
    is_phrase = col("rule") >= len(rules)

    def concat_labels(label: Column) -> Column:
        return array_join(sort_array(collect_set(label)), ",")

    detections = detect_licenses(docs, [*rules, *phrases]).filter(
        is_phrase | ~col("suppressed")
    )
    phrase_start = when(is_phrase, col("first_word").cast("bigint"))
    summary = detections.groupBy("key").agg(
        count_if(is_phrase).alias("n_base"),
        F.min(phrase_start).alias("first_word"),
        F.max(phrase_start).alias("last_word"),
        concat_labels(when(is_phrase, col("label"))).alias("base_labels"),
        concat_labels(col("label")).alias("labels"),
        F.max("confidence").alias("score"),
    )
    n_words = regexp_count("text", lit(f"{_WORD}+")).cast("bigint").alias("n_words")
    scanned = (
        with_document_key(docs)
        .select("key", "doc_id", n_words)
        .join(summary, "key", "left")
        .drop("key")
    )
    return scanned.fillna({"n_base": 0, "base_labels": "", "labels": "", "score": 0})


def _keyword_context() -> Column:
    """Build the context string for pattern matching, marking the keyword with angle brackets (never part of a word)."""
    position = col("position")
    n_before = least(position, lit(CONTEXT_WORDS))
    before = F.slice("words", position - n_before + 1, n_before)
    after = F.slice("words", position + 2, CONTEXT_WORDS)
    context = concat_ws(" ", before, concat(lit("<"), "word", lit(">")), after)
    return translate(context, string.ascii_uppercase, string.ascii_lowercase)


def _resolve_overlaps(detections: DataFrame) -> DataFrame:
    """Add a ``suppressed`` flag by comparing each detection with those that overlap it.

    Overlapping detections start at most ``2 * CONTEXT_WORDS`` words apart, which bounds the window frame.
    """
    first_word = col("first_word")
    last_word = col("last_word")
    priority = col("priority")

    def is_suppressed_by(other: Column) -> Column:
        overlaps = (other["first_word"] <= last_word) & (
            other["last_word"] >= first_word
        )
        contains = (other["first_word"] <= first_word) & (
            other["last_word"] >= last_word
        )
        wins_tiebreak = (
            (other["first_word"] < first_word)
            | (other["last_word"] > last_word)
            | (other["rule"] < col("rule"))
        )
        return overlaps & (other["priority"] > priority) | contains & wins_tiebreak & (
            other["priority"] == priority
        )

    overlap_window = (
        Window.partitionBy("key")
        .orderBy("first_word")
        .rangeBetween(-2 * CONTEXT_WORDS, 2 * CONTEXT_WORDS)
    )
    nearby_detections = collect_list(
        struct("first_word", "last_word", "priority", "rule")
    ).over(overlap_window)
    is_suppressed = exists("others", is_suppressed_by)
    return (
        detections.withColumn("others", nearby_detections)
        .withColumn("suppressed", is_suppressed)
        .drop("others")
    )
