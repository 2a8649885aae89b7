import os
import random
from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from crewscore.llm import string_sort, suffixes
from crewscore.llm.documents import with_document_key
from crewscore.llm.string_sort import front_encode, merge_runs, read_run
from crewscore.llm.suffixes import RepeatRule, remove_repeats
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    replace_words,
    sort_rows,
    generate_text,
    tokenize,
)
from tests.support import collect_sorted_tuples


def brute_force_remove_repeats(rows, window_size):
    """Remove repeated byte windows by brute force, yielding (doc ID, byte length, removed span count, remaining bytes)."""
    texts = [(text or "").encode() for _, text in rows]
    counts = Counter(
        data[i : i + window_size]
        for data in texts
        for i in range(len(data) - window_size + 1)
    )
    for (doc_id, _), data in zip(rows, texts):
        removal_mask = bytearray(len(data))
        for i in range(len(data) - window_size + 1):
            if counts[data[i : i + window_size]] > 1:
                removal_mask[i : i + window_size] = b"\1" * window_size
        remaining_bytes = bytes(
            byte for byte, is_removed in zip(data, removal_mask) if not is_removed
        )
        yield doc_id, len(data), (b"\0" + removal_mask).count(b"\0\1"), remaining_bytes


def find_repeated_word_positions(rows, window_size):
    """Yield each row's word positions that fall within a repeated n-gram, found by brute force."""
    tokenized_texts = [tuple(tokenize(text)) for _, text in rows]
    counts = Counter(
        words[i : i + window_size]
        for words in tokenized_texts
        for i in range(len(words) - window_size + 1)
    )
    for words in tokenized_texts:
        starts = [
            i
            for i in range(len(words) - window_size + 1)
            if counts[words[i : i + window_size]] > 1
        ]
        yield sorted(
            {
                position
                for start in starts
                for position in range(start, start + window_size)
            }
        )


def outcome(docs_df, rule):
    return collect_sorted_tuples(
        remove_repeats(docs_df, rule).selectExpr(
            "doc_id", "n_bytes", "size(spans)", "kept"
        )
    )


def generate_overlapping_texts(excerpt_length):
    """Generate texts containing excerpts of a shared source, each roughly ``excerpt_length`` characters long."""
    rng = random.Random(excerpt_length)
    source = generate_text("source", 4 * excerpt_length)

    def sample_excerpt():
        start = rng.randrange(len(source))
        return source[
            start : start + rng.randint(excerpt_length // 2, excerpt_length * 3 // 2)
        ] + generate_text(rng.random(), rng.randrange(9))

    return [
        (doc_id, "".join(sample_excerpt() for _ in range(rng.randrange(4))))
        for doc_id in range(60)
    ]


@settings(deadline=None)
@given(
    st.lists(
        st.lists(st.text("ab\0", max_size=30).map(str.encode), min_size=1), max_size=9
    )
)
def test_merge_runs_yields_sorted_records_with_common_prefix_lengths(runs):
    merged = list(
        merge_runs(
            [
                read_run(front_encode([(string, 1) for string in sorted(run)]))
                for run in runs
            ]
        )
    )
    strings = sorted(string for run in runs for string in run)
    assert merged == [
        (len(os.path.commonprefix(pair)), (pair[1], 1))
        for pair in zip([b"", *strings], strings)
    ]


def test_merge_runs_does_not_recompare_known_prefixes(monkeypatch):
    strings = [(b"p" * 1000 + b"%04d" % number,) for number in range(800)]
    runs = [read_run(front_encode(strings[run::8])) for run in range(8)]
    original_common_prefix = string_sort.common_prefix
    compared_lengths = []

    def common_prefix_spy(left, right, known_length):
        compared_lengths.append(
            original_common_prefix(left, right, known_length) - known_length
        )
        return known_length + compared_lengths[-1]

    monkeypatch.setattr(string_sort, "common_prefix", common_prefix_spy)
    assert [record for _, record in merge_runs(runs)] == strings
    assert sum(compared_lengths) <= 7 * 1000 + 4 * len(strings)


@pytest.mark.parametrize(
    "rule", [RepeatRule(), RepeatRule(8), RepeatRule(50, run_bytes=3000, fan_in=2)]
)
def test_remove_repeats_matches_brute_force(spark, rule):
    rows = generate_overlapping_texts(rule.min_bytes) + EDGE_CASE_ROWS
    assert outcome(documents(spark, rows), rule) == sort_rows(
        brute_force_remove_repeats(rows, rule.min_bytes)
    )


def test_remove_repeats_handles_boundaries_overlaps_and_long_texts(spark):
    threshold_text = "é" * 50 + "".join(map(str, range(100, 200)))
    short_text = "0123456789abcdefghi" * 21
    long_text = generate_text("long", 70_000)
    rows = [
        *enumerate(
            [
                f"<{threshold_text}ä",
                f"[{threshold_text}ö",
                f"<{short_text}>",
                f"[{short_text}]",
                "a" * 400,
                "b" * 401,
                "xyz" * 2000,
            ]
        ),
        (10, long_text),
        (11, long_text[200_000:330_000]),
        (12, short_text[:200]),
        (13, short_text[200:] + ">"),
    ]
    assert outcome(documents(spark, rows), RepeatRule()) == sort_rows(
        brute_force_remove_repeats(rows, 400)
    )


def test_skewed_prefixes_are_split_without_changing_the_result(spark, monkeypatch):
    monkeypatch.setattr(suffixes, "CROWD_SAMPLING", 1)
    rule = RepeatRule(100, run_bytes=4000)
    passage = generate_text("passage", 50)
    rows = [
        (doc_id, f"{generate_text(doc_id, 30)} {passage} {generate_text(-doc_id, 30)}")
        for doc_id in range(1, 200)
    ]
    rows += generate_overlapping_texts(100)
    docs_df = documents(spark, rows)
    texts_df = with_document_key(docs_df).select("key", "text")

    def get_max_group_size(skewed_prefixes):
        runs = suffixes._build_runs(
            rule, skewed_prefixes, texts_df.toArrow().to_batches()
        )
        distinct_suffixes = {suffix[:2] for run in runs for suffix in run.suffixes}
        return max(
            Counter(
                string[: rule.beginnings[string[0]]] for string, _ in distinct_suffixes
            ).values()
        )

    assert (
        get_max_group_size(suffixes._find_skewed_prefixes(texts_df, rule))
        <= 40
        < 150
        < get_max_group_size(frozenset())
    )
    assert outcome(docs_df, rule) == sort_rows(brute_force_remove_repeats(rows, 100))


def test_passage_below_removal_threshold_is_still_reported(spark):
    passages = [
        generate_text("enough", 51),
        generate_text("enough", 51),
        generate_text("too few", 50),
        generate_text("too few", 50),
    ]
    rows = [
        (doc_id, f"a{doc_id} {passage} z{doc_id}")
        for doc_id, passage in enumerate(passages)
    ]
    actual = collect_sorted_tuples(
        remove_repeats(documents(spark, rows), passage_words=51),
        "doc_id",
        "kept",
        "passages",
    )
    assert [
        (doc_id, remaining_bytes.decode()) for doc_id, remaining_bytes, _ in actual
    ] == rows
    assert [spans for *_, spans in actual] == [[{"start": 1, "end": 52}]] * 2 + [[]] * 2
    assert (
        collect_sorted_tuples(remove_repeats(documents(spark, []), passage_words=51))
        == []
    )


@pytest.mark.parametrize(
    "size, rule", [(51, RepeatRule()), (3, RepeatRule(run_bytes=100_000, fan_in=2))]
)
def test_repeated_passages_match_brute_force(spark, size, rule):
    text = generate_text("quoted", 200)
    passage_rows = [
        (100, text),
        (101, replace_words(text, 50, 102, 180).upper().replace(" ", ",\n")),
        (102, "la " * 52),
    ]
    rows = generate_overlapping_texts(400) + passage_rows + EDGE_CASE_ROWS
    actual = remove_repeats(documents(spark, rows), rule, passage_words=size).collect()
    positions = [
        (row.doc_id, [i for start, end in row.passages for i in range(start, end)])
        for row in actual
    ]
    assert sort_rows(positions) == sort_rows(
        zip((doc_id for doc_id, _ in rows), find_repeated_word_positions(rows, size))
    )


def test_find_repeated_passages_does_not_materialize_the_corpus(spark, monkeypatch):
    original_staged, row_counts = suffixes.staged, []

    def staged_spy(df):
        row_counts.append(df.count())
        return original_staged(df)

    monkeypatch.setattr(suffixes, "staged", staged_spy)
    rows = [(doc_id, generate_text(doc_id % 199, 60)) for doc_id in range(200)]
    assert suffixes.find_repeated_passages(documents(spark, rows), 51).count() == 2
    assert sum(row_counts) < len(rows) / 10


def test_remove_repeats_handles_empty_input(spark):
    assert outcome(documents(spark, []), RepeatRule()) == []
