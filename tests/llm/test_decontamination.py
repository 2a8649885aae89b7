import random
from collections import Counter

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col

from crewscore.llm import decontamination
from crewscore.llm.decontamination import (
    ContaminationRule,
    drop_contaminated,
    find_contamination,
    flag_contaminated,
    simhash,
)
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_columns_preserved,
    documents,
    replace_words,
    sort_rows,
    generate_text,
    tokenize,
)
from tests.support import create_df, collect_sorted_tuples

BENCHMARK_ITEMS = [
    (0, generate_text("a", 14)),
    (1, generate_text("b", 40)),
    (2, generate_text("c", 40)),
    (3, generate_text("d", 90)),
    (4, "to be or not " * 6),
]


def benchmark(spark, rows=BENCHMARK_ITEMS):
    return create_df(spark, "item_id bigint, text string", rows)


def brute_force_window_matches(rows, rule, items=BENCHMARK_ITEMS):
    """Yield the best match for each document and benchmark item by checking every sliding window."""

    def count_shingles(words):
        return Counter(zip(*(words[offset:] for offset in range(rule.shingle_words))))

    for doc_id, text in rows:
        for item_id, item in items:
            words, item, matches = tokenize(text), tokenize(item), []
            for start in range(max(len(words) - len(item), 0) + 1):
                window = words[start : start + len(item)]
                similarity = (count_shingles(window) & count_shingles(item)).total() / (
                    count_shingles(window) | count_shingles(item)
                ).total()
                if similarity >= rule.min_similarity:
                    matches.append((similarity, -start))
            if matches:
                yield doc_id, item_id, max(matches)[0], -max(matches)[1]


@pytest.mark.parametrize(
    "rule, max_rows",
    [(ContaminationRule(), 10**6), (ContaminationRule(3, 0.6, radius=6), 0)],
)
def test_find_contamination_matches_brute_force(spark, monkeypatch, rule, max_rows):
    monkeypatch.setattr(decontamination, "MAX_BROADCAST_ROWS", max_rows)
    rng, rows = random.Random(1), []
    for doc_id in range(80):
        words = replace_words(
            rng.choice(BENCHMARK_ITEMS)[1], *rng.sample(range(90), rng.randrange(4))
        ).split()
        passage = " ".join(words[rng.choice([0, 0, 1, 3, 8]) :])
        prefix, suffix = (
            generate_text((doc_id, side), rng.choice([0, 2, 30])) for side in "ab"
        )
        rows.append(
            (
                doc_id,
                f"{prefix} {passage.upper() if doc_id % 2 else passage}.\n{suffix}",
            )
        )
    expected = sort_rows(brute_force_window_matches(rows, rule))
    assert 20 < len(expected) < 75 and any(
        similarity < 1 for _, _, similarity, _ in expected
    )
    matches_df = find_contamination(documents(spark, rows), benchmark(spark), rule)
    assert (
        collect_sorted_tuples(
            matches_df, "doc_id", "item_id", "similarity", "first_word"
        )
        == expected
    )


def test_simhash_radius_does_not_miss_truncated_passages(spark):
    items = [
        (item_id, generate_text(("item", item_id), 15 + item_id % 45))
        for item_id in range(300)
    ]
    rows = []
    for item_id, text in items:
        words = text.split()
        passage = " ".join(words[(len(words) - 4) // 9 :])
        rows.append((item_id, f"{generate_text((item_id, 'a'), 6)} {passage}"))
    expected = [
        match
        for row, item in zip(rows, items)
        for match in brute_force_window_matches([row], ContaminationRule(), [item])
    ]
    assert len(expected) == len(items)
    matches_df = find_contamination(documents(spark, rows), benchmark(spark, items))
    assert (
        collect_sorted_tuples(
            matches_df, "doc_id", "item_id", "similarity", "first_word"
        )
        == expected
    )


def test_broadcast_row_count_is_bounded_by_benchmark_word_count(spark, monkeypatch):
    original_broadcast, row_counts = broadcast, []

    def broadcast_spy(df):
        row_counts.append(df.count())
        return original_broadcast(df)

    monkeypatch.setattr(F, "broadcast", broadcast_spy)
    matches_df = find_contamination(documents(spark, BENCHMARK_ITEMS), benchmark(spark))
    assert collect_sorted_tuples(matches_df, "doc_id", "item_id") == [
        (item_id, item_id) for item_id, _ in BENCHMARK_ITEMS
    ]
    assert max(row_counts) <= sum(len(tokenize(text)) for _, text in BENCHMARK_ITEMS)


def test_handles_edge_case_documents_and_benchmark_items(spark):
    contaminated_rows = [
        (
            1,
            f"{generate_text(1, 60_000)} {BENCHMARK_ITEMS[1][1]} {BENCHMARK_ITEMS[0][1]}",
        ),
        (None, BENCHMARK_ITEMS[2][1]),
        *[(3, BENCHMARK_ITEMS[3][1])] * 2,
    ]
    benchmark_df = benchmark(
        spark,
        [
            *BENCHMARK_ITEMS,
            BENCHMARK_ITEMS[3],
            (8, BENCHMARK_ITEMS[3][1]),
            (5, None),
            (6, ""),
            (7, "a row"),
        ],
    )
    docs_df = documents(spark, EDGE_CASE_ROWS + contaminated_rows)
    clean_rows = [row for row in EDGE_CASE_ROWS if row[0] != 9004]
    expected_clean = [(doc_id, False, 0, None, None) for doc_id, _ in clean_rows]
    expected_flagged = [
        (1, True, 2, 0, 1.0),
        (None, True, 1, 2, 1.0),
        *[(3, True, 2, 3, 1.0), (9004, True, 1, 7, 1.0)] * 2,
    ]
    assert collect_sorted_tuples(flag_contaminated(docs_df, benchmark_df)) == sort_rows(
        expected_clean + expected_flagged
    )
    filtered_df = drop_contaminated(docs_df, benchmark_df)
    assert collect_sorted_tuples(filtered_df, "doc_id", "text") == sort_rows(clean_rows)
    assert_columns_preserved(filtered_df, docs_df)


def test_matches_short_items_and_items_without_spaces(spark):
    # The benchmark items and documents are synthetic test data.
    items = [
        (0, "Zorp"),
        (1, "Who tamed the quex?"),
        (2, "紫色的月亮上住着几只猫"),
        (3, "蓝猫"),
        (4, "?!"),
    ]
    rows = [
        (0, "a ZORP, a zorp"),
        (1, "so who tamed\nthe quex"),
        (2, "请问紫色的月亮上住着几只猫呢"),
        (3, "3只蓝猫来了"),
    ]
    rows += [
        (4, "zorps"),
        (5, "who tamed the"),
        (6, "the quex who tamed"),
        (7, "紫色的月亮很蓝"),
        (8, "?!"),
        (9, None),
    ]
    matches_df = find_contamination(documents(spark, rows), benchmark(spark, items))
    expected = [(0, 0, 1.0, 1), (1, 1, 1.0, 1), (2, 2, 1.0, 2), (3, 3, 1.0, 2)]
    assert (
        collect_sorted_tuples(
            matches_df, "doc_id", "item_id", "similarity", "first_word"
        )
        == expected
    )


def test_handles_empty_input(spark):
    assert (
        collect_sorted_tuples(flag_contaminated(documents(spark, []), benchmark(spark)))
        == []
    )
    assert drop_contaminated(
        documents(spark, BENCHMARK_ITEMS), benchmark(spark, [])
    ).count() == len(BENCHMARK_ITEMS)


def test_simhash_uses_bitwise_majority_vote(spark):
    hashes_df = create_df(
        spark,
        "hashes array<bigint>",
        [([0b011, 0b110, 0b010],), ([-1, -2, 1],), ([1, 2],), ([],)],
    )
    assert [row[0] for row in hashes_df.select(simhash(col("hashes"))).collect()] == [
        0b010,
        -1,
        0,
        0,
    ]
