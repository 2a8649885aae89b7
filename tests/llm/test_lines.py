import random
from itertools import combinations, product

import numpy as np
import pytest

from crewscore.llm import lines
from crewscore.llm.hashing import BASE, code_points, mix64
from crewscore.llm.lines import (
    LineDedupRule,
    drop_duplicate_lines,
    is_within_edit_distance,
    edit_variant_hashes,
)
from crewscore.operators.joins import spread_join
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_columns_preserved,
    documents,
    sort_rows,
    max_partition_rows,
    generate_text,
)
from tests.support import collect_sorted_tuples


def distance(left, right):
    costs = list(range(len(right) + 1))
    for i, left_char in enumerate(left, start=1):
        prev_costs, costs = costs, [i]
        for j, right_char in enumerate(right):
            costs.append(
                min(
                    prev_costs[j] + (left_char != right_char),
                    prev_costs[j + 1] + 1,
                    costs[-1] + 1,
                )
            )
    return costs[-1]


def brute_force_deduplicate_lines(rows, rule):
    seen_lines = set()

    def is_duplicate(line, other):
        is_fuzzy_candidate = (
            max(len(line), len(other)) >= rule.min_fuzzy_chars
            and abs(len(line) - len(other)) <= rule.max_edits
        )
        return (
            line == other
            or is_fuzzy_candidate
            and distance(line, other) <= rule.max_edits
        )

    for doc_id, text in sorted(rows):
        retained_lines = []
        for line in text.split("\n"):
            stripped = line.strip(" \t\r")
            if not stripped or not any(
                is_duplicate(stripped, other) for other in seen_lines
            ):
                retained_lines.append(line)
            seen_lines.add(stripped)
        yield doc_id, "\n".join(retained_lines), text.count("\n") + 1 - len(
            retained_lines
        )


@pytest.mark.parametrize("edits", [1, 2])
def test_strings_share_variant_hash_iff_within_edit_distance(edits):
    strings = [
        "".join(letters) for size in range(6) for letters in product("a😀", repeat=size)
    ]
    variant_hashes = {
        text: set(
            np.concatenate(
                list(edit_variant_hashes(mix64(code_points(text) + BASE), edits))
            )
        )
        for text in strings
    }
    for left, right in combinations(strings, 2):
        assert bool(variant_hashes[left] & variant_hashes[right]) == (
            distance(left, right) <= edits
        )


@pytest.mark.parametrize("edits", [0, 1, 2])
def test_is_within_edit_distance_matches_levenshtein_reference(edits):
    strings = [
        "".join(letters)
        for size in range(5)
        for letters in product("ab😀", repeat=size)
    ]
    for left, right in product(strings, repeat=2):
        assert is_within_edit_distance(
            code_points(left), code_points(right), edits
        ) == (distance(left, right) <= edits)


@pytest.mark.parametrize("edits", [0, 1, 2])
def test_line_deduplication_matches_brute_force(spark, edits):
    rng = random.Random(edits)

    def generate_line():
        seed = rng.randrange(25)
        text = generate_text(seed, seed % 6)
        for _ in range(rng.randrange(4)):
            position = rng.randint(0, len(text))
            text = (
                text[:position]
                + rng.choice(["", "x", "😀"])
                + text[position + rng.randrange(2) :]
            )
        return text + rng.choice(["", "", " \r"])

    rows = [
        (doc_id, "\n".join(generate_line() for _ in range(6)))
        for doc_id in range(-5, 35)
    ]
    rule = LineDedupRule(edits, 9)
    deduped_df = drop_duplicate_lines(
        documents(spark, rows), rule, count_as="n_removed"
    )
    assert collect_sorted_tuples(deduped_df, "doc_id", "text", "n_removed") == list(
        brute_force_deduplicate_lines(rows, rule)
    )


def test_min_fuzzy_chars_applies_to_longer_line_in_pair(spark):
    # The lines and their typos are synthetic test data.
    duplicate_pairs = [
        ("Are, is anwh reenen.", "Are is anwh reenen."),
        ("Read more here", "Read more hero"),
    ]
    duplicate_pairs += [
        ("Back to top.", "Back to top"),
        ("Share it on", "Share it on:"),
        ("see page 12", "see page 123"),
    ]
    distinct_pairs = [("chapter one", "chapter ona"), ("cat", "cut")]
    rows = [
        *enumerate(map("\n".join, duplicate_pairs + distinct_pairs)),
        (99, "see page 13"),
    ]
    expected = [
        *enumerate(
            [first for first, _ in duplicate_pairs]
            + list(map("\n".join, distinct_pairs))
        ),
        (99, ""),
    ]
    assert (
        collect_sorted_tuples(
            drop_duplicate_lines(documents(spark, rows)), "doc_id", "text"
        )
        == expected
    )


@pytest.mark.parametrize("edits", [1, 2])
def test_short_line_does_not_mask_matches_with_same_variant_hash(spark, edits):
    rng = random.Random(edits)
    rule = LineDedupRule(edits, 6)
    rows = [
        (doc_id, "".join(rng.choices("abc", k=rng.choice([3, 4, 5, 5, 5, 6]))))
        for doc_id in range(200)
    ]
    deduped_df = drop_duplicate_lines(
        documents(spark, rows), rule, count_as="n_removed"
    )
    assert collect_sorted_tuples(deduped_df, "doc_id", "text", "n_removed") == list(
        brute_force_deduplicate_lines(rows, rule)
    )


def test_handles_edge_cases_long_lines_and_skewed_variant_hash(spark):
    long_text = generate_text("long", 40_000)
    pages = [
        (100 + i, f"This is page {chr(0x4E00 + i)} of the made-up site")
        for i in range(1500)
    ]
    docs_df = documents(
        spark,
        [
            *EDGE_CASE_ROWS,
            (1, long_text),
            (2, f"own\n{long_text[:777]}{long_text[778:]}"),
            *pages,
        ],
    )
    deduped_df = drop_duplicate_lines(docs_df, drop_emptied=True)
    assert collect_sorted_tuples(deduped_df, "doc_id", "text") == sort_rows(
        [*EDGE_CASE_ROWS, (1, long_text), (2, "own"), pages[0]]
    )
    assert_columns_preserved(deduped_df, docs_df)


def test_line_shared_by_all_documents_does_not_skew_join(
    spark, small_tasks, monkeypatch
):
    joined_dfs = []

    def join_spy(*args, **kwargs):
        joined_dfs.append(spread_join(*args, **kwargs))
        return joined_dfs[-1]

    monkeypatch.setattr(lines, "spread_join", join_spy)
    deduped_df = drop_duplicate_lines(
        documents(spark, [(n, f"own {n}\nfooter") for n in range(3000)])
    )
    assert collect_sorted_tuples(deduped_df, "doc_id", "text") == [
        (0, "own 0\nfooter"),
        *((n, f"own {n}") for n in range(1, 3000)),
    ]
    assert max_partition_rows(joined_dfs[0]) < 1000


def test_handles_empty_input(spark):
    assert collect_sorted_tuples(drop_duplicate_lines(documents(spark, []))) == []
