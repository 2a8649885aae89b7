import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from crewscore.llm import near_duplicates
from crewscore.llm.hashing import BASE, WordHasher, mix64
from crewscore.llm.near_duplicates import drop_near_duplicates, near_duplicate_groups
from crewscore.llm.probminhash import (
    Shingles,
    probability_jaccard,
    compute_signature,
    similarity_bounds,
)
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_columns_preserved,
    documents,
    replace_words,
    sort_rows,
    max_partition_rows,
    generate_text,
    tokenize,
)
from tests.support import collect_sorted_tuples


def reference_probability_jaccard(left: Counter, right: Counter) -> float:
    weight_pair_counts = Counter(
        (left[item], right[item]) for item in left.keys() | right.keys()
    )
    return sum(
        n / sum(m * max(a / x, b / y) for (a, b), m in weight_pair_counts.items())
        for (x, y), n in weight_pair_counts.items()
        if x and y
    )


def make_weighted_shingles(counts: Counter) -> Shingles:
    return Shingles(
        np.array(sorted(counts), np.uint64),
        np.array([counts[item] for item in sorted(counts)]),
    )


def brute_force_clusters(rows):
    """Return each document ID with the smallest ID in its connected component of the similarity graph."""
    shingles = {
        doc_id: Counter(zip(*(tokenize(text)[offset:] for offset in range(5))))
        for doc_id, text in rows
    }
    groups = {doc_id: doc_id for doc_id in shingles}
    for left, right in combinations(shingles, 2):
        if groups[left] != groups[right] and not shingles[left].keys().isdisjoint(
            shingles[right]
        ):
            if (
                reference_probability_jaccard(shingles[left], shingles[right])
                >= 0.8 - 1e-9
            ):
                min_id, max_id = sorted((groups[left], groups[right]))
                groups = {
                    doc_id: min_id if group_id == max_id else group_id
                    for doc_id, group_id in groups.items()
                }
    return sorted(groups.items())


def test_word_hashes_are_position_independent():
    text = f"{EDGE_CASE_ROWS[-2][1]} {generate_text(1, 3000)} ÜNÏCÖDÉ"
    pairs = set(zip(tokenize(text), WordHasher()(text).tolist(), strict=True))
    assert (
        len(pairs)
        == len({word for word, _ in pairs})
        == len({word_hash for _, word_hash in pairs})
    )


@pytest.mark.parametrize("size", [1, 4, 60, 5000])
def test_signatures_estimate_probability_jaccard(size):
    rng = random.Random(size)
    left, right = (
        Counter({item: rng.choice([1, 2, 9]) for item in range(start, start + size)})
        for start in (0, size // 5)
    )
    similarity = probability_jaccard(
        make_weighted_shingles(left), make_weighted_shingles(right)
    )
    assert similarity == pytest.approx(reference_probability_jaccard(left, right))
    bounds = similarity_bounds(
        [make_weighted_shingles(left)],
        [make_weighted_shingles(right), make_weighted_shingles(Counter([10**6]))],
    )
    assert bounds[0, 0] >= similarity - 1e-12 and bounds[0, 1] < 1e-12
    match_rate = (
        compute_signature(make_weighted_shingles(left), 4096)
        == compute_signature(make_weighted_shingles(right), 4096)
    ).mean()
    assert match_rate == pytest.approx(similarity, abs=0.03)


def test_early_stopping_does_not_change_signature():
    shingles = make_weighted_shingles(
        Counter({item: 1 + item % 3 for item in range(50)})
    )
    random_bits = mix64(
        np.arange(1, 2001, dtype=np.uint64)[:, None] * BASE + mix64(shingles.hashes)
    )
    arrival_times = (-np.log(((random_bits >> 24) + 0.5) / 2**40)).cumsum(
        axis=0
    ) / shingles.weights
    slots = (random_bits & 0xFFFFFF) * 64 >> 24
    first_arrivals = [
        np.where(slots == slot, arrival_times, np.inf).argmin() % 50
        for slot in range(64)
    ]
    assert compute_signature(shingles, 64).tolist() == first_arrivals


@pytest.mark.parametrize("tile_words", [1000, 10**6])
def test_near_duplicate_groups_match_brute_force(spark, monkeypatch, tile_words):
    monkeypatch.setattr(near_duplicates, "_TILE_WORDS", tile_words)
    rng = random.Random(3)
    chain_words = generate_text("chain", 300).split()
    passage = generate_text("passage", 80)
    texts = [
        *(
            replace_words(
                generate_text(n % 4, 120),
                *rng.sample(range(120), rng.randrange(5)),
                mark=f"x{n % 3}",
            )
            for n in range(70)
        ),
        *(" ".join(chain_words[start : start + 100]) for start in range(0, 200, 8)),
        *(
            f"{passage} {generate_text(('own', n), rng.randrange(4, 40))}"
            for n in range(50)
        ),
        *(
            generate_text("refrain", 6) * repeats + generate_text("verse", 60)
            for repeats in (1, 3, 30, 32)
        ),
        *(generate_text("edge", n_words) for n_words in (44, 54)),
    ]
    rows = list(enumerate(rng.sample(texts, len(texts))))
    expected = brute_force_clusters(rows)
    assert 20 < len({group_id for _, group_id in expected}) < 100
    assert (
        collect_sorted_tuples(
            near_duplicate_groups(documents(spark, rows)), "doc_id", "group_id"
        )
        == expected
    )


def test_large_buckets_avoid_all_pairs_comparison(spark, monkeypatch):
    row_counts = {}

    def make_spy(name):
        original = getattr(near_duplicates, name)

        def count_and_call(df, *args):
            row_counts[name] = df.drop("bucket").distinct().count()
            return original(df, *args)

        return count_and_call

    for name in ("_verified", "_tile_links"):
        monkeypatch.setattr(near_duplicates, name, make_spy(name))
    monkeypatch.setattr(near_duplicates, "_TILE_WORDS", 1000)
    near_duplicate_rows = [
        (n, replace_words(generate_text("base", 200), n % 200, mark=f"x{n}"))
        for n in range(1000)
    ]
    shared_passage_rows = [
        (n, f"{generate_text('passage', 70)} {generate_text(n, 25)}")
        for n in range(1000, 2000)
    ]
    groups = collect_sorted_tuples(
        near_duplicate_groups(
            documents(spark, near_duplicate_rows + shared_passage_rows)
        ),
        "doc_id",
        "group_id",
    )
    assert groups == [(n, 0 if n < 1000 else n) for n in range(2000)]
    assert row_counts["_verified"] < 10 * 2000 and row_counts["_tile_links"] < 200


def test_large_group_does_not_skew_partitions(spark, small_tasks, monkeypatch):
    monkeypatch.setattr(near_duplicates, "_TILE_WORDS", 5000)
    duplicate_rows = [(n, generate_text("base", 100)) for n in range(3000)]
    near_duplicate_rows = [
        (n, replace_words(generate_text("base", 100), 99, mark=f"x{n}"))
        for n in range(3000, 3200)
    ]
    shared_passage_rows = [
        (n, f"{generate_text('passage', 70)} {generate_text(n, 25)}")
        for n in range(3200, 3700)
    ]
    groups_df = near_duplicate_groups(
        documents(spark, duplicate_rows + near_duplicate_rows + shared_passage_rows)
    )
    assert collect_sorted_tuples(groups_df, "doc_id", "group_id") == [
        (n, 0 if n < 3200 else n) for n in range(3700)
    ]
    assert max_partition_rows(groups_df) < 1000


def test_drop_near_duplicates_keeps_one_row_per_group(spark):
    long_text = generate_text("long", 80_000)
    docs_df = documents(
        spark,
        [
            *EDGE_CASE_ROWS,
            (2, long_text),
            (1, replace_words(long_text, 5, 79_999)),
            (None, "A Row, that comes twice."),
        ],
    )
    deduped_df = drop_near_duplicates(docs_df)
    expected = {*EDGE_CASE_ROWS, (1, replace_words(long_text, 5, 79_999))} - {
        (9002, ""),
        (None, None),
    }
    assert collect_sorted_tuples(deduped_df, "doc_id", "text") == sort_rows(expected)
    assert_columns_preserved(deduped_df, docs_df)


def test_handles_empty_input(spark):
    assert collect_sorted_tuples(drop_near_duplicates(documents(spark, []))) == []
