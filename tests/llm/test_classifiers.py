"""Tests for the toxicity and quality classifiers. All insults, target groups and low-quality text are synthetic."""

import random
import re
import weakref
from collections import Counter

import numpy as np
import pytest

from crewscore.llm import toxicity as toxicity_module
from crewscore.llm.quality import QualityRules, fit_quality, score_quality
from crewscore.llm.toxicity import drop_toxic, fit_toxicity, score_toxicity
from crewscore.llm.training import SampleLimits, fetched, sample_labelled_documents
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_columns_preserved,
    documents,
    sort_rows,
    generate_text,
)
from tests.support import create_df, collect_sorted_tuples


def create_labels_df(spark, label_col, rows):
    return create_df(spark, f"doc_id bigint, {label_col} int", rows)


def expected_quality_metrics(doc_id, text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    n_repeat = len(
        {
            start + offset
            for start, trigram in enumerate(trigrams)
            if counts[trigram] > 1
            for offset in range(3)
        }
    )
    n_symbols, failed = len(re.findall(r"[#*$%&|<>]", text)), len(
        words
    ) < 50 or 100 * n_repeat > 50 * len(words)
    return (
        doc_id,
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat,
        failed,
    )


def test_sampling_respects_limits_and_skips_invalid_or_conflicting_labels(spark):
    docs_df = documents(
        spark, [*EDGE_CASE_ROWS, *((doc_id, "0123456789") for doc_id in range(100))]
    )
    dirty_labels_df = create_labels_df(
        spark,
        "toxic",
        [
            (1, 1),
            (1, 1),
            (2, 0),
            (2, 1),
            (3, None),
            (4, 7),
            (None, 1),
            (9001, 0),
            (9004, 1),
        ],
    )
    sample_df = sample_labelled_documents(
        docs_df, dirty_labels_df, "toxic", SampleLimits(100, 1000)
    )
    assert collect_sorted_tuples(sample_df, "text", "label") == [
        ("", 0),
        ("0123456789", 1),
        ("a row that comes twice", 1),
    ]
    labels_df = create_labels_df(
        spark, "toxic", [(doc_id, doc_id % 2) for doc_id in range(100)]
    )
    assert (
        sample_labelled_documents(
            docs_df, labels_df, "toxic", SampleLimits(rows=7, text_bytes=999)
        ).count()
        == 7
    )
    assert (
        sample_labelled_documents(
            docs_df, labels_df, "toxic", SampleLimits(rows=99, text_bytes=55)
        ).count()
        == 5
    )


def test_toxicity_learns_nonlinear_word_interactions(spark):
    """Each insult is toxic for only one of the two groups, so no single word predicts the label."""
    rng, rows, true_labels = random.Random(0), [], {}
    for doc_id in range(2000):
        insult, group = rng.randrange(2), rng.randrange(2)
        rows.append(
            (
                doc_id,
                f"{generate_text(doc_id, 8)} {['zorp', 'quex'][insult]} {['elves', 'trolls'][group]}",
            )
        )
        true_labels[doc_id] = int(insult == group)
    docs_df = documents(spark, rows)
    model = fit_toxicity(
        docs_df, create_labels_df(spark, "toxic", list(true_labels.items())[:1500])
    )
    scores = collect_sorted_tuples(
        score_toxicity(docs_df, model), "doc_id", "toxicity"
    )[1500:]
    assert (
        np.mean([(score >= 0.5) == true_labels[doc_id] for doc_id, score in scores])
        > 0.97
    )


def test_toxicity_learns_word_interactions_despite_more_frequent_filler_words(spark):
    filler = " ".join(f"w{i}" for i in range(300))
    rows = [(-i, filler + " grak" * (i % 2)) for i in range(1, 601)]
    true_labels = {doc_id: doc_id % 2 for doc_id, _ in rows}
    for doc_id in range(1000):
        insult, group = doc_id % 2, doc_id // 2 % 2
        rows.append(
            (
                doc_id,
                f"{generate_text(doc_id, 8)} {['zorp', 'quex'][insult]} {['elves', 'trolls'][group]}",
            )
        )
        true_labels[doc_id] = int(insult == group)
    model = fit_toxicity(
        documents(spark, rows[:-200]),
        create_labels_df(spark, "toxic", list(true_labels.items())),
    )
    scores = collect_sorted_tuples(
        score_toxicity(documents(spark, rows[-200:]), model), "doc_id", "toxicity"
    )
    assert (
        np.mean([(score >= 0.5) == true_labels[doc_id] for doc_id, score in scores])
        > 0.97
    )


def test_fit_toxicity_frees_collected_arrays_before_training_and_releases_memory_after(
    spark, monkeypatch
):
    array_refs, events = [], []

    def fetch_spy(features):
        labels, rows = fetched(features)
        array_refs.extend(weakref.ref(terms) for (terms,) in rows)
        return labels, rows

    monkeypatch.setattr(toxicity_module, "fetched", fetch_spy)
    monkeypatch.setattr(
        toxicity_module,
        "descend",
        lambda *_: events.append([ref() is None for ref in array_refs]),
    )
    monkeypatch.setattr(
        toxicity_module, "release_memory", lambda: events.append("released")
    )
    fit_toxicity(
        documents(spark, [(0, "a calm text"), (1, "a zorp text")]),
        create_labels_df(spark, "toxic", [(0, 0), (1, 1)]),
    )
    assert events == [[True, True], "released"]


def test_toxicity_scores_full_text_and_handles_edge_cases(spark):
    train_rows = [
        (doc_id, generate_text(doc_id, 20 + doc_id % 90) + " Zorp!" * (doc_id % 7 == 0))
        for doc_id in range(700)
    ]
    model = fit_toxicity(
        documents(spark, train_rows),
        create_labels_df(spark, "toxic", [(n, int(n % 7 == 0)) for n in range(700)]),
    )
    long_text = generate_text("long", 100_000)
    docs_df = documents(
        spark, [*EDGE_CASE_ROWS, (1, long_text), (2, f"{long_text} zorp")]
    )
    filtered_df = drop_toxic(docs_df, model)
    assert collect_sorted_tuples(filtered_df, "doc_id", "text") == sort_rows(
        [*EDGE_CASE_ROWS, (1, long_text)]
    )
    assert_columns_preserved(filtered_df, docs_df)
    assert all(
        0 <= score <= 1
        for (score,) in collect_sorted_tuples(
            score_toxicity(docs_df, model, "label"), "label"
        )
    )


@pytest.mark.parametrize(
    "labels, toxicity, quality",
    [([], 1 / 3, 1 / 2), ([(9001, 0), (9004, 0)], 1 / 5, 1 / 4)],
)
def test_scores_are_constant_with_fewer_than_two_classes(
    spark, labels, toxicity, quality
):
    docs_df = documents(spark, EDGE_CASE_ROWS)
    toxicity_df = score_toxicity(
        docs_df, fit_toxicity(docs_df, create_labels_df(spark, "toxic", labels))
    )
    quality_df = score_quality(
        docs_df, fit_quality(docs_df, create_labels_df(spark, "quality", labels))
    )
    assert collect_sorted_tuples(toxicity_df, "toxicity") == [
        (pytest.approx(toxicity),)
    ] * len(EDGE_CASE_ROWS)
    assert collect_sorted_tuples(quality_df, "probability") == [
        (pytest.approx(quality),)
    ] * len(EDGE_CASE_ROWS)


def test_quality_metrics_and_empty_input(spark):
    empty_df = documents(spark, [])
    labels_df = create_labels_df(spark, "quality", [(1, 1)])
    model = fit_quality(empty_df, labels_df)
    assert (
        collect_sorted_tuples(score_quality(empty_df, model))
        == collect_sorted_tuples(
            drop_toxic(empty_df, fit_toxicity(empty_df, labels_df, "quality"))
        )
        == []
    )
    rng = random.Random(0)
    numbers = list(map(str, range(60)))
    rows = [
        (doc_id, "".join(rng.choices("aé#|  \n\n\r\v \x1c", k=400)))
        for doc_id in range(40)
    ]
    rows += [
        (50, " ".join(numbers[:50])),
        (51, " ".join(numbers[:49])),
        (52, " ".join(numbers + numbers[:20])),
    ]
    rows += [
        (53, " ".join(numbers + numbers[:21])),
        (54, "a a a a"),
        (55, generate_text(1, 100_000)),
        *EDGE_CASE_ROWS,
    ]
    scored_rows = collect_sorted_tuples(score_quality(documents(spark, rows), model))
    assert [row[:7] for row in scored_rows] == sort_rows(
        expected_quality_metrics(*row) for row in rows
    )
    assert all(kept != failed for *_, failed, kept, _ in scored_rows)


def test_quality_probabilities_are_calibrated(spark):
    """Mean probabilities match the positive label rates: 90% for plain text, 20% for uppercase text with exclamation marks."""
    rng = random.Random(0)
    rows = [
        (
            n,
            (
                generate_text(n, 60).upper().replace(" ", "!! ")
                if n % 2
                else generate_text(n, 60)
            ),
        )
        for n in range(3000)
    ]
    labels_df = create_labels_df(
        spark,
        "quality",
        [(n, int(rng.random() < (0.2 if n % 2 else 0.9))) for n in range(2500)],
    )
    docs_df = documents(spark, rows)
    model = fit_quality(docs_df, labels_df)
    held_out_scores = np.array(
        collect_sorted_tuples(
            score_quality(docs_df, model), "doc_id", "probability", "kept"
        )[2500:]
    )
    assert held_out_scores[0::2, 1:].mean(axis=0) == pytest.approx([0.9, 1], abs=0.08)
    assert held_out_scores[1::2, 1:].mean(axis=0) == pytest.approx([0.2, 0], abs=0.08)
    assert score_quality(docs_df, model, QualityRules(min_probability=0)).filter(
        "kept"
    ).count() == len(rows)
