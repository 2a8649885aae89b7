"""Tests for license detection. The license statements are synthetic and do not apply to this software."""

import re

import pytest

from crewscore.llm.license_rules import RULES, Rule
from crewscore.llm.licenses import detect_licenses, scan_licenses
from crewscore.llm.queries import BASE_PHRASES
from tests.llm.corpus import EDGE_CASE_ROWS, documents, sort_rows, generate_text
from tests.support import collect_sorted_tuples

LICENSE_STATEMENTS = {
    "Released under the MIT License.": "mit",
    "SPDX-License-Identifier: MIT-0": "mit-0",
    "Er kam mit einer Lizenz, and the MIT campus has a general store.": "",
    "Licensed under the Apache License, Version 2.0 (the License)": "apache-2",
    "An Apache licence of some kind": "apache",
    "This work is licensed under the GNU General Public License, version 3.": "gpl-3",
    "GNU Lesser General Public License as published by the Free Software Foundation; either version 2.1": "lgpl-2.1",
    "GNU Affero General Public License v3.0": "agpl-3",
    "LGPLv2.1": "lgpl-2.1",
    "GPL-2.0 WITH Classpath-exception-2.0": "classpath-exception,gpl-2",
    "CC BY-NC-SA 4.0": "cc-by-nc-sa",
    "Creative Commons Attribution-NonCommercial-NoDerivatives": "cc-by-nc-nd",
    "https://creativecommons.org/licenses/by-sa/4.0/": "cc-by-sa",
    "Dual: BSD-3-Clause or MPL 2.0. Tous droits réservés.": "all-rights-reserved,bsd-3-clause,mpl-2",
    "It is not licensed under the MIT license": "denied",
    "This is free and unencumbered software released into the public domain.": "unlicense",
    "Permission is hereby granted, free of charge, to any\n * person obtaining a copy of this software": "mit",
}
LICENSE_PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}


def tokenize_words(text):
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower().decode()
    )


def expected_base_columns(doc_id, text):
    words = tokenize_words(text)
    matches = [
        (start, label)
        for phrase, label in LICENSE_PHRASES.items()
        for start in range(len(words))
        if words[start : start + len(phrase.split())] == phrase.split()
    ]
    starts = [start for start, _ in matches]
    labels = ",".join(sorted({label for _, label in matches}))
    return (
        doc_id,
        len(words),
        len(matches),
        min(starts, default=None),
        max(starts, default=None),
        labels,
    )


def build_matching_text(pattern):
    """Build text that matches the pattern, using the first branch of each alternation and each optional part once."""
    pattern = re.sub(
        r"\[(.)[^\]]*\]", lambda match: match[1].replace("^", "x"), pattern
    )
    innermost_group_re = re.compile(r"\(\?(:?)([^()|]*)[^()]*\)")
    while innermost_group_re.search(pattern):
        pattern = innermost_group_re.sub(
            lambda match: match[2] if match[1] else "", pattern
        )
    return re.sub(r"[<>?*+]", "", pattern)


def test_every_rule_matches_and_resolves_to_its_own_label(spark):
    docs_df = documents(
        spark,
        enumerate(
            f"Note: {build_matching_text(rule.pattern)}. Thanks" for rule in RULES
        ),
    )
    matches = collect_sorted_tuples(
        detect_licenses(docs_df), "doc_id", "rule", "label", "suppressed"
    )
    matched_rule_ids = {
        rule_id for doc_id, rule_id, _, _ in matches if doc_id == rule_id
    }
    unsuppressed_labels = {
        (doc_id, label) for doc_id, _, label, suppressed in matches if not suppressed
    }
    assert [
        rule for rule_id, rule in enumerate(RULES) if rule_id not in matched_rule_ids
    ] == []
    expected = {(rule_id, rule.label) for rule_id, rule in enumerate(RULES)}
    assert [
        (build_matching_text(RULES[rule_id].pattern), label)
        for rule_id, label in sorted(unsuppressed_labels ^ expected)
    ] == []


def test_scan_assigns_most_specific_labels(spark):
    scanned_df = scan_licenses(documents(spark, enumerate(LICENSE_STATEMENTS)))
    rows = collect_sorted_tuples(scanned_df, "doc_id", "labels", "score")
    assert (
        dict(zip(LICENSE_STATEMENTS, (labels for _, labels, _ in rows)))
        == LICENSE_STATEMENTS
    )
    assert all(0 < score <= 1 if labels else score == 0 for _, labels, score in rows)


def test_keyword_prefilter_has_no_false_negatives(spark):
    text = " and ".join(
        [*LICENSE_STATEMENTS, *(f"{rule.keyword} license" for rule in RULES)]
    )
    normalized_text = " ".join(tokenize_words(text))
    expected = set()
    for rule_id, rule in enumerate(RULES):
        pattern = rule.pattern.replace(f"<{rule.keyword}>", rule.keyword)
        for match in re.finditer(rf"(?<![^ ])(?:{pattern})(?![^ ])", normalized_text):
            expected.add(
                (
                    rule_id,
                    normalized_text.count(" ", 0, match.start()),
                    normalized_text.count(" ", 0, match.end()),
                )
            )
    assert len(RULES) > 250 and len(expected) > 80
    assert collect_sorted_tuples(
        detect_licenses(documents(spark, [(1, text)])),
        "rule",
        "first_word",
        "last_word",
    ) == sorted(expected)


def test_priority_containment_and_order_resolve_overlaps(spark):
    rules = [Rule("inner", "<b>"), Rule("outer", "a <b> c"), Rule("twin", "<a> b c")]
    rules.append(Rule("strong", "c <d>", priority=1))
    docs_df = documents(spark, enumerate(["b", "a b c", "a b c d", "a b c x c d"]))
    labels = collect_sorted_tuples(scan_licenses(docs_df, rules), "doc_id", "labels")
    assert labels == list(enumerate(["inner", "outer", "strong", "outer,strong"]))


def test_base_phrases_are_all_counted_and_never_suppressed(spark):
    texts = [
        "CC_BY-NC cc by\nnc SA",
        "UNDER THE MİT LICENSE, écc by nc",
        "apache license version 20",
        *LICENSE_STATEMENTS,
    ]
    rows = [
        *EDGE_CASE_ROWS,
        *enumerate(texts),
        *[(99, f"{generate_text(1, 50_000)} {'cc by nc ' * 2000}")] * 2,
    ]
    scanned_rows = collect_sorted_tuples(
        scan_licenses(documents(spark, rows), phrases=BASE_PHRASES)
    )
    assert [row[:6] for row in scanned_rows] == sort_rows(
        expected_base_columns(*row) for row in rows
    )
    assert all(
        set(base_labels.split(",")) <= {"", *labels.split(",")}
        for *_, base_labels, labels, _ in scanned_rows
    )


def test_handles_empty_input_and_rejects_rule_without_keyword(spark):
    assert collect_sorted_tuples(scan_licenses(documents(spark, []))) == []
    with pytest.raises(ValueError, match="keyword"):
        Rule("mit", "mit license")
