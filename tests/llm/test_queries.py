"""Integration tests for the predefined queries and the corpus pipeline on sample tables."""

import hashlib
import zlib
from itertools import accumulate

import numpy as np
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from crewscore.llm import queries
from crewscore.llm.bpe import BytePairEncoding
from tests.llm import test_bpe, test_licenses, test_near_duplicates, test_suffixes
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    replace_words,
    sort_rows,
    generate_text,
    tokenize,
)
from tests.support import create_arrow_table, read_rows, collect_sorted_tuples


@pytest.fixture(scope="module")
def rows(small_dir):
    return sorted(
        (row["doc_id"], row["text"]) for row in read_rows(small_dir, "documents")
    )


def sha256(data):
    return hashlib.sha256(data).hexdigest()


def held_out(doc_id):
    return zlib.crc32(str(doc_id).encode()) % 5 == 0


def test_benchmark_contamination(spark, small_dir, rows):
    items = [row["text"] for row in read_rows(small_dir, "benchmark")]
    expected = [(doc_id, any(item in text for item in items)) for doc_id, text in rows]
    assert (
        collect_sorted_tuples(
            queries.benchmark_contamination(spark, small_dir), "doc_id", "contaminated"
        )
        == expected
    )


def test_deduplicated_lines(spark, small_dir, rows):
    texts = collect_sorted_tuples(queries.deduplicated_lines(spark, small_dir), "text")
    retained_lines = [line for (text,) in texts for line in text.splitlines()]
    distinct_lines = {line for _, text in rows for line in text.splitlines()}
    assert set(retained_lines) <= distinct_lines and 0.99 * len(distinct_lines) < len(
        retained_lines
    ) == len(set(retained_lines))


def test_sharded_documents(spark, small_dir, rows):
    sharded_df = queries.sharded_documents(spark, small_dir)
    assert collect_sorted_tuples(sharded_df, "doc_id", "n_bytes") == [
        (doc_id, len(text.encode())) for doc_id, text in rows
    ]


def test_repeated_substrings(spark, small_dir, rows):
    reference_rows = test_suffixes.brute_force_remove_repeats(rows, 400)
    expected = [
        (doc_id, size, size - len(retained_bytes), n_spans, sha256(retained_bytes))
        for doc_id, size, n_spans, retained_bytes in reference_rows
    ]
    expected = [
        (*row, len(positions))
        for row, positions in zip(
            expected, test_suffixes.find_repeated_word_positions(rows, 51)
        )
    ]
    assert (
        collect_sorted_tuples(queries.repeated_substrings(spark, small_dir)) == expected
    )


def test_byte_pair_round_trip(spark, small_dir, rows, tokenizer_dir):
    encode = test_bpe.build_tiktoken_encoder(
        BytePairEncoding.from_file(tokenizer_dir / queries.RANK_FILE)
    )
    expected = [
        (
            doc_id,
            len(encode(text)),
            sha256(",".join(map(str, encode(text))).encode()),
            sha256(text.encode()),
        )
        for doc_id, text in rows
    ]
    assert (
        collect_sorted_tuples(queries.byte_pair_round_trip(spark, small_dir))
        == expected
    )


def test_license_labels(spark, small_dir, rows):
    scanned_rows = collect_sorted_tuples(queries.license_labels(spark, small_dir))
    assert [row[:6] for row in scanned_rows] == [
        test_licenses.expected_base_columns(*row) for row in rows
    ]
    assert ["gpl-3" in row[6] for row in scanned_rows] == [
        "General Public License" in text for _, text in rows
    ]


def test_near_duplicate_classes(spark, small_dir, rows):
    expected = test_near_duplicates.brute_force_clusters(
        [row for row in rows if len(tokenize(row[1])) >= 5]
    )
    groups = collect_sorted_tuples(queries.near_duplicate_classes(spark, small_dir))
    assert len(groups) == len(rows)
    assert {
        (doc_id, group_id, doc_id == group_id) for doc_id, group_id in expected
    } <= set(groups)


def test_stored_tokens(spark, small_dir, rows, tokenizer_dir):
    tokenizer = Tokenizer.from_file(str(tokenizer_dir / queries.TOKENIZER_FILE))
    token_arrays = [
        np.array([*tokenizer.encode(text, add_special_tokens=False).ids, 2], "<u4")
        for _, text in rows
    ]
    offsets = accumulate(map(len, token_arrays), initial=0)
    expected = [
        (doc_id, offset, len(ids), zlib.crc32(ids))
        for (doc_id, _), offset, ids in zip(rows, offsets, token_arrays)
    ]
    assert collect_sorted_tuples(queries.stored_tokens(spark, small_dir)) == expected


def test_classifiers_on_held_out_labels(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    labels = {
        row["doc_id"]: row
        for row in read_rows(data_dir, "labels")
        if held_out(row["doc_id"])
    }
    scores = collect_sorted_tuples(queries.toxicity_scores(spark, data_dir))
    assert all(
        is_held_out == held_out(doc_id) and predicted == (score >= 0.5)
        for doc_id, is_held_out, score, predicted in scores
    )
    assert (
        np.mean(
            [row[3] == labels[row[0]]["toxic"] for row in scores if row[0] in labels]
        )
        > 0.97
    )
    quality_predictions = collect_sorted_tuples(
        queries.quality_verdicts(spark, data_dir).filter("NOT base_failed"),
        "doc_id",
        "kept",
    )
    assert (
        np.mean(
            [
                kept == labels[doc_id]["quality"]
                for doc_id, kept in quality_predictions
                if doc_id in labels
            ]
        )
        > 0.97
    )


def write_corpus(data_dir, rows, labels, benchmark_texts):
    data_dir.mkdir()
    documents = [
        {"doc_id": doc_id, "text": text, "key": "own"} for doc_id, text in rows
    ]
    tables = {
        "documents": create_arrow_table(
            "doc_id bigint, text string, lang string, n_chars bigint, key string",
            documents,
        ),
        "labels": create_arrow_table(
            "doc_id bigint, toxic int",
            [{"doc_id": n, "toxic": toxic} for n, toxic in labels],
        ),
        "benchmark": create_arrow_table(
            "item_id bigint, text string",
            [{"item_id": 0, "text": text} for text in benchmark_texts],
        ),
    }
    for name, table in tables.items():
        pq.write_table(table, data_dir / f"{name}.parquet")
    return str(data_dir)


def test_pipeline_applies_every_stage(spark, tmp_path):
    # "zorp" is a synthetic toxic term.
    base_rows = [(n, generate_text(n, 30) + " zorp" * (n % 5 == 0)) for n in range(200)]
    benchmark_text = generate_text("item", 30)
    long_text = generate_text("essay", 30_000)
    injected_rows = [
        (300, long_text),
        (301, long_text),
        (302, replace_words(long_text, 9)),
        (303, f"{base_rows[1][1]}\nown"),
        (304, f"see {benchmark_text}"),
    ]
    labels = [(n, int(n % 5 == 0)) for n in range(150)]
    input_dir = write_corpus(
        tmp_path / "in",
        base_rows + injected_rows + EDGE_CASE_ROWS,
        labels,
        [benchmark_text],
    )
    result_df = corpus_pipeline.run(spark, input_dir, str(tmp_path / "out"))

    stage_dfs = [
        spark.read.parquet(str(path)) for path in sorted((tmp_path / "out").iterdir())
    ][:-1]
    assert {tuple(df.dtypes) for df in stage_dfs} == {
        tuple(queries.read(spark, input_dir, "documents").dtypes)
    }
    ids_by_stage = [
        {row[0] for row in base_rows + injected_rows + EDGE_CASE_ROWS},
        *({row[0] for row in collect_sorted_tuples(df)} for df in stage_dfs),
    ]
    assert [
        before - after for before, after in zip(ids_by_stage, ids_by_stage[1:])
    ] == [set(range(0, 200, 5)), {301}, {302, 9002}, {304}]
    assert collect_sorted_tuples(stage_dfs[-1].filter("doc_id = 303")) == [
        (303, "own", None, 3, "own")
    ]
    retained_rows = collect_sorted_tuples(stage_dfs[-1], "doc_id", "text")
    expected = sort_rows(
        (doc_id, sha256((text or "").encode())) for doc_id, text in retained_rows
    )
    assert collect_sorted_tuples(result_df, "doc_id", "decoded_sha256") == expected


def test_pipeline_handles_empty_input(spark, tmp_path):
    assert (
        collect_sorted_tuples(
            corpus_pipeline.run(spark, write_corpus(tmp_path / "in", [], [], []))
        )
        == []
    )
