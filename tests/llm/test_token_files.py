import json
import random

import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from crewscore.folders import Folder
from crewscore.llm.token_files import StoreLayout, TokenStore, write_tokens
from crewscore.llm.tokenizing import TextEncoder
from tests.llm.corpus import EDGE_CASE_ROWS, documents, sort_rows, generate_text
from tests.support import collect_sorted_tuples

EDGE_CASE_FRAGMENTS = [
    *" \t\n\v\x1c .,.,!'sJaÉİΣ7",
    "̌",
    "́",
    "क़",
    "'re",
    "<|endoftext|>",
    "<|ENDOFTEXT|>",
]


@pytest.fixture(scope="module")
def word_file(tokenizer_dir):
    return tokenizer_dir / "word_bpe_49k.json"


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_cached_word_encoding_matches_full_text_tokenization(tokenizer_dir, name):
    rng = random.Random(0)
    tokenizer_json = (tokenizer_dir / name).read_text("utf-8")
    tokenizer = Tokenizer.from_str(tokenizer_json)
    encoder = TextEncoder(tokenizer_json, "<u4")
    for _ in range(2):
        texts = [
            "".join(rng.choices(EDGE_CASE_FRAGMENTS, k=rng.randrange(12)))
            for _ in range(3000)
        ]
        expected = [
            tokenizer.encode(text, add_special_tokens=False).ids for text in texts[5:]
        ]
        assert [
            memoryview(ids).cast("I").tolist() for ids in encoder(pa.array(texts)[5:])
        ] == expected


def test_token_store_round_trips_in_document_order(spark, tmp_path, word_file):
    rows = [
        *EDGE_CASE_ROWS,
        (77, generate_text("long", 50_000)),
        *((doc_id, generate_text(doc_id, 40)) for doc_id in range(100, 500)),
    ]
    store = write_tokens(
        documents(spark, rows),
        str(tmp_path),
        word_file,
        2,
        StoreLayout(file_text_bytes=100_000),
    )
    tokenizer = Tokenizer.from_file(str(word_file))
    stored_rows = collect_sorted_tuples(store.read(), "start", "doc_id", "ids")
    expected = [
        (doc_id, [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2])
        for doc_id, text in rows
    ]
    assert sort_rows(row[1:] for row in stored_rows) == sort_rows(expected)
    assert [row[1] for row in stored_rows] == [
        *sorted(doc_id for doc_id, _ in rows if doc_id is not None),
        None,
        None,
    ]
    assert [row[0] for row in stored_rows] == [
        0,
        *(start + len(ids) for start, _, ids in stored_rows[:-1]),
    ]
    assert store.index().select("file").distinct().count() > 2
    subset_df = store.read(store.index().filter("doc_id IN (101, 103, 104, 499)"))
    assert collect_sorted_tuples(subset_df, "start", "doc_id", "ids") == [
        row for row in stored_rows if row[1] in (101, 103, 104, 499)
    ]


def test_dictionary_improves_short_document_compression_and_is_hash_validated(
    spark, tmp_path, word_file
):
    docs_df = documents(
        spark,
        [
            (doc_id, f"{generate_text(doc_id % 9, 25)} {generate_text(-doc_id, 3)}")
            for doc_id in range(600)
        ],
    )
    dictionary_store = write_tokens(docs_df, str(tmp_path / "trained"), word_file, 2)
    baseline_store = write_tokens(
        docs_df, str(tmp_path / "plain"), word_file, 2, StoreLayout(sample_rows=0)
    )
    bytes_with_dict, bytes_without_dict = (
        store.index().groupBy().sum("n_bytes").first()[0]
        for store in (dictionary_store, baseline_store)
    )
    assert bytes_with_dict < bytes_without_dict / 2
    with pytest.raises(FileExistsError):
        write_tokens(docs_df, dictionary_store.path, word_file, 2)

    # Deliberately corrupt the dictionary to trigger a hash mismatch.
    manifest = {
        **json.loads((tmp_path / "trained" / "manifest.json").read_text()),
        "dictionary": "AAAA",
    }
    Folder(spark, str(tmp_path)).publish_text("manifest.json", json.dumps(manifest))
    with pytest.raises(ValueError, match="does not match its hash"):
        TokenStore(spark, str(tmp_path)).read()


def test_write_tokens_handles_empty_input_and_eos_id_above_uint16(
    spark, tmp_path, word_file
):
    assert (
        collect_sorted_tuples(
            write_tokens(
                documents(spark, []), str(tmp_path / "none"), word_file, 2
            ).read()
        )
        == []
    )
    uint32_store = write_tokens(
        documents(spark, [(1, None)]), str(tmp_path / "wide"), word_file, 70_000
    )
    assert collect_sorted_tuples(uint32_store.read()) == [(1, 0, [70_000])]
