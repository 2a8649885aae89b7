import random

import pytest
import tiktoken

from crewscore.llm.bpe import BytePairEncoding, decode, encode
from crewscore.session import configured
from tests.llm.corpus import EDGE_CASE_ROWS, documents, sort_rows, generate_text
from tests.support import create_df, collect_sorted_tuples

EDGE_CASE_STRINGS = [
    "'s",
    "'LL",
    " ",
    "  ",
    "\n",
    "\r\n",
    "\t",
    "\x1f",
    " ",
    "　",
    "é",
    "Ⅳ",
    "٣",
    "7",
    "😀",
    "?",
    "ab",
]


@pytest.fixture(scope="module")
def encoding(tokenizer_dir):
    return BytePairEncoding.from_file(tokenizer_dir / "byte_bpe_multi_50k.tiktoken")


def build_tiktoken_encoder(encoding):
    ranks = dict(encoding.ranks)
    return tiktoken.Encoding(
        "test", pat_str=encoding.pattern, mergeable_ranks=ranks, special_tokens={}
    ).encode_ordinary


@pytest.mark.parametrize("block_bytes", [1, 1 << 20])
def test_encode_matches_tiktoken_and_round_trips(spark, encoding, block_bytes):
    rng = random.Random(0)
    reference_encode = build_tiktoken_encoder(encoding)
    rows = [
        (doc_id, "".join(rng.choices(EDGE_CASE_STRINGS, k=40))) for doc_id in range(30)
    ]
    rows += [
        *EDGE_CASE_ROWS,
        (50, generate_text("long", 140_000)),
        (51, "<|endoftext|> " + "z" * 5000),
    ]
    encoded_df = encode(documents(spark, rows), encoding, block_bytes)
    assert collect_sorted_tuples(encoded_df) == sort_rows(
        (doc_id, reference_encode(text or "")) for doc_id, text in rows
    )
    assert collect_sorted_tuples(decode(encoded_df, encoding)) == sort_rows(
        (doc_id, (text or "").encode()) for doc_id, text in rows
    )


@pytest.mark.parametrize("batch_rows", ["1", "3", "10000"])
def test_decode_handles_null_empty_and_invalid_token_ids(spark, encoding, batch_rows):
    a_id = encoding.ranks[b"a"]
    ff_id = encoding.ranks[b"\xff"]
    id_lists = [
        None,
        [],
        [a_id, ff_id, a_id, a_id],
        [a_id, 999_999],
        [None],
        [-1],
        [a_id, ff_id, a_id, a_id],
    ]
    encoded_df = (
        create_df(spark, "position int, ids array<int>", enumerate(id_lists))
        .coalesce(1)
        .selectExpr("*", "0 AS `a.b`")
    )
    with configured(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": batch_rows}
    ):
        decoded = [
            row[-1] for row in collect_sorted_tuples(decode(encoded_df, encoding))
        ]
    assert decoded == [b"", b"", b"a\xffaa", None, None, None, b"a\xffaa"]


def test_handles_empty_input(spark, encoding):
    assert (
        collect_sorted_tuples(decode(encode(documents(spark, []), encoding), encoding))
        == []
    )


def test_rejects_vocabulary_with_missing_bytes():
    with pytest.raises(ValueError, match="every byte"):
        BytePairEncoding({b"a": 0})
