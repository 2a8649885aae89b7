"""Predefined corpus queries. Each takes a session and a directory of Parquet tables and returns a DataFrame.

The directory contains ``documents``, ``labels`` (``doc_id``, ``quality``, ``toxic``) and ``benchmark`` (``item_id``,
``text``). Vocabulary files are read from ``tokenizer_dir`` (default: the ``TOKENIZER_DIR`` environment variable).
"""

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, sha2

from crewscore.folders import Folder
from crewscore.llm import bpe
from crewscore.llm.decontamination import flag_contaminated
from crewscore.llm.license_rules import Rule
from crewscore.llm.licenses import scan_licenses
from crewscore.llm.lines import drop_duplicate_lines
from crewscore.llm.near_duplicates import near_duplicate_groups
from crewscore.llm.quality import fit_quality, score_quality
from crewscore.llm.sharding import make_shard_names, write_shards
from crewscore.llm.suffixes import remove_repeats
from crewscore.llm.token_files import write_tokens
from crewscore.llm.toxicity import (
    THRESHOLD,
    ToxicityModel,
    fit_toxicity,
    score_toxicity,
)
from crewscore.llm.training import is_held_out

N_SHARDS = 64
PASSAGE_WORDS = 51
RANK_FILE = "byte_bpe_multi_50k.tiktoken"
TOKENIZER_FILE = "word_bpe_49k.json"
END_ID = 2

# Phrases that are always reported, regardless of how other rules match the surrounding text.
BASE_PHRASES = (
    Rule("mit", "under the <mit> license"),
    Rule("apache-2", "<apache> license version 2"),
    Rule("cc-by-nc", "<cc> by nc"),
)


def read(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a Parquet table from ``data_dir``."""
    return spark.read.parquet(f"{data_dir}/{table_name}.parquet")


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's contamination flag and closest matching benchmark item."""
    return flag_contaminated(
        read(spark, data_dir, "documents"), read(spark, data_dir, "benchmark")
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines within edit distance 1 of an earlier line, and count the removals per document."""
    return drop_duplicate_lines(
        read(spark, data_dir, "documents").select("doc_id", "text"),
        count_as="n_removed",
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score and prediction, and whether it was held out from training."""
    scored_df = score_toxicity(
        read(spark, data_dir, "documents"),
        train_toxicity_model(spark, data_dir),
        "score",
    )
    predicted = (col("score") >= THRESHOLD).cast("int")
    return scored_df.select(
        "doc_id", is_held_out().alias("held_out"), "score", predicted.alias("predicted")
    )


def sharded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the documents to shards and read back each document's slot, shard and size in bytes."""
    path = (Folder.scratch(spark, "shards") / "documents").path
    sharded_df = write_shards(
        read(spark, data_dir, "documents"), path, make_shard_names(N_SHARDS)
    )
    return sharded_df.selectExpr(
        "doc_id", "slot", "shard", "bigint(coalesce(octet_length(text), 0)) AS n_bytes"
    )


def repeated_substrings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeated substrings of 400+ bytes and return per-document counts and a digest of the remaining text.

    ``n_repeated_words`` counts words in repeated passages of over 50 words. Those under 400 bytes are not removed.
    """
    return remove_repeats(
        read(spark, data_dir, "documents"), passage_words=PASSAGE_WORDS
    ).selectExpr(
        "doc_id",
        "n_bytes",
        "n_bytes - length(kept) AS n_removed",
        "bigint(size(spans)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
        "aggregate(passages, 0L, (total, passage) -> total + passage.end - passage.start) AS n_repeated_words",
    )


def byte_pair_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count and digests of its token IDs and decoded bytes."""
    return round_trip_digests(read(spark, data_dir, "documents"), tokenizer_dir)


def license_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the licenses declared in each document."""
    return scan_licenses(read(spark, data_dir, "documents"), phrases=BASE_PHRASES)


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the smallest ID in each document's near-duplicate group, and whether the document is kept."""
    groups_df = near_duplicate_groups(read(spark, data_dir, "documents"))
    return groups_df.selectExpr("doc_id", "group_id AS class_id", "is_first AS kept")


def stored_tokens(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write a token store and read back each document's offset, token count and checksum."""
    path = Folder.scratch(spark, "tokens").path
    tokenizer_path = _resolve_vocabulary_path(tokenizer_dir, TOKENIZER_FILE)
    store = write_tokens(
        read(spark, data_dir, "documents"), path, tokenizer_path, END_ID
    )
    tokens_df = store.read(as_bytes=True)
    return tokens_df.selectExpr(
        "doc_id", "start", "length(ids) DIV 4 AS n_tokens", "crc32(ids) AS ids_crc32"
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics, its probability of good quality, and whether it is kept."""
    docs = read(spark, data_dir, "documents")
    return score_quality(
        docs, fit_quality(docs, _read_training_labels(spark, data_dir))
    )


def train_toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Train a toxicity model on the documents in ``data_dir``, excluding held-out labels."""
    return fit_toxicity(
        read(spark, data_dir, "documents"), _read_training_labels(spark, data_dir)
    )


def round_trip_digests(
    docs: DataFrame, tokenizer_dir: str | None = None, with_ids: bool = False
) -> DataFrame:
    """Encode and decode documents with the default BPE ranks. ``with_ids`` adds a ``token_ids`` column."""
    encoding = bpe.BytePairEncoding.from_file(
        _resolve_vocabulary_path(tokenizer_dir, RANK_FILE)
    )
    encoded_df = bpe.encode(docs, encoding).selectExpr(
        "doc_id",
        "bigint(size(ids)) AS n_tokens",
        "sha2(array_join(CAST(ids AS array<string>), ','), 256) AS ids_sha256",
        *(["ids AS token_ids"] if with_ids else []),
        "ids",
    )
    return (
        bpe.decode(encoded_df, encoding)
        .withColumn("decoded_sha256", sha2("decoded", 256))
        .drop("decoded")
    )


def _read_training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return read(spark, data_dir, "labels").filter(~is_held_out())


def _resolve_vocabulary_path(tokenizer_dir: str | None, filename: str) -> Path:
    directory = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not directory:
        raise ValueError(
            f"pass tokenizer_dir, or set TOKENIZER_DIR to the folder that holds {filename}"
        )
    return Path(directory, filename)
