"""Helpers for building small test corpora. All text is synthetic."""

import random
from collections.abc import Iterable
from itertools import product

import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, spark_partition_id

from tests.support import create_df

VOCABULARY = [
    "".join(parts) for parts in product("bdgklmnrst", "aeiou", "bdgklmnrst", "aéiöu")
]

# Column names that collide with the operators' internal columns or require quoting.
CONFLICTING_COLUMNS = (
    "key",
    "row",
    "words",
    "place",
    "bucket",
    "root",
    "number",
    "ids",
    "label",
    "line_numbers",
    "a.b",
)

EDGE_CASE_ROWS = [
    (9001, None),
    (9002, ""),
    (9003, " \t\r\n\n "),
    (None, "a text without an id"),
    (None, None),
    (9004, "a row that comes twice"),
    (9004, "a row that comes twice"),
    (9005, "one id with this text"),
    (9005, "and again with another"),
    (-7, "Ünïcödé İ ǅ ß 漢字 😀  \u0085 \x1c\x00 é it's 12,5 !!!"),
    (2**63 - 1, "?!"),
]


def generate_text(seed: object, n_words: int) -> str:
    return " ".join(random.Random(str(seed)).choices(VOCABULARY, k=n_words))


def replace_words(text: str, *positions: int, mark: str = "x") -> str:
    """Replace the word at each of ``positions`` with ``mark`` followed by its index."""
    return " ".join(
        f"{mark}{index}" if index in positions else word
        for index, word in enumerate(text.split())
    )


def tokenize(text: str | None) -> list[str]:
    return regex.findall(r"[\p{L}\p{M}\p{N}]+", (text or "").lower())


def documents(
    spark: SparkSession, rows: Iterable[tuple], partitions: int = 3
) -> DataFrame:
    """Create a DataFrame of ``(doc_id, text)`` rows, with extra columns to expose name collisions."""
    docs_df = create_df(spark, "doc_id bigint, text string", rows).repartition(
        partitions
    )
    return docs_df.select("*", *(lit(name).alias(name) for name in CONFLICTING_COLUMNS))


def sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def max_partition_rows(result_df: DataFrame) -> int:
    """Return the row count of the largest output partition."""
    return max(
        n_rows
        for _, n_rows in result_df.groupBy(spark_partition_id()).count().collect()
    )


def assert_columns_preserved(result_df: DataFrame, docs_df: DataFrame) -> None:
    assert result_df.dtypes == docs_df.dtypes
    assert {tuple(row[2:]) for row in result_df.collect()} <= {CONFLICTING_COLUMNS}
