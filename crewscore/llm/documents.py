"""The document schema and conventions shared by all operators.

A document table has an integer ``doc_id`` and a string ``text``. All other columns are ignored, regardless of
name. Unless an operator documents otherwise:

- Null text is treated as empty, and text is never truncated.
- A document is identified by its ID and text together, so IDs may be null or duplicated. Rows that match on
  both are the same document, and each receives that document's result.
- Documents are ordered by ID, nulls last. A hash of the text breaks ties, so results do not depend on partitioning.
- Empty input produces an empty result with the usual schema.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    concat,
    lit,
    lpad,
    octet_length,
    pmod,
    shiftleft,
    shiftrightunsigned,
    unhex,
    xxhash64,
)

from crewscore.folders import Folder, materialize_parquet
from crewscore.session import configured

# For word-level comparisons, a word is a lowercased run of letters, marks and digits.
WORD_CHARACTERS = r"\p{L}\p{M}\p{N}"

_STAGING_CONF = {
    "spark.sql.parquet.compression.codec": "zstd",
    "spark.sql.execution.arrow.maxBytesPerBatch": "4m",
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
}


def text_or_empty(docs: DataFrame) -> Column:
    return coalesce(docs["text"], lit(""))


def document_key(docs: DataFrame) -> Column:
    """Build a non-null 16-byte key that identifies a document and sorts in document order."""
    doc_id = docs["doc_id"].cast("bigint")
    unsigned_id = coalesce(doc_id, lit(2**63 - 1)).bitwiseXOR(lit(-(2**63)))
    null_flag = shiftleft(doc_id.isNull().cast("bigint"), 63)
    tiebreaker = null_flag.bitwiseOR(
        shiftrightunsigned(xxhash64(text_or_empty(docs)), 1)
    )
    return unhex(
        concat(*(lpad(F.hex(part), 16, "0") for part in (unsigned_id, tiebreaker)))
    )


def with_document_key(docs: DataFrame) -> DataFrame:
    """Select ``key``, ``doc_id`` and a non-null ``text`` for each row."""
    return docs.select(
        document_key(docs), docs["doc_id"].cast("bigint"), text_or_empty(docs)
    ).toDF("key", "doc_id", "text")


def text_bytes(docs: DataFrame) -> int:
    """Return the total text size in UTF-8 bytes, which operators use to choose a partition count."""
    return docs.agg(F.sum(octet_length("text"))).first()[0] or 0


def sample_by_hash(df: DataFrame, n_rows: int, one_in: int) -> DataFrame:
    """Sample up to ``n_rows`` rows by hash of ``key``, prefiltering to about 1 in ``one_in`` to limit the shuffle."""
    key_hash = xxhash64("key")
    return (
        df.filter(pmod(key_hash, max(one_in, 1)) == 0)
        .orderBy(key_hash, "key")
        .limit(n_rows)
    )


def staged(frame: DataFrame) -> DataFrame:
    """Materialize an intermediate result in the shared checkpoint directory and release its shuffle files."""
    spark = frame.sparkSession
    with configured(spark, _STAGING_CONF):
        return materialize_parquet(frame, Folder.scratch(spark, "corpus"))


def hint_merge_join(df: DataFrame) -> DataFrame:
    """Hint a sort-merge join for a table that grows with the corpus, regardless of its size.

    Spark would otherwise choose a join strategy by file size, but a staged table is about 20x larger in memory.
    """
    return df.hint("merge")
