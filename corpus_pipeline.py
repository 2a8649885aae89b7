"""From raw documents to token IDs: drop toxic texts, repeated lines, near duplicates and benchmark leaks, then encode.

    spark-submit corpus_pipeline.py TABLES OUTPUT

``TABLES`` is an input directory with the layout described in ``crewscore.llm.queries``. Each stage takes a session,
the output of the previous stage, and that directory. All stages except the last preserve the document columns.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from crewscore.folders import Folder
from crewscore.llm.decontamination import drop_contaminated
from crewscore.llm.lines import drop_duplicate_lines
from crewscore.llm.near_duplicates import drop_near_duplicates
from crewscore.llm.queries import read, round_trip_digests, train_toxicity_model
from crewscore.llm.toxicity import drop_toxic
from crewscore.session import build_session


def without_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a toxicity model on ``sf_dir`` and drop documents scoring 0.5 or higher. Without labels, keep all rows."""
    return drop_toxic(docs, train_toxicity_model(spark, sf_dir))


def without_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate lines within edit distance 1, keeping the first occurrence, and drop documents left empty.

    Texts that were already null or blank are unchanged. ``n_chars`` is recomputed if present.
    """
    deduped_df = drop_duplicate_lines(docs, drop_emptied=True)
    return (
        deduped_df.withColumn("n_chars", length("text").cast("bigint"))
        if "n_chars" in docs.columns
        else deduped_df
    )


def without_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the earliest row in each near-duplicate group. Null and empty texts form a single group."""
    return drop_near_duplicates(docs)


def without_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain an item from the benchmark table. Null and empty texts are kept."""
    return drop_contaminated(docs, read(spark, sf_dir, "benchmark"))


def as_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return ``token_ids``, the token count, and digests of the IDs and decoded text. Null text has no tokens."""
    return round_trip_digests(docs, with_ids=True)


STAGES = [
    ("toxicity", without_toxic),
    ("line_dedup", without_repeated_lines),
    ("near_dedup", without_near_duplicates),
    ("decontamination", without_benchmark_leaks),
    ("byte_pair_encoding", as_tokens),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run all stages on the documents in ``sf_dir`` and return the final result.

    Each stage writes to its own Parquet directory under ``output`` (shared scratch space by default),
    which the next stage reads. Existing data is never overwritten.
    """
    output_dir = Folder(spark, output) if output else Folder.scratch(spark, "pipeline")
    docs = read(spark, sf_dir, "documents")
    for stage_number, (name, stage) in enumerate(STAGES, start=1):
        result = stage(spark, docs, sf_dir)
        path = (output_dir / f"{stage_number}-{name}").path
        result.write.parquet(path, compression="zstd")
        docs = spark.read.schema(result.schema).parquet(path)
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "tables", help="folder with the documents, labels and benchmark tables"
    )
    parser.add_argument("output", help="new folder for the result of each stage")
    arguments = parser.parse_args()
    print(
        f"{run(build_session(), arguments.tables, arguments.output).count()} documents encoded"
    )
