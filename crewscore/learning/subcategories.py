"""Predict a finding's subcategory from the words in its description.

The model is complement naive Bayes (Rennie et al., 2003), which trains in one pass and is robust to
class imbalance. It is stored as a table of observed (word, subcategory) pairs and applied with a join,
so there is no limit on the vocabulary size or the number of subcategories.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_distinct,
    coalesce,
    col,
    desc,
    explode,
    expr,
    lit,
    log,
    lower,
    md5,
    nullif,
    regexp_extract_all,
    size,
    struct,
    unhex,
    upper,
    when,
)

from crewscore.folders import Folder, materialize_parquet
from crewscore.functions.text import strip
from crewscore.operators.joins import spread_join

SMOOTHING = 0.1


def known_subcategory() -> Column:
    """Return a finding's subcategory, stripped and uppercased, or null if it is missing or blank."""
    return nullif(upper(strip("subcategory")), lit(""))


def train_and_predict(
    train_df: DataFrame, findings: DataFrame, model_path: str
) -> DataFrame:
    """Train on the labelled rows of ``train_df``, save the model and apply it with ``predict_subcategories``.

    If no training row has a subcategory, no model is saved and every prediction is null.
    """
    labelled_df = train_df.select(
        known_subcategory().alias("predicted"), _distinct_words()
    ).filter("predicted IS NOT NULL")
    # Append an empty string to every word list as a sentinel. Its count is the number of findings.
    tokens_df = labelled_df.select(
        "predicted", explode(array_append("words", "")).alias("word")
    )
    counts_df = materialize_parquet(
        tokens_df.groupBy("word", "predicted").count(),
        Folder.scratch(train_df.sparkSession, "words"),
    )
    if counts_df.isEmpty():
        return findings.withColumn("predicted", lit(None).cast("string"))

    is_word = col("word") != ""
    count = col("count")
    vocab_df = (
        counts_df.filter(is_word).groupBy("word").agg(F.sum(count).alias("total"))
    )
    smoothed_total = (
        vocab_df.agg(F.sum(col("total") + SMOOTHING)).first()[0] or SMOOTHING
    )
    subcategories_df = counts_df.groupBy("predicted").agg(
        F.sum(when(~is_word, count)).alias("n_findings"),
        _fixed_point_log(
            smoothed_total - F.sum(when(is_word, count).otherwise(0))
        ).alias("per_word"),
    )
    subcategories_df.write.parquet(f"{model_path}/subcategories")
    gain = _fixed_point_log(
        (col("total") + SMOOTHING) / (col("total") - count + SMOOTHING)
    )
    counts_df.join(vocab_df, "word").select(
        "word", "predicted", gain.alias("gain")
    ).write.parquet(f"{model_path}/words")
    return predict_subcategories(findings, model_path)


def predict_subcategories(findings: DataFrame, model_path: str) -> DataFrame:
    """Add the ``predicted`` subcategory from a saved model, using only each finding's description.

    Select the top-scoring subcategory that shares a word with the description, falling back to the majority class.
    """
    spark = findings.sparkSession
    gains_df, subcategories_df = (
        spark.read.parquet(f"{model_path}/{name}")
        for name in ("words", "subcategories")
    )
    majority_class = subcategories_df.orderBy(desc("n_findings"), "predicted").first()[
        "predicted"
    ]

    keyed_df = findings.withColumn(
        "_text", unhex(md5(coalesce("description", lit(""))))
    )
    texts_df = materialize_parquet(
        keyed_df.select("_text", _distinct_words()).distinct(),
        Folder.scratch(spark, "words"),
    )
    tokens_df = texts_df.select(
        "_text", size("words").alias("n_words"), explode("words").alias("word")
    )
    grouped_gains = spread_join(tokens_df, gains_df, ["word"], ["_text"]).groupBy(
        "_text", "n_words", "predicted"
    )
    scores_df = grouped_gains.agg(F.sum("gain").alias("gain")).join(
        subcategories_df, "predicted"
    )
    best_class = F.max(
        struct(expr("gain + n_words * per_word"), "n_findings", "predicted")
    )["predicted"]
    predictions_df = materialize_parquet(
        scores_df.groupBy("_text").agg(best_class.alias("predicted")),
        Folder.scratch(spark, "words"),
    )
    return (
        keyed_df.join(predictions_df, "_text", "left")
        .fillna({"predicted": majority_class})
        .drop("_text")
    )


def _distinct_words() -> Column:
    # Deduplicate words so that routine updates appended to a long description do not dominate the score.
    words = regexp_extract_all(
        lower(coalesce("description", lit(""))), lit(r"\p{L}+"), 0
    )
    return array_distinct(words).alias("words")


def _fixed_point_log(value: Column) -> Column:
    """Return the natural log scaled by 1e6 as an integer, so scores do not depend on summation order."""
    return F.round(log(value) * 1e6).cast("bigint")
