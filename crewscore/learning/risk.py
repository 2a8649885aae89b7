"""Train, save and apply the logistic regression used for both risk scores."""

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from crewscore.folders import checkpoint

DEFAULT_RISK = 0.5


def train_and_score(
    train_df: DataFrame,
    examples_df: DataFrame,
    label_col: str,
    model_path: str,
    **model_params: object
) -> DataFrame:
    """Train on ``features`` and the boolean ``label_col``, then score ``examples_df`` with the saved model.

    If the training set is empty, no model is saved and every row gets ``DEFAULT_RISK``.
    """
    train_df = checkpoint(
        train_df.select("features", col(label_col).cast("double").alias("label"))
    )
    if train_df.isEmpty():
        return examples_df.withColumn("risk", lit(DEFAULT_RISK))
    LogisticRegression(family="binomial", tol=1e-4, **model_params).fit(train_df).save(
        model_path
    )
    return score_risk(examples_df, model_path)


def score_risk(examples_df: DataFrame, model_path: str) -> DataFrame:
    """Apply a saved model to ``features`` and add the positive class probability as ``risk``."""
    scored_df = LogisticRegressionModel.load(model_path).transform(examples_df)
    return scored_df.select(
        *examples_df.columns, vector_to_array("probability")[1].alias("risk")
    )
