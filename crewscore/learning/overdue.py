"""Predict which corrective actions will become overdue, so they can be followed up early."""

from datetime import datetime

from pyspark.ml.feature import FeatureHasher
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, datediff, isnotnull, isnull, log, upper, when

from crewscore.functions.dates import creation_time, due_time, time_literal
from crewscore.functions.text import normalize_label, strip
from crewscore.learning.risk import train_and_score
from crewscore.model.datasets import KEY
from crewscore.model.policy import CLOSED, OVERDUE

CATEGORICAL_COLUMNS = ("assignee", "assignee_company", "subcategory", "finding_source")


def build_examples(findings: DataFrame, n_features: int = 1 << 16) -> DataFrame:
    """Build ``created_at``, ``is_overdue`` (null if not yet known) and ``features`` (excluding status) per finding.

    Feature hashing keeps the model size independent of the workforce and handles unseen names.
    """
    days_allowed = datediff(due_time(), creation_time())
    status = normalize_label("status")
    feature_exprs = {
        **{name: upper(strip(name)) for name in CATEGORICAL_COLUMNS},
        "lacks_due_date": isnull(days_allowed),
        "log_weeks_allowed": log(when(days_allowed < 1, 1).otherwise(days_allowed) / 7),
    }
    features_df = findings.select(
        KEY,
        creation_time().alias("created_at"),
        when(status.isin(OVERDUE, CLOSED), status == OVERDUE).alias("is_overdue"),
        *(expr.alias(name) for name, expr in feature_exprs.items()),
    )
    hasher = FeatureHasher(
        numFeatures=n_features, inputCols=list(feature_exprs), outputCol="features"
    )
    return hasher.transform(features_df).drop(*feature_exprs)


def predict_overdue_risk(
    findings: DataFrame, cutoff: datetime, model_path: str
) -> DataFrame:
    """Train on labelled findings created before ``cutoff`` and score all findings created at or after it."""
    examples_df = build_examples(findings)
    is_recent = col("created_at") >= time_literal(cutoff)
    train_df = examples_df.filter(~is_recent & isnotnull("is_overdue"))
    # Disable standardization so that regularization shrinks the coefficients of rare assignees the most.
    scored_df = train_and_score(
        train_df,
        examples_df.filter(is_recent),
        "is_overdue",
        model_path,
        regParam=0.0003,
        standardization=False,
        maxIter=40,
    )
    return scored_df.select(KEY, "is_overdue", "risk")
