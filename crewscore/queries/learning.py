"""Queries that train models, save them to a temporary directory and apply them to unseen rows."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnull

from crewscore.folders import Folder
from crewscore.learning import overdue, profiles, red_weeks, subcategories
from crewscore.model.datasets import KEY
from crewscore.operators.enrichment import flag_tbc
from crewscore.plans.scorecards import rescore_history, score_history
from crewscore.queries.standard import read
from crewscore.sources.tables import ParquetTables

RECENT_FINDINGS_FROM = datetime(2024, 12, 16)
HELD_OUT_WEEK = "2025-W02"


def score_profile_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster scored supervisor-weeks into four profiles for targeted coaching."""
    return profiles.cluster_profiles(
        score_history(ParquetTables(spark, data_dir)), _temp_model_path(spark)
    )


def learn_red_week_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each supervisor's risk of a red total in the last completed week, using data through Wednesday."""
    tables = ParquetTables(spark, data_dir)
    active_week_start = tables.active_week().week_start_date
    test_week_start = active_week_start and active_week_start - timedelta(weeks=1)
    midweek_scores = rescore_history(
        tables, tables.facts().filter(red_weeks.is_known_by_midweek())
    )
    return red_weeks.predict_red_week_risk(
        midweek_scores, test_week_start, _temp_model_path(spark)
    )


def learn_overdue_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the overdue risk of recent corrective actions with a model trained on older ones."""
    return overdue.predict_overdue_risk(
        read(spark, data_dir, "findings"), RECENT_FINDINGS_FROM, _temp_model_path(spark)
    )


def learn_finding_subcategory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict a subcategory and derive its tbc flag for unlabelled findings and those in the held-out week."""
    findings = read(spark, data_dir, "findings").withColumn(
        "known_subcategory", subcategories.known_subcategory()
    )
    needs_prediction = col("week_key").eqNullSafe(HELD_OUT_WEEK) | isnull(
        "known_subcategory"
    )
    train_df = findings.filter(~needs_prediction)
    inference_df = findings.filter(needs_prediction)
    predicted = subcategories.train_and_predict(
        train_df, inference_df, _temp_model_path(spark)
    )
    flagged = flag_tbc(
        predicted,
        read(spark, data_dir, "tbc_subcategories"),
        "predicted_tbc",
        subcategory="predicted",
    )
    return flagged.select(KEY, "known_subcategory", "predicted", "predicted_tbc")


def _temp_model_path(spark: SparkSession) -> str:
    return (Folder.scratch(spark, "model") / "model").path
