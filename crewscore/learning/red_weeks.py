"""Predict as of Wednesday night who will end the week in the red band, to allow early intervention."""

from datetime import date

from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, weekday

from crewscore.folders import checkpoint
from crewscore.functions.dates import creation_time, creation_week, date_literal
from crewscore.learning.risk import train_and_score
from crewscore.model.policy import DEFAULT_POLICY, Policy
from crewscore.model.schemas import DAYS, ROSTER_KEY
from crewscore.operators.trends import calendar_week_window, is_red, with_day_no

OBSERVED_DAYS = 3
LOOKBACK_WEEKS = 8


def is_known_by_midweek() -> Column:
    """Return whether a fact was created before Thursday of its reporting week (``week_key``)."""
    reporting_week = col("week_key")
    early_in_week = (creation_week() == reporting_week) & (
        weekday(creation_time()) < OBSERVED_DAYS
    )
    return early_in_week | (creation_week() < reporting_week)


def build_examples(midweek_df: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Label each scored row with ``is_red`` and build point-in-time ``features`` as of Wednesday night.

    ``midweek_df`` is the history rescored using only facts that satisfy ``is_known_by_midweek``.
    """
    outcomes_df = with_day_no(midweek_df).withColumns(
        {
            "is_red": is_red(total="stored_total"),
            "last_total": F.max("stored_total").over(calendar_week_window(-1, -1)),
            "usual_total": avg("stored_total").over(
                calendar_week_window(-LOOKBACK_WEEKS, -1)
            ),
        }
    )
    feature_exprs = [
        *(f"{name}_ach" for name in policy.in_total),
        *(f"{name}_plan = 0" for name in policy.in_total),
        *(f"layer_num = {layer}" for layer in range(1, policy.top_layer)),
        "log1p(n_facts)",
        "basis = 'fixed'",
        "present_days",
        " + ".join(f"int({day} IS NULL)" for day in DAYS[OBSERVED_DAYS:]),
        "last_total IS NULL",
        "coalesce(last_total, 0)",
        "usual_total IS NULL",
        "coalesce(usual_total, 0)",
    ]
    feature_cols = [f"feature_{i}" for i in range(len(feature_exprs))]
    labelled_df = outcomes_df.filter("is_red IS NOT NULL").selectExpr(
        *ROSTER_KEY,
        "is_red",
        *(
            f"double({expr}) AS {name}"
            for expr, name in zip(feature_exprs, feature_cols)
        ),
    )
    return (
        VectorAssembler(inputCols=feature_cols, outputCol="features")
        .transform(labelled_df)
        .drop(*feature_cols)
    )


def predict_red_week_risk(
    midweek_df: DataFrame, week_start: date | None, model_path: str
) -> DataFrame:
    """Train on earlier weeks and predict red band risk for everyone scored in the week of Monday ``week_start``."""
    week = col("week_start_date")
    target_week = date_literal(week_start)
    examples_df = checkpoint(build_examples(midweek_df.filter(week <= target_week)))
    train_df = examples_df.filter(week < target_week)
    current_df = examples_df.filter(week == target_week)
    scored_df = train_and_score(
        train_df, current_df, "is_red", model_path, regParam=0.003
    )
    return scored_df.select("block", "person_id", "is_red", "risk")
