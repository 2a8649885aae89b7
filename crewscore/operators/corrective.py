"""Track the corrective action attached to each finding."""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    asc_nulls_last,
    avg,
    coalesce,
    col,
    count,
    expr,
    lit,
    struct,
    trim,
    when,
)

from crewscore.functions.dates import (
    SECONDS_PER_DAY,
    seconds_until_due,
    open_age_seconds,
)
from crewscore.functions.text import normalize_label
from crewscore.model.datasets import KEY
from crewscore.model.labels import OVERDUE_VIEW_LABELS
from crewscore.model.policy import OPEN_STATUSES, OVERDUE, PROGRESS, OverdueRule
from crewscore.operators.ranking import add_row_numbers

OVERDUE_INPUTS = ("status", "due_text", "assignee_company")
AGE_BAND_DAYS = {"future": 0, "under_7d": 7, "under_20d": 20}


def may_become_overdue(rule: OverdueRule) -> Column:
    """Return a predicate for findings that are on the overdue list or could join it through elapsed time alone."""
    return (trim("assignee_company") == rule.company) & normalize_label("status").isin(
        OVERDUE, PROGRESS
    )


def overdue_filter(rule: OverdueRule, due_in_seconds: Column) -> Column:
    """Return a predicate for the company's findings that are marked overdue or due strictly within the horizon."""
    is_urgent = (normalize_label("status") == OVERDUE) | (
        due_in_seconds < rule.horizon.total_seconds()
    )
    return may_become_overdue(rule) & is_urgent


def urgency_order() -> list[Column]:
    """Return the sort order, most overdue first. Findings marked overdue have a null ``due_gap_s`` and sort last."""
    return [asc_nulls_last("due_gap_s"), asc(KEY)]


def overdue_actions(
    findings: DataFrame, rule: OverdueRule, as_of: datetime
) -> DataFrame:
    """Return one company's overdue or nearly due actions across all weeks, sorted by urgency."""
    overdue = findings.withColumn("due_gap_s", seconds_until_due(as_of)).filter(
        overdue_filter(rule, col("due_gap_s"))
    )
    return overdue.select(*OVERDUE_VIEW_LABELS).orderBy(*urgency_order())


def build_work_queue(overdue: DataFrame) -> DataFrame:
    """Rank the overdue actions by urgency."""
    queue = overdue.select(KEY, normalize_label("status").alias("status"), "due_gap_s")
    return add_row_numbers(queue, urgency_order(), urgency_no=[]).select(
        KEY, "urgency_no", "status", "due_gap_s"
    )


def open_findings(findings: DataFrame, as_of: datetime) -> DataFrame:
    """Return the open (not yet started) findings with their age in ``age_s``."""
    return findings.filter(normalize_label("status").isin(*OPEN_STATUSES)).withColumn(
        "age_s", open_age_seconds(as_of)
    )


def summarize_ageing(findings: DataFrame, as_of: datetime) -> DataFrame:
    """Compute the count, mean age and maximum age of open findings per company and age band."""
    age = col("age_s")
    band_cases = (
        when(age < days * SECONDS_PER_DAY, name) for name, days in AGE_BAND_DAYS.items()
    )
    age_band = coalesce(when(age.isNull(), "unknown"), *band_cases, lit("older"))
    return (
        open_findings(findings, as_of)
        .groupBy(trim("assignee_company").alias("company"), age_band.alias("age_band"))
        .agg(
            count("*").alias("n_findings"),
            avg(age).alias("mean_age_s"),
            F.max(age).alias("max_age_s"),
        )
    )


def summarize_backlog(
    findings: DataFrame, as_of: datetime, horizon: timedelta = OverdueRule.horizon
) -> DataFrame:
    """Count each assignee's unresolved actions by urgency and identify the one due first."""
    status = normalize_label("status")
    due_in_seconds = col("due_gap_s")
    urgency = (
        when(status.isin(*OPEN_STATUSES), "open")
        .when(status == OVERDUE, "overdue")
        .when(due_in_seconds < 0, "late")
        .when(due_in_seconds < horizon.total_seconds(), "due_soon")
        .otherwise("other")
    )
    backlog = findings.filter(status.isin(*OPEN_STATUSES, PROGRESS, OVERDUE))
    backlog = backlog.withColumn("due_gap_s", seconds_until_due(as_of)).withColumn(
        "urgency", urgency
    )
    count_exprs = (
        expr(f"count_if(urgency = '{level}') AS n_{level}")
        for level in ("open", "overdue", "late", "due_soon", "other")
    )
    first_due_id = F.min(when(due_in_seconds.isNotNull(), struct(due_in_seconds, KEY)))[
        KEY
    ]
    by_assignee = backlog.groupBy(
        trim("assignee_company").alias("company"), trim("assignee").alias("assignee")
    )
    return by_assignee.agg(*count_exprs, first_due_id.alias("next_record_id"))
