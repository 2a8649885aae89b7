"""Enrich loaded facts with derived columns: week, TBC flag and ages."""

from datetime import datetime
from functools import cache, reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, coalesce, col, explode, isnull, trim, when

from crewscore.functions.dates import (
    creation_time,
    creation_week,
    seconds_until_due,
    due_time,
    open_age_seconds,
)
from crewscore.functions.text import normalize_label
from crewscore.model.datasets import DATE_PARTS, FACT_KEY, KEY
from crewscore.model.policy import PROGRESS
from crewscore.operators.joins import add_lookup_flag
from crewscore.operators.upserts import add_missing_columns

WEEK_COLUMN = {"week_key": "string"}
TBC_COLUMN = {"tbc": "boolean"}
AGE_COLUMNS = {"open_age_s": "bigint", "due_gap_s": "bigint"}
FINDING_COLUMNS = {**TBC_COLUMN, **AGE_COLUMNS}
FATAL_VALIDATION_ERRORS = ("impossible_date", "bad_due_date")


def backfill_week(facts: DataFrame) -> DataFrame:
    """Fill missing ``week_key`` values from the creation time.

    Existing values are never overwritten, so correcting a date cannot reopen a week that was already scored.
    """
    return add_missing_columns(facts, WEEK_COLUMN).withColumn(
        "week_key", coalesce("week_key", creation_week())
    )


def flag_tbc(
    findings: DataFrame,
    tbc_list: DataFrame,
    name: str = "tbc",
    subcategory: str = "subcategory",
) -> DataFrame:
    """Flag rows whose subcategory is on the TBC list, after trimming and upper-casing both sides."""
    tbc_subcategories = tbc_list.select(normalize_label("subcategory"))
    return add_lookup_flag(
        findings, name, normalize_label(subcategory), tbc_subcategories, spread_by=[KEY]
    )


def classify_findings(findings: DataFrame, tbc_list: DataFrame) -> DataFrame:
    """Backfill the week, refresh the TBC flag and drop the time-dependent age columns."""
    return flag_tbc(backfill_week(findings.drop(*AGE_COLUMNS)), tbc_list)


def with_ages(findings: DataFrame, as_of: datetime) -> DataFrame:
    """Add or refresh each finding's open age and time until due, in seconds."""
    return findings.withColumns(
        {"open_age_s": open_age_seconds(as_of), "due_gap_s": seconds_until_due(as_of)}
    )


def enrich_findings(
    findings: DataFrame, tbc_list: DataFrame, as_of: datetime
) -> DataFrame:
    """Add or refresh every derived column of findings, keeping all other columns."""
    return with_ages(classify_findings(findings, tbc_list), as_of)


def classify_backfill_outcomes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return each fact's week after a backfill and its outcome: ``filled``, ``unknown``, ``drifted`` or ``kept``."""
    missing_week = before.filter("week_key IS NULL").selectExpr(
        *FACT_KEY, "true AS had_none"
    )
    timestamped = after.withColumns(
        {"created_at": creation_time(), "date_week": creation_week()}
    )
    return timestamped.join(missing_week, list(FACT_KEY), "left").selectExpr(
        *FACT_KEY,
        "created_at",
        "date_week",
        "week_key",
        """CASE WHEN week_key IS NULL THEN 'unknown'
                WHEN had_none THEN 'filled'
                WHEN week_key != date_week THEN 'drifted'
                ELSE 'kept' END AS outcome""",
    )


@cache
def _validation_errors() -> Column:
    is_date_missing = reduce(or_, map(isnull, DATE_PARTS))
    has_active_due_date = (normalize_label("status") == PROGRESS) & (
        trim("due_text") != ""
    )
    checks = {
        "missing_date": is_date_missing,
        "impossible_date": ~is_date_missing & isnull(creation_time()),
        "no_person": isnull("person_id") | (trim("person_id") == ""),
        "bad_due_date": has_active_due_date & isnull(due_time()),
    }
    return array(*(when(failed, name) for name, failed in checks.items()))


def find_validation_errors(facts: DataFrame) -> DataFrame:
    """Return one row per validation error in the unioned facts.

    Fatal errors abort a strict load. Other errors leave the fact uncredited.
    """
    facts = add_missing_columns(facts, {"status": "string", "due_text": "string"})
    errors = facts.select(
        *FACT_KEY, explode(_validation_errors()).alias("problem")
    ).filter("problem IS NOT NULL")
    return errors.withColumn("is_fatal", col("problem").isin(*FATAL_VALIDATION_ERRORS))
