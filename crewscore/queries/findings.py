"""Queries for findings and their corrective actions."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from crewscore.functions.dates import creation_time
from crewscore.model.datasets import FINDING, KEY
from crewscore.operators import audits, corrective, sketches
from crewscore.operators.enrichment import FINDING_COLUMNS
from crewscore.operators.exports import filter_valid_rows, filter_by_dataset
from crewscore.operators.timelines import build_status_history
from crewscore.plans.facts import refresh_findings
from crewscore.queries.standard import AS_OF, OVERDUE_RULE, run_in_temp_warehouse, read


def refresh_finding_enrichment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh, store and return each finding's week key, tbc flag, open age and seconds until due."""
    findings = run_in_temp_warehouse(
        spark, data_dir, partial(refresh_findings, as_of=AS_OF)
    ).read(FINDING.table)
    return findings.select(
        KEY, creation_time().alias("created_at"), "week_key", *FINDING_COLUMNS
    )


def overdue_actions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the company's corrective actions that are overdue or due within 20 days, most urgent first."""
    return corrective.overdue_actions(
        read(spark, data_dir, "findings"), OVERDUE_RULE, AS_OF
    )


def overdue_urgency_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full overdue list as a work queue ranked by urgency."""
    return corrective.build_work_queue(overdue_actions(spark, data_dir))


def open_finding_ageing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the age of open and submitted findings by assignee company."""
    return corrective.summarize_ageing(read(spark, data_dir, "findings"), AS_OF)


def assignee_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each assignee's outstanding corrective actions and identify the most urgent one."""
    return corrective.summarize_backlog(read(spark, data_dir, "findings"), AS_OF)


def finding_status_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each finding's status history from the pending exports, including statuses a load would overwrite."""
    export_rows = filter_by_dataset(
        filter_valid_rows(read(spark, data_dir, "export_rows")), FINDING
    )
    return build_status_history(read(spark, data_dir, "findings"), export_rows)


def tbc_list_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the tbc list with the subcategories in use to find unused entries and unlisted spellings."""
    return audits.tbc_list_coverage(
        read(spark, data_dir, "findings"), read(spark, data_dir, "tbc_subcategories")
    )


def approx_open_age_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper quantiles of open finding age per subcategory."""
    return sketches.estimate_age_quantiles(
        corrective.open_findings(read(spark, data_dir, "findings"), AS_OF)
    )
