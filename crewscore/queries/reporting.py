"""Queries for views, department reports and report delivery."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from crewscore.folders import Folder
from crewscore.functions.display import report_slug
from crewscore.model.policy import DEFAULT_STYLE
from crewscore.operators import reports
from crewscore.operators.audits import column_completeness
from crewscore.operators.corrective import overdue_actions
from crewscore.operators.pages import render_page_parts
from crewscore.operators.scoring import score
from crewscore.plans import publishing
from crewscore.plans.scorecards import compute_active_week_actuals, score_active_week
from crewscore.queries.standard import AS_OF, OVERDUE_RULE, read
from crewscore.sources.tables import ParquetTables


def publish_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the ``scorecard`` and ``overdue`` views and return the completeness of each column."""
    overdue = overdue_actions(read(spark, data_dir, "findings"), OVERDUE_RULE, AS_OF)
    publishing.publish_views(_compute_scorecard(spark, data_dir), overdue)

    def profile_view(view: str) -> DataFrame:
        return column_completeness(spark.table(view)).select(
            lit(view).alias("view_name"), "*"
        )

    return profile_view(publishing.OVERDUE).union(profile_view(publishing.SCORECARD))


def department_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each department's top 30 supervisors, ranked, formatted and colour-banded, with the report title."""
    return reports.department_report(_compute_scorecard(spark, data_dir), AS_OF).drop(
        "block"
    )


def department_report_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render each department's report as a colour-banded HTML page, split into sequentially numbered parts."""
    return render_page_parts(department_report(spark, data_dir))


def department_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write one report file per department and read the rows back."""
    outbox = _create_temp_outbox(spark)
    outbox.write_reports(department_report(spark, data_dir))
    report_name = report_slug("department", DEFAULT_STYLE.prefix).alias("report_name")
    return outbox.read_reports().select(
        "department",
        "line_no",
        report_name,
        "person_id",
        "person_name",
        "layer",
        "ach_total",
    )


def delivery_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the manifest of each report's recipients, send order and caption."""
    outbox = _create_temp_outbox(spark)
    recipients = read(spark, data_dir, "report_recipients")
    outbox.write_manifest(
        reports.delivery_manifest(department_report(spark, data_dir), recipients, AS_OF)
    )
    return outbox.read_manifest()


def report_departments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the departments that receive a report and the number of people in each report."""
    return reports.report_departments(_compute_scorecard(spark, data_dir))


def full_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all reportable supervisors across the company and within their department."""
    return reports.full_leaderboard(_compute_scorecard(spark, data_dir))


def report_omissions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the people on the active week's roster who are excluded from all reports, with the reason."""
    return reports.report_omissions(
        score(compute_active_week_actuals(ParquetTables(spark, data_dir)))
    )


def _compute_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    return score_active_week(ParquetTables(spark, data_dir))


def _create_temp_outbox(spark: SparkSession) -> publishing.Outbox:
    return publishing.Outbox.create(spark, Folder.scratch(spark, "output").path, AS_OF)
