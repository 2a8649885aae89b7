"""Queries for counts, targets and scores."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from crewscore.model.datasets import COACHING, FINDING, OAK, OBSERVATION
from crewscore.model.schemas import ROSTER_KEY
from crewscore.operators import actuals, scoring, trends
from crewscore.plans import scorecards
from crewscore.queries.standard import TRIAL_POLICY, run_in_temp_warehouse
from crewscore.sources.tables import ParquetTables


def weekly_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each supervisor's targets, actuals, capped achievements and total score for the active week."""
    return scorecards.score_active_week(ParquetTables(spark, data_dir)).select(
        *scoring.SCORECARD_COLUMNS
    )


def scorecard_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the scorecards of all rostered weeks, stored so each week can be read or overwritten independently."""
    return run_in_temp_warehouse(spark, data_dir, scorecards.store_history).read(
        scorecards.HISTORY_TABLE
    )


def finding_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count inspections, hazard reports and tbc findings per person and week, including unrostered people."""
    tables = ParquetTables(spark, data_dir)
    findings = scorecards.with_current_tbc_flag(tables, tables.facts([FINDING]))
    counts = actuals.weekly_actuals(findings, ["inspection", "hazard", "tbc"])
    return counts.withColumnRenamed("n_facts", "n_findings")


def activity_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count observations, coaching sessions and oak records per person and week, including unrostered people."""
    facts = ParquetTables(spark, data_dir).facts([OBSERVATION, COACHING, OAK])
    return actuals.weekly_actuals(facts, ["observation", "coaching", "oak"]).drop(
        "n_facts"
    )


def tool_mode_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count records per person and week by tool mode: post-event, real-time or other."""
    facts = ParquetTables(spark, data_dir).facts([FINDING, OBSERVATION, OAK])
    counts = actuals.weekly_actuals(
        actuals.filter_attributed_facts(facts), ["post_event", "real_time"]
    )
    other_count = expr("n_facts - post_event_actual - real_time_actual")
    return counts.withColumn("other_actual", other_count).drop("n_facts")


def weekly_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each supervisor's eight targets per rostered week and the rule that set them."""
    targets = scorecards.compute_target_history(ParquetTables(spark, data_dir))
    return targets.select(*ROSTER_KEY, "basis", *scoring.PLAN_COLUMNS)


def target_shortfall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each supervisor's shortfall against the active week's targets."""
    return scoring.find_shortfalls(
        scorecards.score_active_week(ParquetTables(spark, data_dir))
    )


def scorecard_evidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the source records for the active week's actuals, for auditing disputed counts."""
    tables = ParquetTables(spark, data_dir)
    week = tables.active_week()
    roster = scorecards.read_enriched_roster(tables, week).filter(
        scoring.is_layer_in_scope()
    )
    return actuals.evidence(
        roster, scorecards.with_current_tbc_flag(tables, tables.facts_of(week))
    )


def scorecard_daily_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each supervisor's week-to-date total score at the end of each day of the active week."""
    tables = ParquetTables(spark, data_dir)
    week = tables.active_week()
    roster = scorecards.read_enriched_roster(tables, week).filter(
        scoring.is_layer_in_scope()
    )
    facts = scorecards.with_current_tbc_flag(tables, tables.facts_of(week))
    return scoring.compute_daily_progress(roster, facts, week.week_start_date).select(
        "block",
        "person_id",
        "report_date",
        "n_facts",
        "inspection_plan",
        "hazard_plan",
        "ach_total",
    )


def scorecard_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the historical totals that will change once the pending exports are loaded."""
    tables = ParquetTables(spark, data_dir)
    return trends.find_restatements(
        scorecards.rescore_changes(tables, tables.read("export_rows"))
    )


def policy_what_if(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the active week's totals under the trial and default policies."""
    roster = scorecards.compute_active_week_actuals(
        ParquetTables(spark, data_dir)
    ).filter(scoring.is_layer_in_scope())
    return scoring.compare_policies(roster, TRIAL_POLICY)


def achievement_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate weekly achievement by department and layer, with department and company subtotals."""
    return trends.achievement_rollup(
        scorecards.score_history(ParquetTables(spark, data_dir))
    )


def score_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each supervisor's weekly total with the previous week and their four-week rolling mean."""
    return trends.score_trend(scorecards.score_history(ParquetTables(spark, data_dir)))


def red_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find supervisors who were in the red band for three or more consecutive weeks."""
    return trends.red_streaks(scorecards.score_history(ParquetTables(spark, data_dir)))
