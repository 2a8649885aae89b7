"""Data quality checks on the stored facts and settings."""

from pyspark.sql import DataFrame, SparkSession

from crewscore.operators import audits, sketches
from crewscore.operators.enrichment import find_validation_errors
from crewscore.queries.standard import AS_OF, SHIFT_CHANGE_HOUR
from crewscore.sources.tables import ParquetTables


def active_week_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether the configured week is current at ``AS_OF`` and has data to score."""
    tables = ParquetTables(spark, data_dir)
    week = tables.active_week()
    return audits.week_readiness(
        week, tables.roster_of(week), tables.facts_of(week), AS_OF
    )


def fact_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stored facts that would fail a strict load or could never be credited."""
    return find_validation_errors(ParquetTables(spark, data_dir).facts())


def week_cutoff_shift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how weekly counts would change if weeks started at the Monday morning shift change."""
    return audits.week_cutoff_shift(
        ParquetTables(spark, data_dir).facts(), SHIFT_CHANGE_HOUR
    )


def uncredited_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return activity that is not credited on any scorecard, with the reason."""
    tables = ParquetTables(spark, data_dir)
    return audits.uncredited_activity(tables.facts(), tables.read("weekly_roster"))


def absent_day_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find days on which a person submitted records while marked absent."""
    tables = ParquetTables(spark, data_dir)
    return audits.absent_day_activity(tables.facts(), tables.read("weekly_roster"))


def repeated_submissions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find records that duplicate an earlier submission under a different key and are double-counted."""
    return audits.repeated_submissions(ParquetTables(spark, data_dir).facts())


def filing_rhythm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each person's submissions were spread across the week or concentrated on one day."""
    return audits.filing_rhythm(ParquetTables(spark, data_dir).facts())


def approx_active_people(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate distinct counts of active people per activity type, per week and overall."""
    return sketches.estimate_active_people(ParquetTables(spark, data_dir).facts())


def approx_heavy_reporters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy hitters: logins, such as shared accounts, that submit at least 1% of a dataset's records."""
    return sketches.find_frequent_reporters(ParquetTables(spark, data_dir).facts())
