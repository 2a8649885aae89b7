"""Queries over the attendance workbooks and the weekly roster."""

from pyspark.sql import DataFrame, SparkSession

from crewscore.folders import checkpoint
from crewscore.model.schemas import (
    HEADER_MARKER,
    PERCENT_HEADER,
    ROSTER_KEY,
    SHEET_HEADERS,
)
from crewscore.operators import roster, workbooks
from crewscore.operators.identity import identity_groups
from crewscore.operators.reports import band_percentages
from crewscore.operators.scoring import is_special, is_layer_in_scope
from crewscore.plans import roster as roster_job
from crewscore.plans.scorecards import read_enriched_roster
from crewscore.queries.standard import SHEET_RANGE, run_in_temp_warehouse, read
from crewscore.sources.tables import ParquetTables


def load_roster(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the attendance workbooks into the weekly roster, and return it with each person's days present."""
    parsed_workbooks = roster_job.read_workbooks(
        read(spark, data_dir, "attendance_grid")
    )
    tables = run_in_temp_warehouse(
        spark, data_dir, lambda txn: roster_job.load_roster(txn, parsed_workbooks)
    )
    return tables.read(roster_job.ROSTER_TABLE).select(*roster.ROSTER_COLUMNS)


def latest_visible_tab(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the tab selected for loading from each workbook."""
    return workbooks.latest_visible_tab(read(spark, data_dir, "attendance_grid"))


def grid_range_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return range A1:Q1000 of each workbook's current tab, with counts of the truncated rows and cells."""
    return workbooks.grid_range_scan(
        read(spark, data_dir, "attendance_grid"), **SHEET_RANGE
    )


def roster_header_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each workbook's validation status, header row number and missing required columns."""
    return workbooks.validate_workbooks(read(spark, data_dir, "attendance_grid")).drop(
        "tab_index", "header"
    )


def roster_sheet_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cleaned rows from all valid workbooks, deduplicated by person and workbook."""
    person_id, *detail_columns = SHEET_HEADERS.values()
    people = workbooks.get_latest_person_rows(read(spark, data_dir, "attendance_grid"))
    return people.select(*workbooks.WORKBOOK_KEYS, person_id, "row_no", *detail_columns)


def percent_text_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the percentages entered in the workbooks, and apply the reports' formatting and colour bands."""
    headers = {HEADER_MARKER: "person_id", PERCENT_HEADER: "cell_text"}
    people = workbooks.get_latest_person_rows(
        read(spark, data_dir, "attendance_grid"), headers
    )
    return band_percentages(
        people.select(*workbooks.WORKBOOK_KEYS, *headers.values()), "cell_text"
    )


def attendance_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate attendance by week, block and department, including the number of people exempt from targets."""
    return roster.summarize_attendance(read(spark, data_dir, "weekly_roster"))


def roster_scope(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each roster row's layer, with flags for scoring scope and special cohort membership."""
    return read_enriched_roster(ParquetTables(spark, data_dir)).select(
        *ROSTER_KEY,
        "layer_num",
        is_layer_in_scope().alias("in_scope"),
        "present_days",
        is_special().alias("is_special")
    )


def roster_stale_people(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find people missing from their block's latest sheet who remain on the roster and are still scored."""
    grid = read(spark, data_dir, "attendance_grid")
    checks = checkpoint(workbooks.validate_workbooks(grid))
    rows = roster.build_roster_rows(workbooks.parse_sheet_rows(grid, checks))
    return roster.find_stale_people(
        read(spark, data_dir, "weekly_roster"), rows, checks
    )


def roster_week_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return week-over-week joiners, leavers and department or layer changes for each block."""
    return roster.diff_roster_weeks(read(spark, data_dir, "weekly_roster"))


def multi_block_people(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find people rostered in multiple blocks in the same week, whose activity is credited more than once."""
    tables = ParquetTables(spark, data_dir)
    return roster.find_multi_block_people(tables.read("weekly_roster"), tables.facts())


def person_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group employee IDs linked by shared badges to detect ID changes and roster errors."""
    return identity_groups(read(spark, data_dir, "weekly_roster"))
