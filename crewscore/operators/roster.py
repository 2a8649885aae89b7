"""Load the weekly roster and derive attendance and staffing metrics."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    count,
    count_if,
    sort_array,
)

from crewscore.functions.dates import iso_week_key, week_start
from crewscore.functions.scores import absent_days, present_days
from crewscore.model.policy import DEFAULT_POLICY, Policy
from crewscore.model.schemas import ROSTER_KEY, SHEET_HEADERS
from crewscore.operators.actuals import join_actuals, weekly_actuals
from crewscore.operators.joins import semi_join_keys, spread_join
from crewscore.operators.ranking import dedup_keep_last
from crewscore.operators.upserts import upsert

BLOCK_WEEK_KEYS = ("week_start_date", "block")
ATTENDANCE_COLUMNS = (
    "absent_days",
    "present_days",
    "eligible_target",
    "target_reduction",
)
ROSTER_COLUMNS = (
    *BLOCK_WEEK_KEYS,
    *SHEET_HEADERS.values(),
    *ATTENDANCE_COLUMNS,
    "source_tab",
    "updated_at",
)


def with_attendance_days(roster: DataFrame) -> DataFrame:
    """Add days absent and present, a full-attendance flag and the target reduction."""
    absent = absent_days()
    values = (absent, present_days(), absent == 0, absent.cast("double"))
    return roster.withColumns(dict(zip(ATTENDANCE_COLUMNS, values)))


def with_week_key(roster: DataFrame) -> DataFrame:
    """Add the ISO week key used to join roster rows to facts."""
    return roster.withColumn("week_key", iso_week_key(col("week_start_date")))


def build_roster_rows(sheet_rows: DataFrame) -> DataFrame:
    """Assign sheet rows to the week they were fetched in and keep the latest row per roster key."""
    weekly_rows = sheet_rows.withColumn(
        "week_start_date", week_start(col("fetched_at"))
    )
    return dedup_keep_last(
        weekly_rows, ROSTER_KEY, ["fetched_at", "row_no"]
    ).selectExpr(
        *BLOCK_WEEK_KEYS,
        *SHEET_HEADERS.values(),
        "tab_name AS source_tab",
        "fetched_at AS updated_at",
    )


def upsert_roster(roster: DataFrame, updates: DataFrame) -> DataFrame:
    """Upsert ``updates``, even if older than the stored rows. People removed from the sheet are retained."""
    return with_attendance_days(upsert(roster, updates, ROSTER_KEY))


def drop_superseded_rows(updates: DataFrame, loaded: DataFrame) -> DataFrame:
    """Drop roster ``updates`` that already have a later version in ``loaded``."""
    joined = updates.join(
        loaded.selectExpr(*ROSTER_KEY, "updated_at AS _loaded_at"),
        list(ROSTER_KEY),
        "left",
    )
    return joined.filter("(_loaded_at > updated_at) IS NOT TRUE").drop("_loaded_at")


def find_stale_people(
    roster: DataFrame, updates: DataFrame, checks: DataFrame
) -> DataFrame:
    """Find people who would remain on the roster but are missing from their block's latest valid sheet."""
    valid_checks = checks.filter("status = 'ok'").withColumn(
        "week_start_date", week_start(col("fetched_at"))
    )
    latest_sheets = valid_checks.groupBy(*BLOCK_WEEK_KEYS).agg(
        F.max("fetched_at").alias("sheet_fetched_at")
    )
    affected_roster = semi_join_keys(roster, valid_checks.select(*BLOCK_WEEK_KEYS))
    merged = upsert_roster(
        affected_roster, updates.withColumn("listed_at", col("updated_at"))
    )
    return (
        spread_join(merged, latest_sheets, BLOCK_WEEK_KEYS, ["person_id"])
        .filter("listed_at IS DISTINCT FROM sheet_fetched_at")
        .select(*ROSTER_KEY, "person_name", "updated_at", "sheet_fetched_at")
    )


def summarize_attendance(
    roster: DataFrame, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Aggregate attendance by week, block and department, including the number of people exempt from targets."""
    return (
        with_attendance_days(roster)
        .groupBy(*BLOCK_WEEK_KEYS, "department")
        .agg(
            count("*").alias("n_people"),
            F.sum("absent_days").alias("absent_days"),
            F.sum("present_days").alias("present_days"),
            count_if("eligible_target").alias("n_eligible"),
            count_if(col("present_days") <= policy.exempt_days).alias("n_exempt"),
        )
    )


def diff_roster_weeks(roster: DataFrame) -> DataFrame:
    """Find who ``joined``, ``left`` or ``changed`` department or layer, where a block has consecutive weeks."""
    next_week = "date_add(week_start_date, 7) AS week_start_date"
    old = roster.selectExpr(
        next_week, "block", "person_id", "struct(department, layer) AS old"
    )
    new = roster.selectExpr(*ROSTER_KEY, "struct(department, layer) AS new")
    differences = old.join(new, list(ROSTER_KEY), "full").filter(
        "old IS DISTINCT FROM new"
    )
    weeks = roster.select(*BLOCK_WEEK_KEYS).distinct()
    comparable_weeks = weeks.join(
        weeks.selectExpr(next_week, "block"), list(BLOCK_WEEK_KEYS)
    )
    return spread_join(
        differences, comparable_weeks, BLOCK_WEEK_KEYS, ["person_id"]
    ).selectExpr(
        *ROSTER_KEY,
        "CASE WHEN old IS NULL THEN 'joined' WHEN new IS NULL THEN 'left' ELSE 'changed' END AS change_kind",
        "old.department AS old_department",
        "new.department AS new_department",
        "old.layer AS old_layer",
        "new.layer AS new_layer",
    )


def find_multi_block_people(roster: DataFrame, facts: DataFrame) -> DataFrame:
    """Find people listed in multiple blocks in one week, with the fact count credited in each block."""
    people = roster.groupBy("week_start_date", "person_id").agg(
        count("*").cast("int").alias("n_blocks"),
        array_join(sort_array(collect_list("block")), ",").alias("blocks"),
        F.min(present_days()).alias("min_present"),
        F.max(present_days()).alias("max_present"),
    )
    with_actuals = join_actuals(
        with_week_key(people.filter("n_blocks > 1")),
        weekly_actuals(facts, indicators=()),
    )
    return with_actuals.select(*people.columns, "n_facts")
