"""Load attendance workbooks into the roster table."""

from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from crewscore.folders import checkpoint
from crewscore.model.schemas import ROSTER_KEY
from crewscore.operators.roster import (
    with_attendance_days,
    drop_superseded_rows,
    build_roster_rows,
    upsert_roster,
)
from crewscore.operators.workbooks import (
    validate_workbooks,
    rejected_workbooks,
    parse_sheet_rows,
)
from crewscore.plans.strictness import raise_on_problems
from crewscore.session import run_in_parallel
from crewscore.sources.warehouse import Transaction

ROSTER_TABLE = "weekly_roster"
REJECTED_TABLE = "rejected_workbooks"


@dataclass(frozen=True)
class ParsedWorkbooks:
    """The roster ``rows`` parsed from valid attendance workbooks, and the ``rejected`` workbooks."""

    rows: DataFrame
    rejected: DataFrame


def read_workbooks(grid: DataFrame, strict: bool = False) -> ParsedWorkbooks:
    """Validate and parse the current tab of each workbook. If ``strict``, fail on any rejected workbook."""
    checks = checkpoint(validate_workbooks(grid))
    rejected = rejected_workbooks(checks)
    if strict:
        raise_on_problems(rejected, "rejected workbooks")
    return ParsedWorkbooks(
        checkpoint(build_roster_rows(parse_sheet_rows(grid, checks))), rejected
    )


def load_roster(
    txn: Transaction, workbooks: ParsedWorkbooks, incremental: bool = False
) -> None:
    """Upsert each workbook into the roster for the week it was fetched, and record rejected workbooks.

    ``incremental`` loads may arrive out of order. They append to the rejected workbooks table and never
    overwrite a row loaded from a later workbook.
    """
    updates = workbooks.rows.withColumn("from_workbook", lit(True))

    def apply_updates(roster: DataFrame) -> DataFrame:
        if not incremental or "from_workbook" not in roster.columns:
            return upsert_roster(roster, updates)
        return upsert_roster(
            roster, drop_superseded_rows(updates, roster.filter("from_workbook"))
        )

    initial = with_attendance_days(txn.read_all_columns(ROSTER_TABLE))
    store_roster = partial(
        txn.merge,
        ROSTER_TABLE,
        updates.select(*ROSTER_KEY),
        apply_updates,
        "week_start_date",
        initial,
    )
    store_rejected = partial(
        txn.append if incremental else txn.write, REJECTED_TABLE, workbooks.rejected
    )
    run_in_parallel(txn.spark, [store_roster, store_rejected])
