"""Daily pipeline: ingest archives and attendance sheets to produce facts, roster, views, reports and a manifest."""

import logging
from collections.abc import Callable
from dataclasses import dataclass
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame

from crewscore.folders import checkpoint
from crewscore.model.datasets import FINDING
from crewscore.model.policy import (
    DEFAULT_POLICY,
    DEFAULT_STYLE,
    OverdueRule,
    Policy,
    ReportStyle,
)
from crewscore.operators.corrective import overdue_actions, urgency_order
from crewscore.operators.reports import department_report
from crewscore.operators.scoring import SCORECARD_COLUMNS
from crewscore.plans.facts import load_activities
from crewscore.plans.publishing import (
    OVERDUE,
    SCORECARD,
    Outbox,
    publish_to_catalog,
    publish_views,
)
from crewscore.plans.roster import load_roster, read_workbooks
from crewscore.plans.scorecards import score_active_week
from crewscore.session import run_in_parallel
from crewscore.sources.archives import scan_archives
from crewscore.sources.warehouse import Transaction, Snapshot, Warehouse

FACTS_MERGED = "facts merged"
ROSTER_MERGED = "roster merged"
COMMITTED = "committed"

_log = logging.getLogger(__name__)


@dataclass(frozen=True)
class RunSettings:
    """Run configuration. A ``strict`` run fails on invalid input instead of recording and skipping it.

    If ``namespace`` is set, the views are also registered in the catalog and persist across sessions.
    """

    overdue: OverdueRule
    policy: Policy = DEFAULT_POLICY
    style: ReportStyle = DEFAULT_STYLE
    strict: bool = False
    namespace: str | None = None


@dataclass(frozen=True)
class RunResult:
    """The committed tables, report rows and output folder of a run."""

    tables: Snapshot
    report: DataFrame
    outbox: Outbox


def daily_run(
    warehouse: Warehouse,
    drop_folder: str,
    attendance_grid: DataFrame,
    output_folder: str,
    as_of: datetime,
    settings: RunSettings,
    on_progress: Callable[[str], None] = _log.info,
) -> RunResult:
    """Load the day's input, score the active week and write the reports.

    All tables are committed atomically before anything is published. A failed run leaves no changes
    visible to readers and can be retried, and reruns are idempotent. The run scores the configured
    week and never advances it.

    ``on_progress`` is called after each completed step and may abort the run by raising.
    """
    spark = warehouse.spark
    with warehouse.update() as txn:
        _log.info("scoring week %s", txn.active_week().week_key)
        merge_facts = partial(
            load_activities,
            txn,
            scan_archives(spark, drop_folder),
            as_of,
            settings.strict,
        )
        _, workbooks = run_in_parallel(
            spark,
            [merge_facts, partial(read_workbooks, attendance_grid, settings.strict)],
        )
        on_progress(FACTS_MERGED)
        load_roster(txn, workbooks)
        on_progress(ROSTER_MERGED)
        store_results(txn, as_of, settings)
    on_progress(COMMITTED)

    tables = warehouse.snapshot()
    publish_views(
        tables.read(SCORECARD), tables.read(OVERDUE).orderBy(*urgency_order())
    )
    if settings.namespace:
        publish_to_catalog(tables, settings.namespace)
    report = checkpoint(
        department_report(tables.read(SCORECARD), as_of, settings.style)
    )
    outbox = Outbox.create(spark, output_folder, as_of)
    outbox.fill(report, tables.read("report_recipients"), as_of, settings.style)
    return RunResult(tables, report, outbox)


def store_results(txn: Transaction, as_of: datetime, settings: RunSettings) -> None:
    """Write the scorecard and overdue tables that back the views."""

    def store_scorecard() -> None:
        txn.write(
            SCORECARD,
            score_active_week(txn, settings.policy).select(
                *SCORECARD_COLUMNS, "layer_num"
            ),
        )

    def store_overdue() -> None:
        txn.write(
            OVERDUE, overdue_actions(txn.read(FINDING.table), settings.overdue, as_of)
        )

    run_in_parallel(txn.spark, [store_scorecard, store_overdue])
