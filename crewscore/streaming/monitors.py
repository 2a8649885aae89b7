"""Streaming jobs that maintain live counts, scores and alerts.

Jobs that consume the export feed start from the fact snapshot committed before their first batch. They track
later changes in a narrow table of their own and never modify the fact tables.
"""

from datetime import datetime
from functools import partial
from urllib.parse import quote

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnull, lit

from crewscore.folders import checkpoint
from crewscore.model.datasets import DATE_PARTS, FACT_KEY, FINDING, KEY
from crewscore.model.policy import DEFAULT_POLICY, OverdueRule, Policy
from crewscore.operators.actuals import (
    ATTRIBUTION_COLUMNS,
    WEEK_AND_PERSON,
    join_actuals,
    filter_attributed_facts,
    count_actuals,
    weekly_actuals,
)
from crewscore.operators.corrective import OVERDUE_INPUTS, may_become_overdue
from crewscore.operators.enrichment import backfill_week
from crewscore.operators.exports import (
    RECORD_KEY,
    filter_valid_rows,
    select_data_columns,
    filter_by_dataset,
    collect_run_times,
)
from crewscore.operators.joins import semi_join_keys, split_by_keys
from crewscore.operators.lateness import first_arrivals, with_creation_time
from crewscore.operators.ranking import dedup_keep_last
from crewscore.operators.scoring import SCORECARD_COLUMNS, is_layer_in_scope, score
from crewscore.operators.timelines import (
    replay_runs,
    overdue_alerts,
    build_finding_versions,
)
from crewscore.operators.upserts import upsert
from crewscore.plans.scorecards import with_current_tbc_flag, read_enriched_roster
from crewscore.session import run_in_parallel
from crewscore.sources.warehouse import Transaction, Snapshot, Warehouse
from crewscore.streaming.runner import StreamJob

ACTUALS_TABLE = "weekly_actuals"
LIVE_SCORECARD_TABLE = "live_scorecard"
ALERTS_TABLE = "overdue_alerts"
ARRIVALS_TABLE = "first_arrivals"

_CHANGES_TABLE = "finding_changes"


def build_weekly_actuals_job(
    warehouse: Warehouse, facts_df: DataFrame, state_partitions: int | None = None
) -> StreamJob:
    """Build a job that maintains weekly counts per person from unioned facts, which may arrive out of order.

    The counts are a streaming aggregation, and each batch upserts the ones that changed.
    """
    dated_df = backfill_week(
        filter_attributed_facts(with_current_tbc_flag(warehouse.snapshot(), facts_df))
    )

    def process_batch(txn: Transaction, batch_df: DataFrame) -> None:
        merge_fn = partial(upsert, changes=batch_df, keys=WEEK_AND_PERSON)
        txn.merge(
            ACTUALS_TABLE,
            batch_df.select(*WEEK_AND_PERSON),
            merge_fn,
            "week_key",
            txn.empty(batch_df.schema),
        )

    return StreamJob(
        ACTUALS_TABLE,
        warehouse,
        weekly_actuals(dated_df).drop("n_facts"),
        process_batch,
        "update",
        state_partitions,
    )


def follow_scorecard(
    warehouse: Warehouse, export_rows: DataFrame, policy: Policy = DEFAULT_POLICY
) -> StreamJob:
    """Build a job that overwrites the active week's scorecard after each batch.

    Runs must arrive complete and in chronological order. A fact's week never changes, so facts from
    other weeks and their corrections are ignored. The job name includes the week, so changing the
    active week restarts processing from the beginning of the feed.
    """
    week = warehouse.snapshot().active_week()
    name = f"live_facts_{quote(str(week.week_key), safe='')}"
    columns = (*ATTRIBUTION_COLUMNS, *DATE_PARTS)
    in_week = col("week_key") == lit(week.week_key)

    def process_batch(txn: Transaction, batch_df: DataFrame) -> None:
        initial_df = (
            _get_initial_snapshot(warehouse, txn, name)
            .facts()
            .select(*FACT_KEY, *columns, "week_key")
        )
        other_weeks_df = initial_df.filter(~in_week).selectExpr(
            *FACT_KEY, "week_key", "true AS is_elsewhere"
        )
        other_weeks_df = semi_join_keys(
            other_weeks_df, filter_valid_rows(batch_df).select(*RECORD_KEY)
        )
        live_df = (
            txn.read(name)
            if txn.holds(name)
            else initial_df.filter(in_week | isnull("week_key"))
        )
        existing_df = live_df.unionByName(other_weeks_df, allowMissingColumns=True)
        txn.write(
            name,
            replay_runs(existing_df, batch_df, columns)
            .filter("is_elsewhere IS NULL")
            .drop("is_elsewhere"),
        )
        actuals_df = count_actuals(
            with_current_tbc_flag(txn, txn.read(name).filter(in_week)), by=["person_id"]
        )
        people_df = join_actuals(
            read_enriched_roster(txn, week).filter(is_layer_in_scope(policy)),
            actuals_df,
            ["person_id"],
        )
        txn.write(
            LIVE_SCORECARD_TABLE, score(people_df, policy).select(*SCORECARD_COLUMNS)
        )

    return StreamJob(
        name, warehouse, select_data_columns(export_rows, columns), process_batch
    )


def follow_overdue_alerts(
    warehouse: Warehouse, export_rows: DataFrame, rule: OverdueRule
) -> StreamJob:
    """Build a job that appends an alert whenever an action's overdue status changes.

    Runs must arrive complete and in chronological order.
    """
    checked_at_key = f"{ALERTS_TABLE}_checked_at"

    def process_batch(txn: Transaction, batch_df: DataFrame) -> None:
        updates_df = filter_by_dataset(filter_valid_rows(batch_df), FINDING)
        run_times = collect_run_times(batch_df)
        findings_df = (
            _get_initial_snapshot(warehouse, txn, ALERTS_TABLE)
            .read(FINDING.table)
            .select(KEY, *OVERDUE_INPUTS)
        )
        if txn.holds(_CHANGES_TABLE):
            latest_df = dedup_keep_last(
                txn.read(_CHANGES_TABLE), [KEY], ["run_at"]
            ).select(*findings_df.columns)
            findings_df = findings_df.join(
                latest_df.select(KEY), KEY, "left_anti"
            ).union(latest_df)
        matched_df, unmatched_df = split_by_keys(findings_df, updates_df.select(KEY))
        history_df = checkpoint(
            build_finding_versions(
                matched_df.union(unmatched_df.filter(may_become_overdue(rule))),
                updates_df,
                OVERDUE_INPUTS,
            )
        )
        previous_run = (
            datetime.fromisoformat(txn.progress[checked_at_key])
            if checked_at_key in txn.progress
            else None
        )
        append_alerts = partial(
            txn.append,
            ALERTS_TABLE,
            overdue_alerts(history_df, run_times, previous_run, rule),
        )
        append_changes = partial(
            txn.append, _CHANGES_TABLE, history_df.filter("run_at IS NOT NULL")
        )
        run_in_parallel(txn.spark, [append_alerts, append_changes])
        if run_times:
            txn.progress[checked_at_key] = run_times[-1].isoformat()

    return StreamJob(
        ALERTS_TABLE,
        warehouse,
        select_data_columns(export_rows, OVERDUE_INPUTS),
        process_batch,
    )


def build_first_arrivals_job(warehouse: Warehouse, export_rows: DataFrame) -> StreamJob:
    """Build a job that tracks the first arrival of each record absent from the initial fact snapshot.

    Rows may arrive out of order.
    """

    def process_batch(txn: Transaction, batch_df: DataFrame) -> None:
        initial_keys_df = (
            _get_initial_snapshot(warehouse, txn, ARRIVALS_TABLE)
            .facts()
            .select(*FACT_KEY)
        )
        keys_df = batch_df.select(*RECORD_KEY)
        new_df = first_arrivals(batch_df).join(
            semi_join_keys(initial_keys_df, keys_df), list(RECORD_KEY), "left_anti"
        )

        def merge_arrivals(existing_df: DataFrame) -> DataFrame:
            return first_arrivals(existing_df.unionByName(new_df))

        txn.merge(
            ARRIVALS_TABLE, keys_df, merge_arrivals, "run_at", txn.empty(new_df.schema)
        )

    return StreamJob(
        ARRIVALS_TABLE,
        warehouse,
        with_creation_time(filter_valid_rows(export_rows)),
        process_batch,
    )


def _get_initial_snapshot(
    warehouse: Warehouse, txn: Transaction, job_name: str
) -> Snapshot:
    """Return the snapshot preceding a job's first batch. Its version is recorded in that batch's commit."""
    return warehouse.snapshot(
        txn.progress.setdefault(f"{job_name}_started_from", txn.version - 1)
    )
