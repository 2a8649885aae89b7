"""Queries for the end-to-end daily job, its downstream steps and restart recovery."""

import uuid
from collections.abc import Callable
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, lit

from crewscore.folders import Folder
from crewscore.model.datasets import DATASETS
from crewscore.operators.scoring import SCORECARD_COLUMNS
from crewscore.plans import closing, daily
from crewscore.plans.publishing import OVERDUE, SCORECARD, publish_to_catalog
from crewscore.plans.roster import ROSTER_TABLE
from crewscore.plans.scorecards import score_active_week
from crewscore.queries.standard import (
    AS_OF,
    OVERDUE_RULE,
    drop_folder,
    read,
    create_temp_warehouse,
)
from crewscore.sources.warehouse import Warehouse


class RunStoppedError(Exception):
    """Raised to simulate an interrupted run."""


def daily_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the daily job and return the scorecard with each row's department report rank."""
    result = _prepare_run(create_temp_warehouse(spark, data_dir), data_dir)()
    ranks = result.report.select("block", "person_id", "rank_no")
    ranked = result.tables.read(SCORECARD).join(ranks, ["block", "person_id"], "left")
    return ranked.select(*SCORECARD_COLUMNS, "rank_no")


def daily_run_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return table row counts after stopping the daily job between its two merges, restarting it and rerunning it."""
    warehouse = create_temp_warehouse(spark, data_dir)
    run = _prepare_run(warehouse, data_dir)
    snapshots = {}
    try:
        run(on_progress=_stop_after_facts_merged)
    except RunStoppedError:
        snapshots["after_stop"] = warehouse.snapshot()
    snapshots["after_restart"] = run().tables
    snapshots["after_rerun"] = run().tables

    week = warehouse.snapshot().active_week()
    week_columns = {
        **{dataset.table: "week_key" for dataset in DATASETS},
        ROSTER_TABLE: "week_start_date",
    }
    row_counts = (
        tables.read(table).select(
            lit(stage).alias("stage"),
            lit(table).alias("table_name"),
            count("*").alias("n_rows"),
            count_if(col(column) == lit(week[column])).alias("n_active"),
        )
        for stage, tables in snapshots.items()
        for table, column in week_columns.items()
    )
    return reduce(lambda left, right: left.union(right), row_counts)


def catalog_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the catalog view rows visible to other sessions before and after the daily job."""
    warehouse = create_temp_warehouse(spark, data_dir)
    namespace = f"crewscore_{uuid.uuid4().hex[:12]}"
    with warehouse.update() as transaction:
        daily.store_results(transaction, AS_OF, daily.RunSettings(OVERDUE_RULE))
    publish_to_catalog(warehouse.snapshot(), namespace)
    before = _read_views(spark.newSession(), namespace, "before_run")
    _prepare_run(warehouse, data_dir, namespace)()
    after = _read_views(spark.newSession(), namespace, "after_run")
    return warehouse.seed.empty(before.schema).union(before).union(after)


def close_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the daily job, close the week, and return the scorecards for the closed and new active weeks."""
    warehouse = create_temp_warehouse(spark, data_dir)
    _prepare_run(warehouse, data_dir)()
    tables = closing.close_week(warehouse, AS_OF)
    active = score_active_week(tables).select(
        lit("active").alias("phase"), *SCORECARD_COLUMNS
    )
    if not tables.holds(closing.FINAL_TABLE):
        return active
    return (
        tables.read(closing.FINAL_TABLE)
        .select(lit("closed").alias("phase"), *SCORECARD_COLUMNS)
        .union(active)
    )


def _read_views(session: SparkSession, namespace: str, stage: str) -> DataFrame:
    return session.sql(
        f"""SELECT '{stage}' AS stage, '{SCORECARD}' AS view_name, Blok AS block, NIK AS row_id,
                DEPARTEMEN AS department, `Ach. Total` AS ach_total, NULL AS status, NULL AS due_gap_s
            FROM {namespace}.{SCORECARD}
            UNION ALL
            SELECT '{stage}', '{OVERDUE}', NULL, Task, NULL, NULL, Status, `GAP Closing` FROM {namespace}.{OVERDUE}"""
    )


def _prepare_run(
    warehouse: Warehouse, data_dir: str, namespace: str | None = None
) -> Callable[..., daily.RunResult]:
    spark = warehouse.spark
    return partial(
        daily.daily_run,
        warehouse,
        drop_folder=drop_folder(spark, data_dir),
        attendance_grid=read(spark, data_dir, "attendance_grid"),
        output_folder=Folder.scratch(spark, "output").path,
        as_of=AS_OF,
        settings=daily.RunSettings(OVERDUE_RULE, namespace=namespace),
    )


def _stop_after_facts_merged(step: str) -> None:
    if step == daily.FACTS_MERGED:
        raise RunStoppedError(f"stopped after step: {step}")
