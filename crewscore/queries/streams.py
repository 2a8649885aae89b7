"""Queries that replay stored tables through the streaming jobs in batches, stopping the stream after each batch."""

from pyspark.sql import DataFrame, SparkSession

from crewscore.model.datasets import DATA_COLUMNS, DATASETS, FACT_KEY, KEY
from crewscore.operators.enrichment import FINDING_COLUMNS
from crewscore.operators.exports import (
    FILE_KEY,
    LINEAGE_COLUMNS,
    RECORD_KEY,
    collect_run_times,
)
from crewscore.operators.joins import split_by_bloom_filter
from crewscore.operators.lateness import late_arrivals
from crewscore.operators.roster import ROSTER_COLUMNS
from crewscore.operators.workbooks import WORKBOOK_KEYS
from crewscore.plans.facts import read_staging
from crewscore.plans.roster import ROSTER_TABLE
from crewscore.queries.standard import AS_OF, OVERDUE_RULE, read, create_temp_warehouse
from crewscore.sources.tables import union_datasets
from crewscore.sources.warehouse import Snapshot
from crewscore.streaming import loads, monitors
from crewscore.streaming.replay import Replay


def stream_drop_folder(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest archives as they arrive in the drop folder and return the resulting facts."""
    return (
        _run_drop_folder_stream(spark, data_dir)
        .facts()
        .select(*FACT_KEY, *DATA_COLUMNS, "week_key", *FINDING_COLUMNS)
    )


def stream_load_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the source file, batch ID and load time of each record ingested from the drop folder."""
    snapshot = _run_drop_folder_stream(spark, data_dir)
    staging_df = read_staging(snapshot).select(*FACT_KEY, *LINEAGE_COLUMNS)
    candidates_df, _ = split_by_bloom_filter(
        snapshot.facts(), staging_df.select(*FACT_KEY)
    )
    lineage_df = staging_df.join(candidates_df, list(RECORD_KEY))
    return lineage_df.select(
        *FACT_KEY, "source_file", "batch_id", "loaded_at", "person_id", "week_key"
    )


def stream_staging_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert out-of-order export files and return the latest version of each record."""
    replay = Replay.in_scratch(spark)
    exports_df = replay.table(
        "export_rows", read(spark, data_dir, "export_rows"), replay.shuffled(*FILE_KEY)
    )
    snapshot = replay.run(
        loads.build_exports_job(create_temp_warehouse(spark, data_dir), exports_df)
    )
    return snapshot.read(loads.LIVE_STAGING_TABLE).select(
        *FACT_KEY, "source_file", "loaded_at", *DATA_COLUMNS
    )


def stream_roster_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert out-of-order workbooks and return the weekly roster."""
    replay = Replay.in_scratch(spark)
    grid_df = replay.table(
        "attendance_grid",
        read(spark, data_dir, "attendance_grid"),
        replay.shuffled(*WORKBOOK_KEYS),
    )
    snapshot = replay.run(
        loads.build_workbooks_job(create_temp_warehouse(spark, data_dir), grid_df)
    )
    return snapshot.read(ROSTER_TABLE).select(*ROSTER_COLUMNS)


def stream_weekly_actuals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally count the eight indicators per person and week as facts arrive in any order."""
    replay = Replay.in_scratch(spark)
    streams = replay.tables(
        {d.table: read(spark, data_dir, d.table) for d in DATASETS},
        replay.shuffled(KEY),
    )
    facts_df = union_datasets({dataset: streams[dataset.table] for dataset in DATASETS})
    num_partitions = spark.sparkContext.defaultParallelism
    job = monitors.build_weekly_actuals_job(
        create_temp_warehouse(spark, data_dir),
        facts_df,
        state_partitions=num_partitions,
    )
    return replay.run(job).read(monitors.ACTUALS_TABLE)


def stream_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the active week's scorecard, updated with each run's new records and corrections."""
    replay = Replay.in_scratch(spark)
    job = monitors.follow_scorecard(
        create_temp_warehouse(spark, data_dir), _stream_runs_in_order(replay, data_dir)
    )
    return replay.run(job).read(monitors.LIVE_SCORECARD_TABLE)


def stream_overdue_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return an alert for each run in which a corrective action entered or left the overdue list."""
    replay = Replay.in_scratch(spark)
    exports_df = _stream_runs_in_order(replay, data_dir)
    job = monitors.follow_overdue_alerts(
        create_temp_warehouse(spark, data_dir), exports_df, OVERDUE_RULE
    )
    return replay.run(job).read(monitors.ALERTS_TABLE)


def stream_late_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the arrival delay of new records and count those that arrive after their week has closed."""
    replay = Replay.in_scratch(spark)
    exports_df = replay.table(
        "export_rows", read(spark, data_dir, "export_rows"), replay.shuffled(*FILE_KEY)
    )
    snapshot = replay.run(
        monitors.build_first_arrivals_job(
            create_temp_warehouse(spark, data_dir), exports_df
        )
    )
    return late_arrivals(snapshot.read(monitors.ARRIVALS_TABLE))


def _run_drop_folder_stream(spark: SparkSession, data_dir: str) -> Snapshot:
    replay = Replay.in_scratch(spark)
    folder = replay.archives(read(spark, data_dir, "drop_archives"))
    return replay.run(
        loads.build_drop_folder_job(
            create_temp_warehouse(spark, data_dir), folder, AS_OF
        )
    )


def _stream_runs_in_order(replay: Replay, data_dir: str) -> DataFrame:
    exports_df = read(replay.folder.spark, data_dir, "export_rows")
    return replay.table(
        "export_rows", exports_df, replay.run_by_run(collect_run_times(exports_df))
    )
