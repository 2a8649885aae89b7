"""Streaming jobs that load the fact, staging and roster tables.

These jobs use no watermarks, because a record counts toward its own week however late it arrives.
All state lives in the target tables, so the Spark queries are stateless.
"""

from datetime import datetime

from pyspark.sql import DataFrame

from crewscore.operators.exports import RECORD_KEY, filter_valid_rows
from crewscore.operators.patches import patches_to_export_rows, build_patches
from crewscore.plans.facts import load_archives_sequentially
from crewscore.plans.roster import load_roster, read_workbooks
from crewscore.sources.archives import DropFolderSource
from crewscore.sources.warehouse import Transaction, Warehouse
from crewscore.streaming.runner import StreamJob

LIVE_STAGING_TABLE = "live_staging"


def build_drop_folder_job(
    warehouse: Warehouse, folder: str, as_of: datetime | None = None
) -> StreamJob:
    """Build a job that loads each incoming archive in full into staging and facts, in file name order.

    Load timestamps and ages use ``as_of`` if given, otherwise the start time of each batch.
    """

    def process_batch(txn: Transaction, batch_df: DataFrame) -> None:
        load_archives_sequentially(txn, batch_df, as_of or datetime.now())

    source = DropFolderSource(
        folder, warehouse.root / "streams" / "drop_folder_arrivals"
    )
    return StreamJob(
        "drop_folder", warehouse, source.stream(), process_batch, poll=source.poll
    )


def build_workbooks_job(warehouse: Warehouse, grid_df: DataFrame) -> StreamJob:
    """Build a job that merges attendance workbooks into the roster. Each must arrive complete, in any order."""

    def process_batch(txn: Transaction, batch_df: DataFrame) -> None:
        load_roster(txn, read_workbooks(batch_df), incremental=True)

    return StreamJob("workbooks", warehouse, grid_df, process_batch)


def build_exports_job(warehouse: Warehouse, export_rows: DataFrame) -> StreamJob:
    """Build a job that maintains the latest version of each record. Rows may arrive out of order.

    The table tracks the feed position of each value, so a late-arriving row overwrites only
    values from earlier positions.
    """
    valid_df = filter_valid_rows(export_rows)
    empty_df = warehouse.seed.empty(build_patches(valid_df, reopenable=True).schema)

    def process_batch(txn: Transaction, batch_df: DataFrame) -> None:
        def merge_patches(staging_df: DataFrame) -> DataFrame:
            return build_patches(
                patches_to_export_rows(staging_df).unionByName(batch_df),
                reopenable=True,
            )

        txn.merge(
            LIVE_STAGING_TABLE,
            batch_df.select(*RECORD_KEY),
            merge_patches,
            "loaded_at",
            initial=empty_df,
        )

    return StreamJob("exports", warehouse, valid_df, process_batch)
