"""Shared settings and helpers for the built-in queries."""

from collections.abc import Callable
from dataclasses import replace
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from crewscore.folders import Folder
from crewscore.model.policy import DEFAULT_POLICY, OverdueRule, Quota
from crewscore.sources.archives import scan_archives, restore_drop_folder
from crewscore.sources.tables import ParquetTables
from crewscore.sources.warehouse import Transaction, Snapshot, Warehouse

AS_OF = datetime(2025, 1, 14)
OVERDUE_RULE = OverdueRule(company="PT Contoh Tambang")
SHIFT_CHANGE_HOUR = 6
SHEET_RANGE = {"max_rows": 1000, "max_columns": 17}
TRIAL_POLICY = replace(
    DEFAULT_POLICY.with_quota("coaching", Quota(weekly=2)),
    exempt_days=3,
    cap=120,
    in_total=(*DEFAULT_POLICY.in_total, "tbc"),
)


def read(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a Parquet table from ``data_dir``."""
    return ParquetTables(spark, data_dir).read(table_name)


def create_temp_warehouse(spark: SparkSession, data_dir: str) -> Warehouse:
    """Create a temporary warehouse seeded with the tables in ``data_dir``."""
    return Warehouse(
        Folder.scratch(spark, "warehouse").path, ParquetTables(spark, data_dir)
    )


def run_in_temp_warehouse(
    spark: SparkSession, data_dir: str, job: Callable[[Transaction], None]
) -> Snapshot:
    """Run a job in a transaction on a temporary warehouse and return the committed snapshot."""
    warehouse = create_temp_warehouse(spark, data_dir)
    with warehouse.update() as txn:
        job(txn)
    return warehouse.snapshot()


def drop_folder(spark: SparkSession, data_dir: str) -> str:
    """Restore the files in the ``drop_archives`` table to a temporary folder and return its path."""
    folder = Folder.scratch(spark, "drop").path
    restore_drop_folder(read(spark, data_dir, "drop_archives"), folder)
    return folder


def list_drop_folder(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restore a temporary drop folder and return its file listing."""
    return scan_archives(spark, drop_folder(spark, data_dir))
