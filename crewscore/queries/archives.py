"""Queries over the drop folder's archives, CSV members and records."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_join, explode

from crewscore.folders import checkpoint
from crewscore.functions.dates import time_literal
from crewscore.model.datasets import DATA_COLUMNS, EXTRAS_COLUMN, FACT_KEY, KEY
from crewscore.operators.audits import MEMBER_KEY, header_drift, flag_duplicate_members
from crewscore.operators.exports import filter_valid_rows
from crewscore.operators.patches import build_patches
from crewscore.queries.standard import AS_OF, list_drop_folder
from crewscore.sources import archives


def archive_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each file in the drop folder with its target dataset and whether it can be loaded."""
    return archives.build_inventory(list_drop_folder(spark, data_dir))


def archive_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the CSV members of all archives, flagging byte-identical duplicates of earlier members."""
    return flag_duplicate_members(
        checkpoint(
            archives.scan_csv_dialects(list_drop_folder(spark, data_dir), digests=True)
        )
    )


def csv_dialects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the encoding, separator, column count and row count of each CSV member."""
    members = archives.scan_csv_dialects(list_drop_folder(spark, data_dir))
    return members.select(
        *MEMBER_KEY, "encoding", "has_bom", "separator", "n_columns", "n_rows"
    )


def csv_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse all CSV members into typed records with normalized column names, regardless of dialect."""
    records = archives.parse_records(
        archives.read_blocks(list_drop_folder(spark, data_dir))
    )
    file_columns = array_join("file_columns", ",").alias("file_columns")
    return records.select(
        *MEMBER_KEY, "row_no", "dataset", file_columns, KEY, *DATA_COLUMNS
    )


def undeclared_export_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the values a load retains for undeclared export columns: the latest per record and header."""
    records = archives.parse_records(
        archives.read_blocks(list_drop_folder(spark, data_dir))
    )
    patches = build_patches(
        filter_valid_rows(records).withColumn("run_at", time_literal(AS_OF))
    )
    return patches.select(
        *FACT_KEY, explode(EXTRAS_COLUMN).alias("header_name", "value")
    )


def export_header_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report schema drift across export files, flagging headers that no dataset declares."""
    return header_drift(
        checkpoint(archives.scan_csv_dialects(list_drop_folder(spark, data_dir)))
    )
