"""Read the attendance workbooks of all site blocks into a single attendance grid."""

import re
from collections.abc import Mapping
from datetime import datetime

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_distinct,
    broadcast,
    coalesce,
    col,
    concat_ws,
    explode,
    expr,
    isnull,
    lit,
    posexplode,
    raise_error,
    regexp_extract,
    regexp_replace,
    replace,
    substring_index,
    url_decode,
    when,
)

from crewscore.folders import Folder
from crewscore.functions.dates import time_literal
from crewscore.functions.delimited import split_cells
from crewscore.model.schemas import SCHEMAS
from crewscore.sources.archives import read_blocks

# Broadcast the source lookup table when it has at most this many rows.
MAX_BROADCAST_SOURCES = 100_000


def combine_blocks(spark: SparkSession, paths_by_block: Mapping[str, str]) -> DataFrame:
    """Build the attendance grid from a mapping of site block name to its Parquet file or folder of sheet rows.

    All sources are read in a single scan, without filtering or cleaning. A missing or unreadable source fails
    the job, since its whole block would otherwise go unscored.
    """
    empty_df = spark.createDataFrame([], SCHEMAS["attendance_grid"])
    if not paths_by_block:
        return empty_df
    paths = [
        Folder(spark, str(path)).qualified().path for path in paths_by_block.values()
    ]
    lookup_df = spark.createDataFrame(
        pa.table({"block": list(paths_by_block), "source": paths}),
        "block string, source string",
    )
    escaped_paths = {re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path) for path in paths}
    reader = spark.read.schema(empty_df.drop("block").schema).options(
        ignoreCorruptFiles=False, ignoreMissingFiles=False
    )
    rows_df = reader.option("recursiveFileLookup", True).parquet(*escaped_paths)

    # Match each file to every source whose path is a prefix of the file's path.
    file_path = url_decode(replace("_metadata.file_path", lit("+"), lit("%2B")))
    prefixes = (
        substring_index(file_path, "/", depth)
        for depth in {path.count("/") + 1 for path in paths}
    )
    exploded_df = rows_df.withColumn(
        "source", explode(array_distinct(array(*prefixes)))
    )
    lookup_df = (
        broadcast(lookup_df) if len(paths) <= MAX_BROADCAST_SOURCES else lookup_df
    )
    return exploded_df.join(lookup_df, "source").select(empty_df.columns)


def read_downloads(listing_df: DataFrame, fetched_at: datetime) -> DataFrame:
    """Build the attendance grid from a listing with one ``<block>.zip`` archive per site block.

    Each archive holds one CSV member per tab, in tab order, with hidden tabs under ``hidden/``.
    A corrupt archive fails the job, since its whole block would otherwise go unscored.
    """
    read_error = raise_error(
        concat_ws(": ", lit("unreadable workbook"), "archive_name", "problem")
    )
    sheet_rows = expr("IF(first_row_no = 1, array_prepend(records, header), records)")
    records = posexplode(when(isnull("problem"), sheet_rows).otherwise(read_error))
    rows_df = read_blocks(listing_df).select("*", records.alias("offset", "record"))
    return rows_df.select(
        regexp_replace("archive_name", r"\.zip\z", "").alias("block"),
        time_literal(fetched_at).alias("fetched_at"),
        col("member_no").alias("tab_index"),
        regexp_extract("member_name", r"(?i)([^/]*)\.csv\z", 1).alias("tab_name"),
        col("member_name").startswith("hidden/").alias("is_hidden"),
        expr("int(IF(first_row_no = 1, 1, first_row_no + 1) + offset) AS row_no"),
        coalesce(split_cells(col("record"), col("separator")), array()).alias("cells"),
    )
