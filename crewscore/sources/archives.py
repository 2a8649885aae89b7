"""Read ZIP archives of CSV exports from the drop folder. The CSV dialect varies by site.

The input is a *listing*, a batch or streaming DataFrame with one row per file. Tasks open the
archives and split their members into blocks of records. The blocks are then repartitioned to avoid
skew, so that a single large archive is parsed by many tasks.
"""

import json
import math
from collections.abc import Callable
from functools import cache, partial

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    coalesce,
    col,
    expr,
    get,
    isnull,
    lit,
    map_from_arrays,
    posexplode,
    sort_array,
    substring_index,
    transform,
    transform_values,
    when,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from crewscore.folders import Folder
from crewscore.functions.delimited import (
    resolve_key_alias,
    find_column_index,
    cell_integer,
    cell_text,
    route_dataset,
    split_cells,
)
from crewscore.functions.text import clean_header
from crewscore.model.datasets import (
    DATA_COLUMNS,
    DATASETS,
    DATE_PARTS,
    EXTRAS_COLUMN,
    KEY,
)
from crewscore.sources import unzip
from crewscore.sources.storage import list_file_sizes

cloudpickle.register_pickle_by_value(unzip)

# Exports decompress to about ten times their size, so this many compressed bytes gives a typical task size.
ARCHIVE_BYTES_PER_TASK = 8 << 20

_LISTING_SCHEMA = "path string, length bigint"
_IS_ARCHIVE = "endswith(path, '.zip')"
_MEMBER_SCHEMA = "member_no int, member_name string, separator string, header string"
_COLUMNS = (KEY, *DATA_COLUMNS)


def scan_archives(spark: SparkSession, folder: str) -> DataFrame:
    """List the path and size of each file in a drop folder, non-recursively."""
    folder = Folder(spark, str(folder)).qualified().path
    sizes = list_file_sizes(folder)
    listing = pa.table(
        {"path": [f"{folder}/{name}" for name in sizes], "length": list(sizes.values())}
    )
    return spark.createDataFrame(listing, _LISTING_SCHEMA)


class DropFolderSource:
    """Streaming source that emits one listing row for each file in a drop folder.

    Spark's built-in file source skips empty files and files whose names begin with ``_`` or ``.``. To include
    them, ``poll`` records new files in manifests under a log folder, and the stream reads those manifests.
    """

    def __init__(self, folder: str, log_folder: Folder):
        self._folder = Folder(log_folder.spark, str(folder)).qualified().path
        self._log = log_folder.create()
        self._notes, self._seen = set(), set()

    def stream(self) -> DataFrame:
        return self._log.spark.readStream.schema(_LISTING_SCHEMA).json(self._log.path)

    def poll(self) -> None:
        for manifest in set(self._log.names()) - self._notes:
            self._seen.update(
                json.loads(line)["path"]
                for line in self._log.read_text(manifest).splitlines()
            )
            self._notes.add(manifest)
        entries = (
            {"path": f"{self._folder}/{name}", "length": size}
            for name, size in list_file_sizes(self._folder).items()
        )
        if new_entries := [
            json.dumps(entry) for entry in entries if entry["path"] not in self._seen
        ]:
            self._log.publish_text(
                f"{len(self._notes):010d}.json", "\n".join(new_entries)
            )


def restore_drop_folder(archives_df: DataFrame, folder: Column | str) -> None:
    """Write ``(archive_name, zip_bytes)`` rows as files from the executors."""
    if isinstance(folder, str):
        folder = lit(Folder(archives_df.sparkSession, folder).create().qualified().path)
    files_df = archives_df.select(folder, "archive_name", "zip_bytes").toDF(
        "folder", "name", "content"
    )
    files_df.mapInArrow(unzip.write_files, "n_files bigint").write.format("noop").mode(
        "append"
    ).save()


def build_inventory(listing_df: DataFrame) -> DataFrame:
    """Return each file with its target dataset and status: ``ok``, ``unreadable`` or ``ignored``."""
    fields_ddl = "length bigint, problem string, n_entries int, n_csv int"
    archives_df = _unzip(
        listing_df, _estimate_num_tasks(listing_df), unzip.archive_summary, fields_ddl
    )
    archives_df = archives_df.withColumn(
        "status", expr("IF(problem IS NULL, 'ok', 'unreadable')")
    )
    ignored_df = (
        _route_archives(listing_df)
        .where(f"NOT {_IS_ARCHIVE}")
        .withColumn("status", lit("ignored"))
    )
    return archives_df.unionByName(ignored_df, allowMissingColumns=True).selectExpr(
        "archive_name", "dataset", "status", "length AS n_bytes", "n_entries", "n_csv"
    )


def scan_csv_dialects(listing_df: DataFrame, digests: bool = False) -> DataFrame:
    """Return the size, dialect, header, record count and optional digest of each CSV in the readable archives."""
    fields_ddl = f"{_MEMBER_SCHEMA}, n_bytes bigint, digest binary, encoding string, has_bom boolean, n_rows bigint"
    members_df = _unzip(
        listing_df,
        _estimate_num_tasks(listing_df),
        unzip.member_summaries,
        fields_ddl,
        digests,
    )
    separator_names = [
        when(col("separator") == separator, name)
        for name, separator in unzip.SEPARATORS.items()
    ]
    return clean_headers(members_df).withColumns(
        {"separator": coalesce(*separator_names), "n_columns": F.size("header")}
    )


def read_blocks(listing_df: DataFrame) -> DataFrame:
    """Read all CSV members as blocks of raw records. An unreadable archive yields a ``problem`` instead."""
    fields_ddl = (
        f"problem string, {_MEMBER_SCHEMA}, first_row_no bigint, records array<string>"
    )
    num_tasks = _estimate_num_tasks(listing_df)
    blocks_df = _unzip(listing_df, num_tasks, unzip.record_blocks, fields_ddl)
    return blocks_df.repartition(num_tasks, "archive_name", "member_no", "first_row_no")


def unreadable_archives(blocks_df: DataFrame) -> DataFrame:
    """Return the name and read error of each corrupt archive."""
    return blocks_df.where("problem IS NOT NULL").select("archive_name", "problem")


def parse_records(blocks_df: DataFrame) -> DataFrame:
    """Parse blocks into one row per record, with canonical column names and declared types.

    ``file_columns`` lists the columns present in the record's source file. Values under undeclared headers are
    preserved in a map column.
    """
    indexed_df = clean_headers(blocks_df).withColumns(_column_indexes())
    records_df = indexed_df.select("*", _split_records())
    row_no = expr("first_row_no + offset AS row_no")
    return records_df.select(
        "archive_name",
        "member_no",
        "member_name",
        row_no,
        "dataset",
        "file_columns",
        *_value_columns(),
    )


def clean_headers(members_df: DataFrame) -> DataFrame:
    """Parse ``header`` into normalized names and add the ``columns`` they map to (null if undeclared)."""
    normalized_df = members_df.withColumn("header", _header_names()).withColumn(
        "header", _aliased_header()
    )
    return normalized_df.withColumn("columns", _declared_columns())


def _route_archives(listing_df: DataFrame) -> DataFrame:
    archive_name = substring_index("path", "/", -1)
    return listing_df.withColumns(
        {"archive_name": archive_name, "dataset": route_dataset(archive_name)}
    )


def _estimate_num_tasks(listing_df: DataFrame) -> int:
    """Estimate the task count from total archive size. Spark would use the listing's size and underestimate it."""
    total_bytes = (
        listing_df.where(_IS_ARCHIVE).coalesce(1).agg(F.sum("length")).first()[0] or 0
    )
    return max(
        listing_df.sparkSession.sparkContext.defaultParallelism,
        math.ceil(total_bytes / ARCHIVE_BYTES_PER_TASK),
    )


def _unzip(
    listing_df: DataFrame,
    num_tasks: int,
    extract_fn: Callable,
    fields_ddl: str,
    digests: bool = False,
) -> DataFrame:
    repartitioned_df = listing_df.where(_IS_ARCHIVE).repartition(num_tasks, "path")
    schema = StructType.fromDDL(f"archive_name string, dataset string, {fields_ddl}")
    return _route_archives(repartitioned_df).mapInArrow(
        partial(unzip.read_archives, extract_fn, digests, to_arrow_schema(schema)),
        schema,
    )


@cache
def _header_names() -> Column:
    names = transform(
        split_cells(col("header"), col("separator")), lambda name: clean_header(name)
    )
    return coalesce(names, array())


@cache
def _aliased_header() -> Column:
    header = col("header")
    dataset = col("dataset")
    aliased_headers = (
        when(dataset == d.name, resolve_key_alias(header, d.key_alias, d.key_header))
        for d in DATASETS
        if d.key_alias
    )
    return coalesce(*aliased_headers, header)


@cache
def _declared_columns() -> Column:
    header_maps = (
        map_from_arrays(lit(list(d.headers)), lit(list(d.headers.values())))
        for d in DATASETS
    )
    header_to_column = map_from_arrays(
        lit([d.name for d in DATASETS]), array(*header_maps)
    )[col("dataset")]
    return transform("header", lambda name: header_to_column[name])


@cache
def _column_indexes() -> dict[str, Column]:
    """Build expressions for each column's index, evaluated once per block rather than once per record."""
    extra_headers = array_distinct(
        F.filter("header", lambda _, index: isnull(get("columns", index)))
    )
    extra_indexes = transform(
        extra_headers, lambda name: find_column_index("header", name)
    )
    return {
        "file_columns": sort_array(array_distinct(array_compact("columns"))),
        "extra_indexes": map_from_arrays(extra_headers, extra_indexes),
        **{
            f"{column}_index": find_column_index("columns", column)
            for column in _COLUMNS
        },
    }


@cache
def _split_records() -> Column:
    # Split the records before exploding the block so that downstream filters do not re-evaluate the split.
    records = transform("records", lambda record: split_cells(record, col("separator")))
    return posexplode(records).alias("offset", "cells")


@cache
def _value_columns() -> list[Column]:
    text_columns = {
        column: cell_text("cells", f"{column}_index") for column in _COLUMNS
    }
    typed_columns = [
        (cell_integer(text) if name in DATE_PARTS else text).alias(name)
        for name, text in text_columns.items()
    ]
    return [
        *typed_columns,
        transform_values(
            "extra_indexes", lambda _, index: cell_text("cells", index)
        ).alias(EXTRAS_COLUMN),
    ]
