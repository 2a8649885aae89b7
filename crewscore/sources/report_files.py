"""Report file I/O, with one CSV file and one HTML page per department."""

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession, Window
from pyspark.sql.functions import (
    concat,
    concat_ws,
    lit,
    monotonically_increasing_id,
    regexp_replace,
    row_number,
    sha2,
    substring,
)

from crewscore.functions.text import quoted
from crewscore.model.labels import REPORT_FILE_LABELS

_CSV_OPTIONS = {"header": True, "escape": '"', "lineSep": "\n"}
_KEEP_WHITESPACE_OPTIONS = {
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
_PARTITION_COLUMN = "report"


def report_folder(folder: str, department: Column | str = "department") -> Column:
    """Return the path of the partition folder that holds a department's report file."""
    return concat(lit(f"{folder}/{_PARTITION_COLUMN}="), _report_key(department))


def _report_key(department: Column | str) -> Column:
    # The hash suffix prevents collisions between departments that differ only in case or in path-unsafe characters.
    slug = substring(regexp_replace(department, "[^A-Za-z0-9]+", "_"), 1, 64)
    return concat_ws("-", slug, substring(sha2(department, 256), 1, 20))


def _partitioned_report_writer(
    df: DataFrame, sort_column: str, *columns: str
) -> DataFrameWriter:
    keyed_df = df.withColumn(_PARTITION_COLUMN, _report_key("department"))
    sorted_df = (
        keyed_df.repartition(_PARTITION_COLUMN)
        .sortWithinPartitions(_PARTITION_COLUMN, sort_column)
        .selectExpr(_PARTITION_COLUMN, *columns)
    )
    return sorted_df.write.partitionBy(_PARTITION_COLUMN).option("maxRecordsPerFile", 0)


def write_reports(report_df: DataFrame, folder: str) -> None:
    """Write one CSV per department, sorted by rank, with display labels as headers. ``folder`` must not exist."""
    select_exprs = (
        f"{column} AS {quoted(label)}" for column, label in REPORT_FILE_LABELS.items()
    )
    _partitioned_report_writer(report_df, "rank_no", *select_exprs).csv(
        folder, **_CSV_OPTIONS, **_KEEP_WHITESPACE_OPTIONS
    )


def write_pages(parts: DataFrame, folder: str) -> None:
    """Write each department's HTML fragments in order to a single text file. ``folder`` must not exist."""
    _partitioned_report_writer(parts, "part_no", "html").text(folder)


def read_reports(spark: SparkSession, folder: str) -> DataFrame:
    """Read CSV reports with canonical column names, adding each row's position in its file as ``line_no``."""
    schema = ", ".join(
        f"{quoted(label)} {'bigint' if column.endswith(('_plan', '_actual')) else 'string'}"
        for column, label in REPORT_FILE_LABELS.items()
    )
    # With a null sentinel that never occurs in the data, unquoted empty fields read as null and quoted ones as "".
    reports_df = spark.read.csv(
        folder,
        schema,
        multiLine=True,
        nullValue="\0null\0",
        recursiveFileLookup=True,
        **_CSV_OPTIONS,
    )
    indexed_df = reports_df.select(
        "*", "_metadata.file_path", monotonically_increasing_id()
    )
    line_no = row_number().over(Window.partitionBy("file").orderBy("place"))
    return (
        indexed_df.toDF(*REPORT_FILE_LABELS, "file", "place")
        .withColumn("line_no", line_no)
        .drop("file", "place")
    )
