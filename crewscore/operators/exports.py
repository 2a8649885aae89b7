"""Validation, lineage and reconciliation of export rows.

Each export row carries its position in the feed (``LOAD_ORDER``) and its source file's columns (``file_columns``).
"""

from collections.abc import Sequence
from datetime import datetime
from functools import cache, reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    col,
    concat_ws,
    count,
    expr,
    isnull,
    struct,
    upper,
    when,
)

from crewscore.folders import Folder, materialize_parquet
from crewscore.functions.dates import batch_id_of
from crewscore.functions.text import canonical_key
from crewscore.model.datasets import DATA_COLUMNS, DATASETS, FACT_KEY, KEY, Dataset
from crewscore.operators.joins import semi_join_keys

LOAD_ORDER = ("run_at", "archive_name", "member_no", "row_no")
FILE_KEY = LOAD_ORDER[:3]
ORIGIN_COLUMNS = (*LOAD_ORDER, "member_name")
LINEAGE_COLUMNS = ("batch_id", "source_file", "loaded_at")

# Grouping key for unioned facts. The high-cardinality column leads because sorts compare a prefix of the first column.
RECORD_KEY = (KEY, "dataset")


@cache
def _clean_key() -> Column:
    return canonical_key(col(KEY))


@cache
def _validation_verdict() -> Column:
    role = upper("observer_role")
    dataset = col("dataset")
    role_mismatches = (
        (dataset == d.name) & ~role.eqNullSafe(d.required_role)
        for d in DATASETS
        if d.required_role
    )
    has_wrong_role = reduce(or_, role_mismatches) & array_contains(
        "file_columns", "observer_role"
    )
    return (
        when(has_wrong_role, "wrong_role")
        .when(isnull(KEY), "blank_key")
        .otherwise("kept")
    )


def validate_rows(rows: DataFrame) -> DataFrame:
    """Normalize each row's key and add a ``verdict`` column: ``wrong_role``, ``blank_key`` or ``kept``.

    The role is checked only in files that have the column, and is upper-cased but not trimmed.
    """
    return rows.withColumn(KEY, _clean_key()).withColumn(
        "verdict", _validation_verdict()
    )


def filter_valid_rows(rows: DataFrame) -> DataFrame:
    """Return the rows that pass validation, with normalized keys."""
    return validate_rows(rows).filter("verdict = 'kept'").drop("verdict")


def filter_by_dataset(rows: DataFrame, dataset: Dataset) -> DataFrame:
    """Return the rows that belong to ``dataset``."""
    return rows.filter(f"dataset = '{dataset.name}'")


def select_data_columns(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Select the given data columns plus the columns required for validation and ordering."""
    required_columns = (
        *LOAD_ORDER,
        "member_name",
        *FACT_KEY,
        "file_columns",
        "observer_role",
        *columns,
    )
    return rows.select(*dict.fromkeys(required_columns))


def collect_run_times(rows: DataFrame) -> list[datetime]:
    """Collect the distinct run timestamps, oldest first. There is roughly one per day."""
    return sorted(row.run_at for row in rows.select("run_at").distinct().collect())


def source_file(archive_name: Column | str, member_name: Column | str) -> Column:
    """Build the ``archive::member`` identifier of an archive member."""
    return concat_ws("::", archive_name, member_name).alias("source_file")


def build_lineage_columns(origin: Column) -> list[Column]:
    """Build the ``LINEAGE_COLUMNS`` from a struct containing an export row's ``ORIGIN_COLUMNS``."""
    batch_id = batch_id_of(origin["run_at"]).alias("batch_id")
    return [
        batch_id,
        source_file(origin["archive_name"], origin["member_name"]),
        origin["run_at"].alias("loaded_at"),
    ]


def get_latest_records(rows: DataFrame) -> DataFrame:
    """Return the entire latest row for each record, with its lineage and version count."""
    latest = F.max(struct(*ORIGIN_COLUMNS, *DATA_COLUMNS))
    records = rows.groupBy(*RECORD_KEY).agg(
        latest.alias("last"), count("*").alias("n_versions")
    )
    value_columns = (f"last.{name}" for name in DATA_COLUMNS)
    return records.select(
        *FACT_KEY, *build_lineage_columns(col("last")), "n_versions", *value_columns
    )


def reconcile(rows: DataFrame, facts: DataFrame) -> DataFrame:
    """Count each file's rows by outcome: rejected, duplicated within the file, inserted or updated."""
    validated = validate_rows(rows).withColumn(
        KEY, expr(f"IF(verdict = 'kept', {KEY}, NULL)")
    )
    per_key = validated.groupBy(*FILE_KEY, *FACT_KEY, "verdict").agg(
        count("*").alias("n")
    )
    per_key = materialize_parquet(per_key, Folder.scratch(rows.sparkSession, "keys"))
    per_file = per_key.groupBy(*FILE_KEY).agg(
        expr("sum(n) AS n_read"),
        expr("sum(IF(verdict = 'wrong_role', n, 0)) AS n_wrong_role"),
        expr("sum(IF(verdict = 'blank_key', n, 0)) AS n_blank_key"),
        expr("sum(IF(verdict = 'kept', n - 1, 0)) AS n_repeated"),
        expr("count_if(verdict = 'kept') AS n_applied"),
    )
    valid_keys = per_key.filter("verdict = 'kept'")
    first_seen = valid_keys.groupBy(*RECORD_KEY).agg(
        F.min(struct(*FILE_KEY)).alias("file")
    )
    new_keys = first_seen.join(
        semi_join_keys(facts, valid_keys.select(*RECORD_KEY)),
        list(RECORD_KEY),
        "left_anti",
    )
    insert_counts = (
        new_keys.select("file.*").groupBy(*FILE_KEY).agg(count("*").alias("n_inserted"))
    )
    counts = per_file.join(insert_counts, list(FILE_KEY), "left").fillna(
        {"n_inserted": 0}
    )
    return counts.withColumn("n_updated", expr("n_applied - n_inserted")).drop(
        "n_applied"
    )
