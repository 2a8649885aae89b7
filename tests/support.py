"""Helpers for building small test tables and comparing results."""

import io
import zipfile
from collections import Counter
from collections.abc import Iterable, Mapping
from datetime import date, datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from crewscore.model.datasets import DATE_PARTS
from crewscore.model.schemas import DAYS, SCHEMAS, SHEET_HEADERS

AS_OF = datetime(2025, 1, 14)
MONDAY = date(2025, 1, 6)
WEEK = "2025-W02"
ACTIVE_WEEK = {"slot": 1, "week_key": WEEK, "week_start_date": MONDAY}
SHEET_HEADER = list(SHEET_HEADERS)


def create_arrow_table(schema: str, rows: Iterable[Mapping]) -> pa.Table:
    return pa.Table.from_pylist(list(rows), to_arrow_schema(StructType.fromDDL(schema)))


def table(spark: SparkSession, table_name: str, rows: Iterable[Mapping]) -> DataFrame:
    """Create a DataFrame with the table's declared schema. Columns missing from a row are null."""
    return spark.createDataFrame(
        create_arrow_table(SCHEMAS[table_name], rows), SCHEMAS[table_name]
    )


def create_df(spark: SparkSession, schema: str, rows: Iterable[tuple]) -> DataFrame:
    columns = StructType.fromDDL(schema).names
    return spark.createDataFrame(
        create_arrow_table(schema, (dict(zip(columns, row)) for row in rows)), schema
    )


def write_tables(folder: Path, **tables: Iterable[Mapping]) -> str:
    """Write all tables as Parquet. Omitted tables are empty, except ``week_config``, which holds the active week."""
    folder.mkdir(parents=True, exist_ok=True)
    tables = {"week_config": [ACTIVE_WEEK], **tables}
    for name, schema in SCHEMAS.items():
        pq.write_table(
            create_arrow_table(schema, tables.get(name, ())), folder / f"{name}.parquet"
        )
    return str(folder)


def read_rows(folder: str, table_name: str) -> list[dict]:
    return pq.read_table(f"{folder}/{table_name}.parquet").to_pylist()


def make_date_columns(*parts: int | None) -> dict:
    """Build the five date-part columns. Hour and minute default to zero."""
    return dict(zip(DATE_PARTS, (*parts, 0, 0)))


def make_roster_row(
    person_id: str, layer: str = "Layer 2", absent: int = 0, **overrides: object
) -> dict:
    """Build a roster row for the active week."""
    return {
        "week_start_date": MONDAY,
        "block": "NORTH",
        "person_id": person_id,
        "person_name": f"Name {person_id}",
        "department": "Plant",
        "layer": layer,
        **dict.fromkeys(DAYS[:absent], "OFF"),
        "source_tab": "stored",
        "updated_at": datetime(2025, 1, 10),
        **overrides,
    }


def make_export_rows(
    day: int,
    dataset: str,
    *records: Mapping,
    archive: str = "a.zip",
    member_no: int = 1,
) -> list[dict]:
    """Build one export file's rows for the given day in January 2025, inferring its columns from ``records``."""
    file_metadata = {
        "run_at": datetime(2025, 1, day, 18),
        "archive_name": f"{dataset}_{archive}",
        "member_no": member_no,
        "member_name": f"m{member_no}.csv",
        "dataset": dataset,
        "file_columns": sorted({column for record in records for column in record}),
    }
    return [
        {**file_metadata, "row_no": row_no, **record}
        for row_no, record in enumerate(records, start=1)
    ]


def tab(
    *rows: list,
    block: str = "NORTH",
    day: int = 11,
    index: int = 0,
    hidden: bool = False,
) -> list[dict]:
    """Build attendance grid rows for one tab of a workbook fetched on the given day in January 2025."""
    tab_metadata = {
        "block": block,
        "fetched_at": datetime(2025, 1, day, 18),
        "tab_index": index,
        "tab_name": f"tab {index}",
        "is_hidden": hidden,
    }
    return [
        {**tab_metadata, "row_no": row_no, "cells": cells}
        for row_no, cells in enumerate(rows, start=1)
    ]


def make_zip_archive(members: Mapping[str, bytes | str]) -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for name, content in members.items():
            archive.writestr(name, content)
    return buffer.getvalue()


def run_sql(folder: str, sql: str) -> pa.Table:
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.execute(f"CREATE VIEW {name} AS FROM '{folder}/{name}.parquet'")
        return connection.sql(sql).to_arrow_table()


def collect_dicts(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def collect_sorted_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as tuples sorted with nulls first, optionally selecting only ``columns``."""
    rows = [
        tuple(row.values())
        for row in collect_dicts(df.select(*columns) if columns else df)
    ]
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def assert_same_rows(
    actual: DataFrame, expected: DataFrame | Iterable[Mapping]
) -> None:
    """Assert that rows match on the columns of ``actual``, ignoring row order. Missing keys are treated as null."""

    def normalize(value: object) -> object:
        if isinstance(value, float):
            return f"{value:.12g}"
        return tuple(map(normalize, value)) if isinstance(value, list) else value

    def to_multiset(rows: Iterable[Mapping]) -> Counter:
        return Counter(
            tuple(normalize(row.get(column)) for column in columns) for row in rows
        )

    columns = actual.columns
    actual_counts = to_multiset(collect_dicts(actual))
    expected_counts = to_multiset(
        collect_dicts(expected) if isinstance(expected, DataFrame) else expected
    )
    unexpected = list(actual_counts - expected_counts)
    missing = list(expected_counts - actual_counts)
    assert not unexpected and not missing, (
        f"{columns}\n{len(unexpected)} surplus: {sorted(unexpected, key=str)[:3]}"
        f"\n{len(missing)} missing: {sorted(missing, key=str)[:3]}"
    )
