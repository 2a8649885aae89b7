"""Parse manually maintained attendance spreadsheets into clean rows.

The grid has one row per sheet row. Each workbook is first aggregated to a single row holding its
current tab and that tab's header, and the sheet rows are then joined to it. No step needs a whole
workbook in one task.
"""

from collections.abc import Mapping
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_except,
    array_join,
    col,
    count,
    count_if,
    explode,
    expr,
    get,
    greatest,
    isnull,
    lit,
    max_by,
    size,
    struct,
    transform,
    upper,
    when,
)

from crewscore.functions.delimited import find_column_index
from crewscore.functions.text import clean_cells, strip
from crewscore.model.schemas import HEADER_MARKER, SHEET_HEADERS
from crewscore.operators.joins import spread_join
from crewscore.operators.ranking import dedup_keep_last

WORKBOOK_KEYS = ("block", "fetched_at")
TAB_KEYS = (*WORKBOOK_KEYS, "tab_index")

# A tab needs at least a header and one more row.
MIN_TAB_ROWS = 2
REJECTED_STATUSES = ("no_header", "missing_columns")


def latest_visible_tab(grid: DataFrame, **tab_measures: Column) -> DataFrame:
    """Select each workbook's rightmost visible tab, or its rightmost tab if all are hidden.

    Keyword arguments add aggregates over the rows of that tab.
    """
    measures = {"n_rows": count("*"), **tab_measures}
    tabs = grid.groupBy(*TAB_KEYS, "tab_name", "is_hidden").agg(
        *(value.alias(name) for name, value in measures.items())
    )
    tab = struct("tab_index", "tab_name", "is_hidden", *measures)
    latest_tabs = tabs.groupBy(*WORKBOOK_KEYS).agg(
        max_by(tab, expr("struct(NOT is_hidden, tab_index)")).alias("tab"),
        expr("int(count(*)) AS n_tabs"),
    )
    return latest_tabs.select(*WORKBOOK_KEYS, "tab.*", "n_tabs")


def grid_range_scan(grid: DataFrame, max_rows: int, max_columns: int) -> DataFrame:
    """Return the top-left range of each workbook's current tab, with counts of truncated cells and rows."""
    in_range = col("row_no") <= max_rows
    tabs = latest_visible_tab(grid, n_rows_cut=count_if(~in_range))
    tabs = tabs.filter(expr("n_rows - n_rows_cut") >= MIN_TAB_ROWS).select(
        *TAB_KEYS, "n_rows_cut"
    )
    return spread_join(grid.filter(in_range), tabs, TAB_KEYS, ["row_no"]).select(
        *WORKBOOK_KEYS,
        "row_no",
        F.slice("cells", 1, max_columns).alias("cells"),
        greatest(size("cells") - max_columns, lit(0)).alias("n_cells_cut"),
        "n_rows_cut",
    )


def _header_names(cells: Column | str) -> Column:
    return transform(cells, lambda cell: upper(strip(cell)))


@cache
def _first_header_row() -> Column:
    # A substring check on the concatenated row avoids per-cell normalization for nearly all rows.
    contains_marker = upper(array_join("cells", " ")).contains(HEADER_MARKER)
    is_header = contains_marker & array_contains(_header_names("cells"), HEADER_MARKER)
    return F.min(when(is_header, struct("row_no", "cells")))


def validate_workbooks(grid: DataFrame) -> DataFrame:
    """Validate each workbook's current tab, returning its ``header``, ``missing`` required headers and ``status``.

    The status is ``empty``, ``no_header``, ``missing_columns`` or ``ok``. An empty tab does not fall back to
    an earlier one, which would contain an earlier week's data.
    """
    tabs = latest_visible_tab(grid, found=_first_header_row())
    tabs = tabs.withColumn("found", when(col("n_rows") >= MIN_TAB_ROWS, col("found")))
    tabs = tabs.withColumns(
        {"header_row_no": col("found.row_no"), "header": _header_names("found.cells")}
    )
    tabs = tabs.withColumn(
        "missing", array_join(array_except(lit(list(SHEET_HEADERS)), "header"), ",")
    )
    status = (
        when(col("n_rows") < MIN_TAB_ROWS, "empty")
        .when(isnull("header_row_no"), "no_header")
        .when(col("missing") != "", "missing_columns")
        .otherwise("ok")
    )
    return tabs.select(
        *TAB_KEYS,
        "tab_name",
        status.alias("status"),
        "header_row_no",
        "missing",
        "header",
    )


def rejected_workbooks(checks: DataFrame) -> DataFrame:
    """Return workbooks that need a manual fix. Empty ones are excluded, as they are just not filled in yet."""
    return checks.filter(col("status").isin(*REJECTED_STATUSES)).select(
        *WORKBOOK_KEYS, "tab_name", "status", "missing"
    )


def parse_sheet_rows(
    grid: DataFrame, checks: DataFrame, headers: Mapping[str, str] = SHEET_HEADERS
) -> DataFrame:
    """Parse valid workbooks into cleaned columns mapped by ``headers``, dropping rows without a ``person_id``."""
    indexes = transform(
        lit(list(headers)), lambda name: find_column_index("header", name)
    )
    layouts = checks.filter("status = 'ok'").select(
        *TAB_KEYS, "tab_name", "header_row_no", indexes.alias("indexes")
    )
    rows = spread_join(
        grid.select(*TAB_KEYS, "row_no", "cells"), layouts, TAB_KEYS, ["row_no"]
    ).filter("row_no > header_row_no")
    # The generator blocks predicate pushdown, so the filter below does not clean the cells a second time.
    cleaned = rows.select("*", explode(array(_cleaned_cells())).alias("cleaned"))
    cell_columns = (
        f"cleaned[{index}] AS {column}" for index, column in enumerate(headers.values())
    )
    return cleaned.selectExpr(
        *WORKBOOK_KEYS, "tab_name", "row_no", *cell_columns
    ).filter("person_id IS NOT NULL")


def get_latest_person_rows(
    grid: DataFrame, headers: Mapping[str, str] = SHEET_HEADERS
) -> DataFrame:
    """Return the last row for each person in each valid workbook."""
    return dedup_keep_last(
        parse_sheet_rows(grid, validate_workbooks(grid), headers),
        [*WORKBOOK_KEYS, "person_id"],
        ["row_no"],
    )


@cache
def _cleaned_cells() -> Column:
    return clean_cells(transform("indexes", lambda index: get("cells", index)))
