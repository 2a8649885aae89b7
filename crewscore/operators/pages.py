"""Render department reports as colour-coded HTML tables for viewing on a phone."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    format_string,
    lit,
    replace,
    stack,
    when,
)

from crewscore.model.labels import MEASURE_LABELS, PAGE_HEADINGS, REPORT_FILE_LABELS

LAST_PART = 2**31 - 1

_PERSON_COLUMNS = ("person_id", "person_name", "department", "layer")
_HTML_ENTITIES = {"&": "&amp;", "<": "&lt;", ">": "&gt;", "\r": "&#13;", "\n": "&#10;"}
_STYLE = (
    "body{font-family:sans-serif}h1{white-space:pre-line;text-align:center}table{border-collapse:collapse}"
    "th,td{border:1px solid #000;padding:4px 8px;text-align:center}th{color:#fff;background:#000}"
)


def render_page_parts(report: DataFrame) -> DataFrame:
    """Render each department's page as ``html`` fragments to be concatenated in ``part_no`` order.

    Part 0 is the header and part ``LAST_PART`` is the closing tag. Each report row in between is a separate
    part, so a page of any length can be written without holding it in memory.
    """
    is_first = col("rank_no") == 1
    parts = stack(
        lit(3),
        *(lit(0), when(is_first, _render_heading())),
        *(col("rank_no"), _render_table_row()),
        *(lit(LAST_PART), when(is_first, "</table>")),
    )
    return report.select("department", parts.alias("part_no", "html")).filter(
        "html IS NOT NULL"
    )


def _render_heading() -> Column:
    leading_headers = "".join(
        f'<th rowspan="2">{REPORT_FILE_LABELS[column]}</th>'
        for column in (*_PERSON_COLUMNS, "ach_total")
    )
    headings = PAGE_HEADINGS.values()
    group_headers = "".join(
        f'<th colspan="3" style="background:{colour}">{name}</th>'
        for name, colour in headings
    )
    measure_headers = "".join(
        f'<th style="background:{colour}99">{label}</th>'
        for _, colour in headings
        for label in MEASURE_LABELS.values()
    )
    template = '<!DOCTYPE html><meta charset="utf-8"><title>%1$s</title><style>%2$s</style><h1>%1$s</h1><table>%3$s'
    return format_string(
        template,
        _escape_html("title"),
        lit(_STYLE),
        lit(f"<tr>{leading_headers}{group_headers}</tr><tr>{measure_headers}</tr>"),
    )


def _render_table_row() -> Column:
    plain_cell = "<td>%s</td>"
    coloured_cell = '<td style="background:%s">%s</td>'
    template = (
        plain_cell * len(_PERSON_COLUMNS)
        + coloured_cell
        + (plain_cell * 2 + coloured_cell) * len(PAGE_HEADINGS)
    )
    measures = (
        f"{name}_{measure}"
        for name in PAGE_HEADINGS
        for measure in ("plan", "actual", "band", "ach")
    )
    return format_string(
        f"<tr>{template}</tr>",
        *map(_escape_html, _PERSON_COLUMNS),
        "total_band",
        "ach_total",
        *measures,
    )


def _escape_html(column: str) -> Column:
    text = coalesce(column, lit(""))
    return reduce(
        lambda escaped, entity: replace(escaped, *map(lit, entity)),
        _HTML_ENTITIES.items(),
        text,
    )
