"""Build ranked, formatted department reports and their delivery manifest from the scorecard."""

from collections.abc import Mapping
from datetime import datetime
from functools import lru_cache

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    asc,
    asc_nulls_last,
    col,
    count,
    desc_nulls_last,
    explode,
    inline,
    isnotnull,
    isnull,
    least,
    lit,
    sequence,
    struct,
    when,
)

from crewscore.functions.display import (
    achievement_band,
    format_percent,
    format_score,
    parse_percent,
    report_caption,
    report_slug,
    report_title,
)
from crewscore.functions.text import quoted
from crewscore.model.policy import (
    DEFAULT_BANDS,
    DEFAULT_POLICY,
    DEFAULT_STYLE,
    INDICATORS,
    ScoreBands,
    Policy,
    ReportStyle,
)
from crewscore.operators.joins import collect_if_small, spread_join
from crewscore.operators.ranking import add_row_numbers, top_n_per_group
from crewscore.operators.scoring import is_layer_in_scope


def apply_display_labels(df: DataFrame, labels: Mapping[str, str]) -> DataFrame:
    """Select, order and rename columns for display."""
    return df.selectExpr(
        *(f"{quoted(column)} AS {quoted(label)}" for column, label in labels.items())
    )


def filter_reportable_rows(scorecard: DataFrame) -> DataFrame:
    """Keep rows with an inspection plan. Special cohort members who filed only hazards have none."""
    return scorecard.filter("inspection_plan > 0")


def leaderboard_order() -> list[Column]:
    """Return the leaderboard sort order: layer before score, so front-line staff rank first."""
    tie_breakers = map(asc_nulls_last, ("person_name", "person_id", "block"))
    return [asc("layer_num"), desc_nulls_last("ach_total"), *tie_breakers]


def department_top_n(scorecard: DataFrame, n: int) -> DataFrame:
    """Return the top ``n`` reportable rows per department, with their ``rank_no``. An ``n`` of 0 keeps all."""
    department_rows = filter_reportable_rows(scorecard).filter("department IS NOT NULL")
    return top_n_per_group(
        department_rows, ["department"], leaderboard_order(), n, "rank_no"
    )


def department_report(
    scorecard: DataFrame, as_of: datetime, style: ReportStyle = DEFAULT_STYLE
) -> DataFrame:
    """Return each department's top rows with the report title, percentage scores and colour bands."""
    return department_top_n(scorecard, style.row_limit).select(
        "department",
        col("rank_no").cast("int"),
        report_title("department", as_of, style.prefix).alias("title"),
        "person_id",
        "person_name",
        "layer",
        *_display_metric_columns(style.bands),
        "block",
    )


@lru_cache
def _display_metric_columns(bands: ScoreBands) -> list[Column | str]:
    def format_with_band(score_column: str, band_column: str) -> list[Column]:
        value = col(score_column)
        return [
            format_score(value).alias(score_column),
            achievement_band(value, bands).alias(band_column),
        ]

    columns = format_with_band("ach_total", "total_band")
    for name in INDICATORS:
        columns += [
            f"{name}_plan",
            f"{name}_actual",
            *format_with_band(f"{name}_ach", f"{name}_band"),
        ]
    return columns


def report_departments(
    scorecard: DataFrame, style: ReportStyle = DEFAULT_STYLE
) -> DataFrame:
    """List the departments that get a report, numbered by name, with reportable and displayed row counts."""
    department_rows = filter_reportable_rows(scorecard).filter("department IS NOT NULL")
    counts = department_rows.groupBy("department").agg(count("*").alias("n_reportable"))
    n_shown = least("n_reportable", lit(style.row_limit or None))
    return add_row_numbers(counts, ["department"], department_no=[]).select(
        "department",
        col("department_no").cast("int"),
        "n_reportable",
        n_shown.alias("n_shown"),
    )


def full_leaderboard(scorecard: DataFrame) -> DataFrame:
    """Rank every reportable row across the company and within its department."""
    rows = filter_reportable_rows(scorecard).select(
        "block", "person_id", "person_name", "department", "layer_num", "ach_total"
    )
    ranked = add_row_numbers(
        rows, leaderboard_order(), overall_no=[], department_rank=["department"]
    )
    return ranked.withColumn(
        "department_rank", when(isnotnull("department"), col("department_rank"))
    )


def report_omissions(
    scored_roster: DataFrame,
    policy: Policy = DEFAULT_POLICY,
    style: ReportStyle = DEFAULT_STYLE,
) -> DataFrame:
    """List rows omitted from reports and why. ``scored_roster`` is a week's scorecard including all layers."""
    in_scope = is_layer_in_scope(policy)
    reported_keys = department_top_n(
        scored_roster.filter(in_scope), style.row_limit
    ).select("block", "person_id")
    reason = (
        when(~in_scope, "out_of_scope")
        .when(col("basis") == "exempt", "exempt")
        .when(col("inspection_plan") == 0, "no_inspection_plan")
        .when(isnull("department"), "no_department")
        .otherwise("below_limit")
    )
    return scored_roster.join(
        reported_keys, ["block", "person_id"], "left_anti"
    ).select(
        "block",
        "person_id",
        "department",
        reason.alias("reason"),
        when(in_scope, col("ach_total")).alias("ach_total"),
    )


def delivery_manifest(
    report: DataFrame,
    recipients: DataFrame,
    as_of: datetime,
    style: ReportStyle = DEFAULT_STYLE,
) -> DataFrame:
    """Build one message per recipient and department. The send order is shared, so it is computed once."""
    departments = report.select("department").distinct()
    named_reports = departments.withColumn(
        "report_name", report_slug("department", style.prefix)
    )
    ordered_reports = add_row_numbers(
        named_reports, ["report_name", "department"], send_no=[]
    )
    return _assign_recipients(
        ordered_reports, recipients.select("recipient_no", "recipient")
    ).select(
        col("recipient_no").cast("bigint"),
        "department",
        "recipient",
        col("send_no").cast("int"),
        "report_name",
        report_caption("department", as_of, style.prefix).alias("caption"),
    )


def _assign_recipients(reports: DataFrame, recipients: DataFrame) -> DataFrame:
    """Pair every report with every recipient. Inline a small recipient list; otherwise join on row number."""
    collected_recipients = collect_if_small(recipients)
    if collected_recipients:
        addresses = array(
            *(struct(*map(lit, recipient)) for recipient in collected_recipients)
        )
        return reports.select("*", inline(addresses).alias(*recipients.columns))
    numbered_recipients = add_row_numbers(recipients, ["recipient_no"], seat=[])
    copies = reports.withColumn(
        "seat", explode(sequence(lit(1), lit(max(numbered_recipients.count(), 1))))
    )
    return spread_join(copies, numbered_recipients, ["seat"], ["department"])


def band_percentages(
    cells: DataFrame, text_column: str, bands: ScoreBands = DEFAULT_BANDS
) -> DataFrame:
    """Parse manually entered percentages into ``pct`` and add the report-style ``pct_text`` and ``band``."""
    pct = col("pct")
    parsed = cells.withColumn("pct", parse_percent(text_column))
    return parsed.withColumns(
        {"pct_text": format_percent(pct), "band": achievement_band(pct, bands)}
    )
