"""Tests for CSV and HTML reports and the sort order of the overdue list."""

import csv
from datetime import datetime, timedelta
from html.parser import HTMLParser
from pathlib import Path

import pytest

from crewscore.model.labels import REPORT_FILE_LABELS
from crewscore.model.policy import OverdueRule
from crewscore.operators.corrective import overdue_actions
from crewscore.plans.publishing import Outbox
from crewscore.queries.reporting import department_report
from tests.support import (
    AS_OF,
    collect_dicts,
    make_roster_row,
    table,
    collect_sorted_tuples,
    write_tables,
)


class ParsedPage(HTMLParser):
    """Title text, data cell text and cell background colours extracted from an HTML report."""

    def __init__(self, html: str):
        super().__init__()
        self.texts = []
        self.colours = []
        self.is_reading = False
        self.feed(html)

    def handle_starttag(self, tag, attrs):
        self.is_reading = tag in ("h1", "td")
        if self.is_reading:
            self.texts.append("")
            self.colours += [style.removeprefix("background:") for _, style in attrs]

    def handle_endtag(self, tag):
        self.is_reading = False

    def handle_data(self, data):
        if self.is_reading:
            self.texts[-1] += data


def get_single_file(folder: str) -> Path:
    [part_file] = Path(folder.removeprefix("file:")).glob("part-*")
    return part_file


def test_writes_csv_and_html_report_per_department(spark, odd_dir, tmp_path):
    report_df = department_report(spark, odd_dir).replace(
        "Ana", "<td>A&amp;a", "person_name"
    )
    outbox = Outbox.create(spark, tmp_path, AS_OF)
    outbox.fill(
        report_df,
        table(
            spark, "report_recipients", [{"recipient_no": 1, "recipient": "foremen"}]
        ),
        AS_OF,
    )

    rows = collect_dicts(report_df.orderBy("rank_no"))
    manifest = collect_dicts(outbox.read_manifest())
    assert sorted(message["department"] for message in manifest) == sorted(
        {row["department"] for row in rows}
    )
    for message in manifest:
        department_rows = [
            row for row in rows if row["department"] == message["department"]
        ]
        cells = [
            [
                "" if row[column] is None else str(row[column])
                for column in REPORT_FILE_LABELS
            ]
            for row in department_rows
        ]
        with get_single_file(message["report_folder"]).open(
            encoding="utf-8", newline=""
        ) as file:
            assert list(csv.reader(file)) == [list(REPORT_FILE_LABELS.values()), *cells]
        html = get_single_file(message["page_folder"]).read_text(encoding="utf-8")
        assert html.endswith("</table>\n")
        assert ParsedPage(html).texts == [
            department_rows[0]["title"],
            *(cell for row in cells for cell in row),
        ]
        assert ParsedPage(html).colours == [
            value
            for row in department_rows
            for name, value in row.items()
            if name.endswith("_band")
        ]


def test_outbox_excludes_reports_from_previous_runs(spark, tmp_path):
    for department in ("Closed down", "Plant"):
        tables_dir = write_tables(
            tmp_path / department,
            weekly_roster=[make_roster_row("007", department=department)],
        )
        outbox = Outbox.create(spark, tmp_path / "output", AS_OF)
        outbox.write_reports(department_report(spark, tables_dir))
        assert collect_sorted_tuples(
            outbox.read_reports(), "department", "person_id"
        ) == [(department, "007")]


def test_report_sorts_by_layer_before_score(spark, tmp_path):
    roster = [
        *(make_roster_row(f"{i:02d}", "Layer 1") for i in range(30)),
        make_roster_row("keen", "Layer 2"),
    ]
    coachings = [{"record_id": "1", "person_id": "keen", "week_key": "2025-W02"}]
    report_df = department_report(
        spark, write_tables(tmp_path, weekly_roster=roster, coachings=coachings)
    )
    assert collect_sorted_tuples(report_df, "rank_no", "person_id") == [
        (i + 1, f"{i:02d}") for i in range(30)
    ]


@pytest.mark.parametrize(
    ("days", "listed"), [(20, ["late", "19 days", "marked"]), (0, ["late", "marked"])]
)
def test_overdue_list_is_sorted_and_horizon_is_exclusive(spark, days, listed):
    due_dates = {
        "20 days": "30-Jan-2024",
        "19 days": "29-Jan-2024",
        "late": "09-Jan-2024",
        "blank": " ",
    }
    findings = [
        {"record_id": key, "status": "Progress", "due_text": due_text}
        for key, due_text in due_dates.items()
    ]
    findings.insert(
        0, {"record_id": "marked", "status": "Overdue", "due_text": "01-Jan-2020"}
    )
    findings = table(
        spark,
        "findings",
        [{**finding, "assignee_company": "Acme"} for finding in findings],
    )
    overdue_df = overdue_actions(
        findings, OverdueRule("Acme", timedelta(days)), datetime(2024, 1, 10)
    )
    assert [row.record_id for row in overdue_df.collect()] == listed
