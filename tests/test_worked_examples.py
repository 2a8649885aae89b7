"""Test queries on small datasets against hand-calculated expected results.

The weekly targets for a layer 2 employee with full attendance are 1 inspection, 1 hazard report, 14 oak records,
3 observations and 3 coachings. Each of the five targets contributes 20 points to the total score.
"""

from collections import Counter
from datetime import date, datetime, timedelta
from itertools import count

import pytest

from crewscore.queries.index import QUERIES
from tests.support import (
    MONDAY,
    SHEET_HEADER,
    WEEK,
    make_date_columns,
    make_export_rows,
    make_roster_row,
    tab,
    collect_sorted_tuples,
    write_tables,
)
from tests.test_against_sql import compare

RECORD_ID_COUNTER = count(1000)
RUN_11, RUN_12, RUN_13 = (datetime(2025, 1, day, 18) for day in (11, 12, 13))


@pytest.fixture
def run(spark, tmp_path):
    return lambda query_name, **tables: collect_sorted_tuples(
        QUERIES[query_name](spark, write_tables(tmp_path, **tables))
    )


def monday(weeks_ago: int) -> date:
    return MONDAY - timedelta(weeks=weeks_ago)


def fact(person_id: str | None, weeks_ago: int = 0, **columns: object) -> dict:
    return {
        "record_id": str(next(RECORD_ID_COUNTER)),
        "person_id": person_id,
        "week_key": f"{monday(weeks_ago):%G-W%V}",
        **columns,
    }


def make_facts_for_scores(*scores: tuple[str, int, int]) -> dict[str, list[dict]]:
    """Build fact rows that produce each (person_id, weeks_ago, total_score). Scores must be multiples of 20."""
    tables = {"findings": [], "observations": [], "coachings": [], "oak_records": []}
    targets = [
        ("findings", 1, "Inspeksi"),
        ("findings", 1, "Hazard"),
        ("observations", 3, ""),
        ("coachings", 3, ""),
    ]
    for person_id, weeks_ago, total_score in scores:
        for table_name, target, source in [*targets, ("oak_records", 14, "")][
            : total_score // 20
        ]:
            tables[table_name] += [
                fact(person_id, weeks_ago, finding_source=source) for _ in range(target)
            ]
    return tables


def test_scorecard_daily_progress(run):
    findings = [
        fact("a", finding_source="Inspeksi", **make_date_columns(2024, 12, 31)),
        fact("a", finding_source="Hazard", **make_date_columns(2025, 1, 8, 23, 59)),
        fact("a", finding_source="Audit", **make_date_columns(2025, 1, 12)),
    ]
    coachings = [
        fact("a", **make_date_columns(2025, 1, 13)),
        fact("a", **make_date_columns(2025, 1, 32)),
    ]
    running_totals = [(1, 20), (1, 20), (2, 40), (2, 40), (2, 40), (2, 40), (3, 40)]
    assert run(
        "scorecard_daily_progress",
        weekly_roster=[make_roster_row("a")],
        findings=findings,
        coachings=coachings,
    ) == [
        ("NORTH", "a", date(2025, 1, day), n_facts, 1, 1, total_score)
        for day, (n_facts, total_score) in enumerate(running_totals, start=6)
    ]


def test_scorecard_restatement(run):
    tables = make_facts_for_scores(("a", 1, 80), ("c", 1, 20))
    tables["findings"].append(
        fact(
            "d", finding_source="Hazard", week_key=None, **make_date_columns(2025, 1, 2)
        )
    )
    reassigned_rows = make_export_rows(
        11,
        "finding",
        {"record_id": tables["findings"][0]["record_id"], "person_id": "b"},
    )
    late_rows = make_export_rows(
        12,
        "coaching",
        *(
            {
                "record_id": person_id,
                "person_id": person_id,
                **make_date_columns(2025, 1, 1),
            }
            for person_id in "be"
        ),
    )
    roster = [
        make_roster_row(
            person_id, absent=3 * (person_id == "e"), week_start_date=monday(1)
        )
        for person_id in "abcde"
    ]
    assert run(
        "scorecard_restatement",
        weekly_roster=roster,
        export_rows=reassigned_rows + late_rows,
        **tables,
    ) == [
        (monday(1), "NORTH", "a", 80, 60, -20, True),
        (monday(1), "NORTH", "b", 0, 27, 27, False),
        (monday(1), "NORTH", "d", 0, 20, 20, False),
    ]


def test_policy_what_if(run):
    # Under the trial policy, a's three coachings score 120 and tbc adds a sixth score of 0, so the total is 420 / 6.
    roster = [
        make_roster_row("a"),
        make_roster_row("b", absent=3),
        make_roster_row("c", absent=4),
    ]
    assert run(
        "policy_what_if",
        weekly_roster=roster,
        **make_facts_for_scores(("a", 0, 80), ("b", 0, 20)),
    ) == [
        ("NORTH", "a", 80, 70, -10),
        ("NORTH", "b", None, 17, None),
        ("NORTH", "c", None, None, None),
    ]


def test_achievement_rollup(run):
    roster = [
        make_roster_row("a"),
        make_roster_row("b"),
        make_roster_row("c", "L3", absent=5),
        make_roster_row("d", department=None),
    ]
    assert run(
        "achievement_rollup",
        weekly_roster=roster,
        **make_facts_for_scores(("a", 0, 100), ("b", 0, 80)),
    ) == [
        ("department", WEEK, None, None, 1, 1, 0.0, 0, 0, 1),
        ("department", WEEK, "Plant", None, 3, 2, 90.0, 1, 1, 0),
        ("layer", WEEK, None, 2, 1, 1, 0.0, 0, 0, 1),
        ("layer", WEEK, "Plant", 2, 2, 2, 90.0, 1, 1, 0),
        ("layer", WEEK, "Plant", 3, 1, 0, None, 0, 0, 0),
        ("week", WEEK, None, None, 4, 3, 60.0, 1, 1, 1),
    ]


def test_score_trend(run):
    roster = [
        make_roster_row(
            "a", absent=7 * (weeks_ago == 1), week_start_date=monday(weeks_ago)
        )
        for weeks_ago in (4, 3, 1, 0)
    ]
    assert run(
        "score_trend",
        weekly_roster=roster,
        **make_facts_for_scores(("a", 4, 20), ("a", 3, 60), ("a", 0, 100)),
    ) == [
        (monday(4), "NORTH", "a", 20, None, None, 20.0, 1),
        (monday(3), "NORTH", "a", 60, 20, 40, 40.0, 2),
        (monday(1), "NORTH", "a", None, None, None, 40.0, 2),
        (monday(0), "NORTH", "a", 100, None, None, 80.0, 2),
    ]


def test_red_streaks(run):
    roster = [
        make_roster_row("a", week_start_date=monday(weeks_ago))
        for weeks_ago in (9, 8, 7, 6, 5, 4, 2, 1, 0)
    ]
    tables = make_facts_for_scores(
        ("a", 9, 40), ("a", 8, 20), ("a", 7, 60), ("a", 6, 80)
    )
    assert run("red_streaks", weekly_roster=roster, **tables) == [
        ("NORTH", "a", monday(9), monday(7), 3, 20),
        ("NORTH", "a", monday(2), monday(0), 3, 0),
    ]


def test_report_omissions(run):
    roster = [
        make_roster_row("a", "Staff"),
        make_roster_row("b", absent=3),
        make_roster_row("c", "L1", department="Operation"),
    ]
    roster += [
        make_roster_row("d", department=None),
        *(make_roster_row(f"e{index:02d}") for index in range(31)),
    ]
    # c's target of seven findings is all hazard reports. One report scores 14, and the other three scores are 0.
    assert run(
        "report_omissions",
        weekly_roster=roster,
        findings=[fact("c", finding_source="Hazard")],
    ) == [
        ("NORTH", "a", "Plant", "out_of_scope", None),
        ("NORTH", "b", "Plant", "exempt", None),
        ("NORTH", "c", "Operation", "no_inspection_plan", 4),
        ("NORTH", "d", None, "no_department", 0),
        ("NORTH", "e30", "Plant", "below_limit", 0),
    ]


def test_assignee_backlog(run):
    actions = [
        ("Open", None),
        ("submitted", None),
        ("Overdue", "01-Jan-2025"),
        ("Closed", "01-Jan-2020"),
    ]
    actions += [
        ("Progress", due_text)
        for due_text in (
            "13-Jan-2025",
            "13-JAN-2025",
            "14-Jan-2025",
            "3-Feb-2025",
            "soon",
        )
    ]
    findings = [
        {
            "record_id": str(record_id),
            "status": status,
            "due_text": due_text,
            "assignee": " Ana",
            "assignee_company": "Acme ",
        }
        for record_id, (status, due_text) in enumerate(actions)
    ]
    assert run(
        "assignee_backlog", findings=[*findings, {"record_id": "x", "status": "Open"}]
    ) == [
        (None, None, 1, 0, 0, 0, 0, None),
        ("Acme", "Ana", 2, 1, 2, 1, 2, "4"),
    ]


def test_finding_status_history(run):
    exports = make_export_rows(
        11,
        "finding",
        {"record_id": "1", "status": "Held"},
        {"record_id": "1.0", "status": " open"},
    )
    exports += make_export_rows(
        12,
        "finding",
        {"record_id": "1", "status": None},
        {"record_id": "3", "status": "Open"},
    )
    exports += make_export_rows(
        13,
        "finding",
        {"record_id": "1", "photo": "p"},
        {"record_id": "4", "photo": "p"},
    )
    findings = [
        {"record_id": "1", "status": "Open"},
        {"record_id": "2", "status": "Closed"},
    ]
    assert run("finding_status_history", findings=findings, export_rows=exports) == [
        ("1", 1, "OPEN", None, RUN_12),
        ("1", 2, None, RUN_12, None),
        ("2", 1, "CLOSED", None, None),
        ("3", 1, "OPEN", RUN_12, None),
    ]


def test_roster_stale_people(run):
    grid = tab(SHEET_HEADER, ["a"], ["c", "", "Cia"]) + tab(SHEET_HEADER, ["a"], day=12)
    grid += tab(SHEET_HEADER, ["b"], block="SOUTH") + tab(
        SHEET_HEADER[:3], ["x"], block="WEST"
    )
    roster = [
        make_roster_row("a"),
        make_roster_row("b"),
        make_roster_row("d", block="WEST"),
        make_roster_row("e", week_start_date=monday(1)),
    ]
    assert run("roster_stale_people", attendance_grid=grid, weekly_roster=roster) == [
        (MONDAY, "NORTH", "b", "Name b", datetime(2025, 1, 10), RUN_12),
        (MONDAY, "NORTH", "c", "Cia", RUN_11, RUN_12),
    ]


def test_roster_week_changes(run):
    roster = [
        make_roster_row(person_id, week_start_date=monday(1)) for person_id in "abc"
    ] + [make_roster_row("x", week_start_date=monday(3))]
    roster += [
        make_roster_row("a"),
        make_roster_row("b", department=None),
        make_roster_row("d", "L1"),
        make_roster_row("c", block="SOUTH"),
    ]
    assert run("roster_week_changes", weekly_roster=roster) == [
        (MONDAY, "NORTH", "b", "changed", "Plant", None, "Layer 2", "Layer 2"),
        (MONDAY, "NORTH", "c", "left", "Plant", None, "Layer 2", None),
        (MONDAY, "NORTH", "d", "joined", None, "Plant", None, "L1"),
    ]


def test_uncredited_activity(run):
    facts = [
        *map(fact, [" 7 ", "7.0", "7.0", "8", "9", " ", None]),
        fact("7", 1),
        fact("7", week_key=None),
    ]
    assert run(
        "uncredited_activity",
        oak_records=facts,
        weekly_roster=[make_roster_row("7"), make_roster_row("8", "Staff")],
    ) == [
        ("oak", None, "7", "no_week", 1),
        ("oak", "2025-W01", "7", "not_on_roster", 1),
        ("oak", WEEK, None, "no_person", 1),
        ("oak", WEEK, "", "no_person", 1),
        ("oak", WEEK, "7.0", "dirty_id", 2),
        ("oak", WEEK, "8", "out_of_scope", 1),
        ("oak", WEEK, "9", "not_on_roster", 1),
    ]


def test_stream_late_arrivals(run):
    event_times = {
        "1": (12, 18, 0),
        "2": (12, 17, 59),
        "3": (13, 19, 0),
        "4": (32, 0, 0),
        "5": (1, 0, 0),
        "6": (1, 0, 0),
    }
    exports = make_export_rows(
        13,
        "oak",
        *(
            {"record_id": record_id, **make_date_columns(2025, 1, *event_time)}
            for record_id, event_time in event_times.items()
        ),
    )
    exports += make_export_rows(
        11, "oak", {"record_id": "6", **make_date_columns(2025, 1, 11, 17)}
    )
    assert run(
        "stream_late_arrivals", export_rows=exports, oak_records=[{"record_id": "5"}]
    ) == [
        ("oak", None, 1, 0, 0, None),
        ("oak", WEEK, 3, 1, 2, 86_460),
        ("oak", "2025-W03", 1, 0, 0, -3600),
    ]


def test_filing_rhythm(run):
    oak_records = [
        fact(" a", **make_date_columns(2025, 1, day, hour))
        for day, hour in [(6, 1), (12, 1), (12, 2), (32, 0)]
    ]
    coachings = [
        fact("a", **make_date_columns(2025, 1, 12)),
        fact("", **make_date_columns(2025, 1, 12)),
    ]
    assert [
        row[:5]
        for row in run("filing_rhythm", oak_records=oak_records, coachings=coachings)
    ] == [(WEEK, "a", 4, 2, 3)]


def test_repeated_submissions(run):
    def make_submission(
        record_id: object, person_id: str = "a", **columns: object
    ) -> dict:
        return {
            "record_id": str(record_id),
            "person_id": person_id,
            **make_date_columns(2025, 1, 7, 8, 30),
            **columns,
        }

    findings = [
        make_submission(record_id, description="loose rock") for record_id in (1, 2, 3)
    ]
    findings += [
        make_submission(4, description="loose rock", photo="other"),
        make_submission(5),
        make_submission(6),
        make_submission(7, description="spill"),
    ]
    oak_records = [
        make_submission(1),
        make_submission(2, " a"),
        make_submission(3, tool_mode="Real Time"),
        *(make_submission(record_id, "shared") for record_id in range(10, 31)),
    ]
    event_time = datetime(2025, 1, 7, 8, 30)
    assert run(
        "repeated_submissions",
        findings=findings,
        oak_records=oak_records,
        coachings=[make_submission(9)],
    ) == [
        ("finding", "2", "1", "a", event_time, 3, "same_text"),
        ("finding", "3", "1", "a", event_time, 3, "same_text"),
        *(
            (
                "oak",
                str(record_id),
                "10",
                "shared",
                event_time,
                21,
                "same_fields_busy_day",
            )
            for record_id in range(11, 20)
        ),
        ("oak", "2", "1", "a", event_time, 2, "same_fields"),
        *(
            (
                "oak",
                str(record_id),
                "10",
                "shared",
                event_time,
                21,
                "same_fields_busy_day",
            )
            for record_id in range(20, 31)
        ),
    ]


def test_repeated_submissions_returns_all_duplicates_regardless_of_group_size(
    spark, tmp_path
):
    group_size_by_day = {7: 20, 8: 21, 9: 1000}
    oak_records = [
        fact("a", **make_date_columns(2025, 1, day))
        for day, group_size in group_size_by_day.items()
        for _ in range(group_size)
    ]
    coachings = [fact("a", **make_date_columns(2025, 1, 9)) for _ in range(2)]
    data_dir = write_tables(tmp_path, oak_records=oak_records, coachings=coachings)
    assert Counter(
        collect_sorted_tuples(
            QUERIES["repeated_submissions"](spark, data_dir),
            "dataset",
            "n_records",
            "evidence",
        )
    ) == {
        ("coaching", 2, "same_fields"): 1,
        ("oak", 20, "same_fields"): 19,
        ("oak", 21, "same_fields_busy_day"): 20,
        ("oak", 1000, "same_fields_busy_day"): 999,
    }
    compare(spark, data_dir, "repeated_submissions")
