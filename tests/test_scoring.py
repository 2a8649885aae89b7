"""Tests for the scoring rules against hand-calculated expected values."""

from dataclasses import replace
from datetime import date, timedelta
from itertools import product

import pytest

from crewscore.model.policy import (
    DEFAULT_POLICY,
    INDICATORS,
    STANDARD_QUOTAS,
    CohortRule,
    Policy,
    Quota,
)
from crewscore.operators.scoring import score
from crewscore.plans.scorecards import HISTORY_TABLE, score_active_week, store_history
from crewscore.sources.tables import MissingWeekError
from tests.support import (
    MONDAY,
    WEEK,
    collect_dicts,
    create_df,
    make_roster_row,
    table,
    collect_sorted_tuples,
)

PEOPLE_SCHEMA = (
    "layer_num int, department string, allow_listed boolean, present_days int, "
    + ", ".join(f"{name}_actual bigint" for name in INDICATORS)
)

# Each case is (person attributes, actuals, plans, scores, total). Per-indicator values follow INDICATORS order.
CASES = {
    "a zero plan scores 0 despite activity": (
        (1, "Operation", False, 7),
        (3, 3, 2, 14, 7, 1, 1, 10),
        (4, 3, 7, 21, 7, 3, 0, 21),
        (75, 100, 29, 67, 100, 33, 0, 48),
        75,
    ),
    "a split of 2.5 rounds up": (
        (1, "cooperation", False, 5),
        (1, 1, 0, 0, 0, 0, 0, 0),
        (3, 2, 5, 15, 5, 3, 0, 15),
        (33, 50, 0, 0, 0, 0, 0, 0),
        17,
    ),
    "without findings the split is 3 to 4": (
        (1, "Operation", False, 6),
        (0, 0, 0, 0, 0, 0, 0, 0),
        (3, 3, 6, 18, 6, 3, 0, 18),
        (0, 0, 0, 0, 0, 0, 0, 0),
        0,
    ),
    "hazards only leave no inspection plan": (
        (1, "Operation", False, 7),
        (0, 7, 0, 3, 0, 0, 0, 0),
        (0, 7, 7, 21, 7, 3, 0, 21),
        (0, 100, 0, 14, 0, 0, 0, 0),
        29,
    ),
    "allow-listed safety staff split too": (
        (3, "HSE", True, 7),
        (7, 0, 7, 7, 2, 3, 3, 3),
        (7, 0, 7, 7, 2, 3, 3, 3),
        (100, 0, 100, 100, 100, 100, 100, 100),
        100,
    ),
    "other safety staff do not": (
        (3, "HSE", False, 7),
        (7, 0, 7, 7, 2, 3, 3, 3),
        (1, 1, 2, 7, 2, 3, 3, 3),
        (100, 0, 100, 100, 100, 100, 100, 100),
        80,
    ),
    "scores are capped": (
        (2, None, True, 6),
        (5, 0, 1, 12, 2, 3, 7, 3),
        (1, 1, 2, 12, 3, 3, 7, 7),
        (100, 0, 50, 100, 67, 100, 100, 43),
        73,
    ),
    "four days present are exempt": (
        (4, "Plant", False, 4),
        (2, 2, 1, 4, 2, 3, 1, 1),
        (0, 0, 0, 0, 0, 0, 0, 0),
        (0, 0, 0, 0, 0, 0, 0, 0),
        None,
    ),
    "five days present are scored": (
        (4, "Plant", False, 5),
        (1, 1, 0, 4, 1, 2, 1, 0),
        (1, 1, 2, 5, 2, 3, 1, 1),
        (100, 100, 0, 80, 50, 67, 100, 0),
        79,
    ),
}


def get_indicator_values(row: dict, suffix: str) -> tuple:
    return tuple(row[f"{indicator}_{suffix}"] for indicator in INDICATORS)


@pytest.mark.parametrize(
    ("who", "actuals", "plans", "scores", "total"), CASES.values(), ids=CASES
)
def test_score_matches_expected_values(spark, who, actuals, plans, scores, total):
    [row] = collect_dicts(score(create_df(spark, PEOPLE_SCHEMA, [who + actuals])))
    assert (
        get_indicator_values(row, "plan"),
        get_indicator_values(row, "ach"),
        row["ach_total"],
    ) == (plans, scores, total)


def test_score_invariants_hold_across_input_combinations(spark):
    combinations = product(
        range(1, 5),
        ["Operation", "HSE", None],
        [False, True],
        range(8),
        [0, 1, 9],
        [0, 2, 10**12],
    )
    for row in collect_dicts(
        score(
            create_df(
                spark,
                PEOPLE_SCHEMA,
                (combination + (1, 40, 2, 0, 3, 5) for combination in combinations),
            )
        )
    ):
        assert all(0 <= value <= 100 for value in get_indicator_values(row, "ach"))
        assert (row["ach_total"] is None) == (row["present_days"] <= 4)
        if row["basis"].endswith("split"):
            assert row["inspection_plan"] + row["hazard_plan"] == row["present_days"]


def test_all_scoring_rules_are_configurable(new_warehouse):
    policy = Policy(
        quotas={
            name: (*layer_quotas, Quota(weekly=1, daily=2))
            for name, layer_quotas in STANDARD_QUOTAS.items()
        },
        exempt_days=1,
        cohort=(CohortRule(5, "PLANT"),),
        default_split=(1, 0),
        cap=150,
        in_total=("inspection", "oak"),
    )
    oak_rows = [
        {"record_id": str(i), "person_id": "a", "week_key": WEEK} for i in range(20)
    ]
    tables = new_warehouse(
        weekly_roster=[
            make_roster_row("a", "L5", absent=5),
            make_roster_row("b", "L6"),
        ],
        oak_records=oak_rows,
    ).seed
    [row] = collect_dicts(score_active_week(tables, policy))
    assert get_indicator_values(row, "plan") == (2, 0, 2, 5, 5, 5, 5, 5)
    assert (row["oak_ach"], row["ach_total"]) == (150, 75)


@pytest.mark.parametrize(
    "mistake", [{"quotas": {}}, {"in_total": ("audit",)}, {"default_split": (0, 0)}]
)
def test_policy_is_validated_on_construction(mistake):
    with pytest.raises(ValueError):
        replace(DEFAULT_POLICY, **mistake)


def test_counts_active_week_actuals_per_roster_row(new_warehouse):
    base_record = {"person_id": " a ", "week_key": WEEK, "tool_mode": "realtime"}
    tables = new_warehouse(
        weekly_roster=[
            make_roster_row("a"),
            make_roster_row("a", block="SOUTH"),
            make_roster_row("idle"),
        ],
        findings=[
            {
                **base_record,
                "record_id": "1",
                "finding_source": "Audit",
                "subcategory": "Ppe ",
            },
            {
                **base_record,
                "record_id": "2",
                "finding_source": "Hazard",
                "week_key": "2025-W01",
            },
        ],
        coachings=[
            {**base_record, "record_id": "1"},
            {**base_record, "record_id": "2", "person_id": "stranger"},
        ],
        tbc_subcategories=[{"subcategory": "PPE"}, {"subcategory": " ppe"}],
    ).seed
    actuals = sorted(
        (row["person_id"], get_indicator_values(row, "actual"))
        for row in collect_dicts(score_active_week(tables))
    )
    assert actuals == [("a", (0, 0, 1, 0, 0, 1, 0, 1))] * 2 + [("idle", (0,) * 8)]


def test_scoring_requires_active_week(new_warehouse):
    with pytest.raises(MissingWeekError, match="slot 1"):
        score_active_week(
            new_warehouse(week_config=[{"slot": 2, "week_key": WEEK}]).seed
        )


def test_store_history_overwrites_only_requested_partition(spark, new_warehouse):
    previous_monday: date = MONDAY - timedelta(weeks=1)
    warehouse = new_warehouse(
        weekly_roster=[
            make_roster_row("a"),
            make_roster_row("a", week_start_date=previous_monday),
        ]
    )
    with warehouse.update() as txn:
        store_history(txn)
    untouched_files = (
        warehouse.snapshot()
        .read_where(HISTORY_TABLE, "week_start_date", MONDAY)
        .inputFiles()
    )

    late_arriving_rows = [
        {"record_id": week, "person_id": "a", "week_key": week}
        for week in ("2025-W01", WEEK)
    ]
    with warehouse.update() as txn:
        txn.write("coachings", table(spark, "coachings", late_arriving_rows))
        store_history(txn, mondays=[previous_monday])

    snapshot = warehouse.snapshot()
    assert collect_sorted_tuples(
        snapshot.read(HISTORY_TABLE), "week_start_date", "coaching_actual"
    ) == [(previous_monday, 1), (MONDAY, 0)]
    assert (
        snapshot.read_where(HISTORY_TABLE, "week_start_date", MONDAY).inputFiles()
        == untouched_files
    )
