"""Validate archive-reading queries against a row-by-row reference loader, since SQL cannot open archives."""

from collections import Counter, defaultdict
from datetime import date

import pytest

from crewscore.model.datasets import DATASETS
from crewscore.model.schemas import SCHEMAS
from crewscore.queries import (
    archives,
    attendance_sql,
    daily,
    findings_sql,
    reporting_sql,
    scoring_sql,
    streams,
)
from crewscore.queries.shared_sql import FACTS_CTE
from tests import plain_loader
from tests.support import (
    MONDAY,
    WEEK,
    assert_same_rows,
    read_rows,
    run_sql,
    write_tables,
)

ENRICHED_FACTS = f"""
WITH {FACTS_CTE} FROM facts LEFT JOIN (
    SELECT 'finding' AS dataset, record_id, tbc, open_age_s, due_gap_s FROM ({findings_sql.REFRESH_FINDING_ENRICHMENT})
) USING (dataset, record_id)
"""
RANKED_SCORECARD = f"""
FROM ({scoring_sql.WEEKLY_SCORECARD}) LEFT JOIN (
    SELECT block, person_id, department_rank AS rank_no FROM ({reporting_sql.FULL_LEADERBOARD}) WHERE rank_no <= 30
) USING (block, person_id)
"""


def build_expected_tables(folder: str) -> dict[str, list[dict]]:
    roster = run_sql(folder, attendance_sql.LOAD_ROSTER).to_pylist()
    return {**plain_loader.load_facts(folder), "weekly_roster": roster}


@pytest.mark.parametrize(
    ("query", "expected"),
    [
        (archives.archive_inventory, plain_loader.archives),
        (archives.archive_members, plain_loader.members),
        (archives.csv_dialects, plain_loader.members),
        (archives.csv_records, plain_loader.records),
    ],
)
def test_archive_queries_match_reference_loader(spark, any_dir, query, expected):
    assert_same_rows(query(spark, any_dir), expected(any_dir))


def test_export_header_drift(spark, any_dir):
    members = list(plain_loader.members(any_dir))
    member_counts = Counter(member["dataset"] for member in members)
    archives_by_header = defaultdict(list)
    for member in members:
        for header_name in set(member["header"]):
            archives_by_header[member["dataset"], header_name].append(
                member["archive_name"]
            )
    expected = (
        {
            "dataset": dataset,
            "header_name": header_name,
            "is_known": header_name in plain_loader.DATASETS_BY_NAME[dataset].headers,
            "n_with": len(archive_names),
            "n_without": member_counts[dataset] - len(archive_names),
            "first_archive": min(archive_names),
            "last_archive": max(archive_names),
        }
        for (dataset, header_name), archive_names in archives_by_header.items()
    )
    assert_same_rows(archives.export_header_drift(spark, any_dir), expected)


def test_undeclared_export_values(spark, any_dir):
    facts = plain_loader.load_facts(any_dir)
    expected = (
        {
            "dataset": dataset.name,
            "record_id": fact["record_id"],
            "header_name": header,
            "value": value,
        }
        for dataset in DATASETS
        for fact in facts[dataset.table]
        for header, value in fact.get("extras", {}).items()
    )
    assert_same_rows(archives.undeclared_export_values(spark, any_dir), expected)


@pytest.mark.parametrize(("query", "in_turn"), [(streams.stream_drop_folder, True)])
def test_drop_folder_ingestion_matches_reference_loader(
    spark, any_dir, tmp_path, query, in_turn
):
    facts = plain_loader.load_facts(any_dir, week_after_each_archive=in_turn)
    loaded_dir = write_tables(
        tmp_path, **facts, tbc_subcategories=read_rows(any_dir, "tbc_subcategories")
    )
    assert_same_rows(
        query(spark, any_dir), run_sql(loaded_dir, ENRICHED_FACTS).to_pylist()
    )


def test_daily_run(spark, any_dir, tmp_path):
    input_tables = {name: read_rows(any_dir, name) for name in SCHEMAS}
    merged_dir = write_tables(
        tmp_path, **{**input_tables, **build_expected_tables(any_dir)}
    )
    assert_same_rows(
        daily.daily_run(spark, any_dir),
        run_sql(merged_dir, RANKED_SCORECARD).to_pylist(),
    )


def test_catalog_views(spark, odd_dir, tmp_path):
    input_tables = {name: read_rows(odd_dir, name) for name in SCHEMAS}
    merged_dir = write_tables(
        tmp_path, **{**input_tables, **build_expected_tables(odd_dir)}
    )
    views_sql = f"""
        SELECT 'scorecard' AS view_name, block, person_id AS row_id, department, ach_total
        FROM ({scoring_sql.WEEKLY_SCORECARD}) UNION ALL BY NAME
        SELECT 'overdue' AS view_name, record_id AS row_id, status, due_gap_s FROM ({findings_sql.OVERDUE_ACTIONS})"""
    stages = {
        "before_run": run_sql(odd_dir, views_sql),
        "after_run": run_sql(merged_dir, views_sql),
    }
    expected = [
        {"stage": stage, **row}
        for stage, rows in stages.items()
        for row in rows.to_pylist()
    ]
    assert_same_rows(daily.catalog_views(spark, odd_dir), expected)


def test_close_week(spark, small_dir, tmp_path):
    merged_tables = {
        **{name: read_rows(small_dir, name) for name in SCHEMAS},
        **build_expected_tables(small_dir),
    }
    next_week = [
        {"slot": 1, "week_key": "2025-W03", "week_start_date": date(2025, 1, 13)}
    ]
    expected = [
        {"phase": phase, **row}
        for phase, tables in {
            "closed": merged_tables,
            "active": {**merged_tables, "week_config": next_week},
        }.items()
        for row in run_sql(
            write_tables(tmp_path / phase, **tables), scoring_sql.WEEKLY_SCORECARD
        ).to_pylist()
    ]
    assert {row["phase"] for row in expected} == {"closed", "active"}
    assert_same_rows(daily.close_week(spark, small_dir), expected)


def test_stream_load_lineage(spark, odd_dir):
    facts = plain_loader.load_facts(odd_dir, week_after_each_archive=True)
    expected = [
        {"dataset": d.name, **fact}
        for d in DATASETS
        for fact in facts[d.table]
        if "source_file" in fact
    ]
    lineage_df = streams.stream_load_lineage(spark, odd_dir)
    assert_same_rows(lineage_df.drop("batch_id", "loaded_at"), expected)
    assert lineage_df.select("batch_id", "loaded_at").dropna().distinct().count() == 3


def test_daily_run_restart(spark, odd_dir):
    merged_tables = build_expected_tables(odd_dir)
    stages = {
        "after_stop": {name: read_rows(odd_dir, name) for name in merged_tables},
        "after_restart": merged_tables,
        "after_rerun": merged_tables,
    }
    expected = (
        {
            "stage": stage,
            "table_name": name,
            "n_rows": len(rows),
            "n_active": sum(
                row.get("week_key") == WEEK or row.get("week_start_date") == MONDAY
                for row in rows
            ),
        }
        for stage, tables in stages.items()
        for name, rows in tables.items()
    )
    assert_same_rows(daily.daily_run_restart(spark, odd_dir), expected)
