"""Tests for batch job output, failure handling and recovery. All archives are synthetic."""

from datetime import date, datetime
from functools import partial
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from crewscore.cli import main
from crewscore.model.datasets import EXTRAS_COLUMN
from crewscore.model.policy import OverdueRule
from crewscore.plans import closing, daily, facts
from crewscore.plans.roster import REJECTED_TABLE, load_roster, read_workbooks
from crewscore.plans.strictness import StrictLoadError
from crewscore.queries import loading_sql
from crewscore.queries.standard import create_temp_warehouse
from crewscore.sources.archives import scan_archives
from crewscore.sources.tables import MissingWeekError
from crewscore.sources.warehouse import Transaction
from tests.support import (
    ACTIVE_WEEK,
    AS_OF,
    MONDAY,
    SHEET_HEADER,
    WEEK,
    assert_same_rows,
    make_date_columns,
    make_export_rows,
    make_roster_row,
    run_sql,
    tab,
    table,
    collect_sorted_tuples,
    make_zip_archive,
)

COACHING_CSV = (
    "No ID,NPK Coach,Tahun,Bulan,Tanggal,Jam,Menit,Lokasi\n007,a,2025,1,7,8,0,pit\n"
)
SHEET = tab(SHEET_HEADER, ["a", "S1", "Ana", "Foreman", "Plant", "L2"])


@pytest.fixture
def drop(tmp_path) -> Path:
    drop_dir = tmp_path / "drop"
    drop_dir.mkdir()
    (drop_dir / "1_coaching.zip").write_bytes(make_zip_archive({"c.csv": COACHING_CSV}))
    return drop_dir


def load(spark, warehouse, drop_dir, as_of=AS_OF, strict=False):
    with warehouse.update() as txn:
        facts.load_activities(txn, scan_archives(spark, drop_dir), as_of, strict)
    return warehouse.snapshot()


def test_load_preserves_lineage_and_undeclared_columns(
    spark, new_warehouse, drop, tmp_path
):
    warehouse = new_warehouse()
    seed_path = tmp_path / "seed/coachings.parquet"
    schema = (
        pq.read_table(seed_path)
        .drop_columns("week_key")
        .schema.append(pa.field("site code", "string"))
    )
    pq.write_table(
        pa.Table.from_pylist([{"record_id": "007", "site code": "x"}], schema),
        seed_path,
    )
    (drop / "broken.zip").write_bytes(b"not an archive")
    assert collect_sorted_tuples(
        load(spark, warehouse, drop).read(facts.UNREADABLE_TABLE), "archive_name"
    ) == [("broken.zip",)]

    (drop / "1_coaching.zip").write_bytes(
        make_zip_archive({"d.csv": "No ID;Tanggal;Catatan\n007;20;late\n"})
    )
    snapshot = load(spark, warehouse, drop, as_of=datetime(2025, 1, 21, 6))
    extras = [("Lokasi", "pit"), ("Catatan", "late")]
    common_columns = ("record_id", "person_id", "created_day", EXTRAS_COLUMN)
    assert collect_sorted_tuples(
        snapshot.read("coachings"), *common_columns, "week_key", "site code"
    ) == [("007", "a", 20, extras, WEEK, "x")]
    assert collect_sorted_tuples(
        snapshot.read("staging_coachings"), *common_columns, "batch_id", "source_file"
    ) == [("007", "a", 20, extras, "20250121_060000", "1_coaching.zip::d.csv")]
    assert not {"batch_id", "source_file", "loaded_at", "delivered"} & set(
        snapshot.read("coachings").columns
    )


def test_export_updates_existing_undeclared_column(
    spark, new_warehouse, drop, tmp_path
):
    warehouse = new_warehouse()
    seed_path = tmp_path / "seed/coachings.parquet"
    existing_rows = [{"record_id": key, "Lokasi": "old"} for key in ("007", "8", "9")]
    pq.write_table(
        pa.Table.from_pylist(
            existing_rows,
            pq.read_schema(seed_path).append(pa.field("Lokasi", "string")),
        ),
        seed_path,
    )
    (drop / "2_coaching.zip").write_bytes(
        make_zip_archive(
            {"a.csv": "No ID,Lokasi\n8,\n", "b.csv": "No ID,Shift\n9,B\n10,C\n"}
        )
    )
    assert collect_sorted_tuples(
        load(spark, warehouse, drop).read("coachings"),
        "record_id",
        "Lokasi",
        EXTRAS_COLUMN,
    ) == [
        ("007", "pit", []),
        ("10", None, [("Shift", "C")]),
        ("8", None, []),
        ("9", "old", [("Shift", "B")]),
    ]


def test_incremental_load_updates_finding_ages_without_rewriting_other_partitions(
    spark, new_warehouse, drop
):
    warehouse = new_warehouse(
        findings=[
            {"record_id": "1", "status": "Open", **make_date_columns(2024, 12, 15)},
            {
                "record_id": "2",
                "status": "Progress",
                "due_text": "20-Jan-2025",
                "week_key": "2024-W51",
            },
            {"record_id": "3", "status": "Open", **make_date_columns(2025, 1, 12)},
        ]
    )
    first_df = load(spark, warehouse, drop).read("findings")
    (drop / "2_car.zip").write_bytes(
        make_zip_archive({"a.csv": "Task,Status\n3,Closed\n"})
    )
    second_df = load(spark, warehouse, drop, as_of=datetime(2025, 1, 15)).read(
        "findings"
    )
    assert len(set(first_df.inputFiles()) & set(second_df.inputFiles())) == 2
    age_columns = ("record_id", "open_age_s", "due_gap_s")
    assert collect_sorted_tuples(first_df, *age_columns) == [
        ("1", 30 * 86400, None),
        ("2", None, 6 * 86400),
        ("3", 2 * 86400, None),
    ]
    assert collect_sorted_tuples(second_df, *age_columns) == [
        ("1", 31 * 86400, None),
        ("2", None, 5 * 86400),
        ("3", None, None),
    ]


def test_backfill_fills_missing_week_keys_and_is_idempotent(new_warehouse):
    existing_rows = [
        {"record_id": "1", **make_date_columns(2024, 12, 30)},
        {"record_id": "2", **make_date_columns(2021, 1, 3), "week_key": WEEK},
        {"record_id": "3", **make_date_columns(2025, 2, 30)},
    ]
    warehouse = new_warehouse(oak_records=existing_rows)
    files_per_run = []
    for _ in range(2):
        with warehouse.update() as txn:
            facts.backfill_weeks(txn)
        result_df = warehouse.snapshot().read("oak_records")
        assert collect_sorted_tuples(result_df, "record_id", "week_key") == [
            ("1", "2025-W01"),
            ("2", WEEK),
            ("3", None),
        ]
        files_per_run.append(sorted(result_df.inputFiles()))
    assert files_per_run[0] == files_per_run[1]


def test_staged_updates_to_different_columns_are_both_promoted(spark, new_warehouse):
    warehouse = new_warehouse(
        coachings=[
            {"record_id": "1", "person_id": "old", "tool_mode": "old", "created_day": 5}
        ]
    )
    with warehouse.update() as txn:
        for day, column in ((11, "person_id"), (12, "tool_mode")):
            rows = make_export_rows(day, "coaching", {"record_id": "1", column: "new"})
            facts.stage_exports(
                txn, table(spark, "export_rows", rows), start_from_facts=False
            )
        facts.promote_batch(txn, "20250112_180000")
    coachings_df = warehouse.snapshot().read("coachings")
    assert collect_sorted_tuples(
        coachings_df, "person_id", "tool_mode", "created_day"
    ) == [("new", "new", 5)]


@pytest.mark.parametrize(
    ("content", "complaint"),
    [
        (b"not an archive", "2_coaching.zip"),
        (
            make_zip_archive({"c.csv": COACHING_CSV.replace(",1,7,", ",2,30,")}),
            "impossible_date",
        ),
    ],
    ids=["unreadable", "impossible date"],
)
def test_strict_load_fails_without_committing(
    spark, new_warehouse, drop, content, complaint
):
    warehouse = new_warehouse()
    (drop / "2_coaching.zip").write_bytes(content)
    with pytest.raises(StrictLoadError, match=complaint):
        load(spark, warehouse, drop, strict=True)
    assert warehouse.snapshot().version == 0


def test_refresh_rewrites_only_changed_partitions(new_warehouse):
    warehouse = new_warehouse(
        findings=[
            {
                "record_id": "1",
                "status": "Closed",
                "week_key": "2024-W50",
                "photo": "p",
            },
            {"record_id": "2", "status": "Open", **make_date_columns(2025, 1, 12)},
        ]
    )

    def refresh(as_of: datetime):
        with warehouse.update() as txn:
            facts.refresh_findings(txn, as_of, strict=True)
        return warehouse.snapshot().read("findings")

    first_df = refresh(AS_OF)
    rerun_df = refresh(AS_OF)
    next_day_df = refresh(datetime(2025, 1, 15))
    assert (rerun_df.columns, sorted(rerun_df.inputFiles())) == (
        first_df.columns,
        sorted(first_df.inputFiles()),
    )
    assert len(set(next_day_df.inputFiles()) & set(first_df.inputFiles())) == 1
    assert collect_sorted_tuples(next_day_df, "week_key", "open_age_s", "photo") == [
        ("2024-W50", None, "p"),
        (WEEK, 3 * 86400, None),
    ]


def test_strict_refresh_fails_on_invalid_due_date(new_warehouse):
    warehouse = new_warehouse(
        findings=[{"record_id": "1", "status": "Progress", "due_text": "31-Feb-2025"}]
    )
    with pytest.raises(
        StrictLoadError, match="bad_due_date"
    ), warehouse.update() as txn:
        facts.refresh_findings(txn, AS_OF, strict=True)


def test_staging_and_promotion_are_idempotent(spark, new_warehouse):
    warehouse = new_warehouse(
        coachings=[
            {"record_id": "1", "person_id": "a", "tool_mode": "b", "week_key": WEEK}
        ]
    )
    export_rows = make_export_rows(
        11, "coaching", {"record_id": "1", "person_id": None}
    )
    export_rows += make_export_rows(
        12, "coaching", {"record_id": "2", "person_id": "c"}
    )
    for rows in (export_rows, export_rows, []):
        with warehouse.update() as txn:
            facts.stage_exports(txn, table(spark, "export_rows", rows))
            facts.promote_batch(txn, "20250111_180000")
        snapshot = warehouse.snapshot()
        columns = ("record_id", "person_id", "tool_mode")
        assert collect_sorted_tuples(snapshot.read("staging_coachings"), *columns) == [
            ("1", None, "b"),
            ("2", "c", None),
        ]
        assert collect_sorted_tuples(
            snapshot.read("coachings"), *columns, "week_key"
        ) == [("1", None, "b", WEEK)]


def test_interrupted_catch_up_load_resumes_and_produces_same_facts(
    spark, odd_dir, monkeypatch
):
    warehouse = create_temp_warehouse(spark, odd_dir)
    exports_df = warehouse.seed.read("export_rows")
    original_load_runs = facts._load_runs

    def fail_before_second_commit(txn, rows, first_run):
        original_load_runs(txn, rows, first_run)
        if txn.version == 2:
            raise ConnectionError("cluster lost")

    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(facts, "_load_runs", fail_before_second_commit)
        facts.load_pending_runs(warehouse, exports_df, runs_per_commit=3)
    facts.load_pending_runs(warehouse, exports_df)
    facts.load_pending_runs(warehouse, exports_df)

    assert warehouse.snapshot().version == 2
    assert_same_rows(
        warehouse.snapshot().facts(),
        run_sql(odd_dir, loading_sql.REPLAY_DAILY_LOADS).to_pylist(),
    )


def test_roster_load_records_rejected_workbooks_and_skips_empty_tabs(
    spark, new_warehouse
):
    empty_workbook_rows = tab(SHEET_HEADER, ["old"], block="EMPTY") + tab(
        [], block="EMPTY", index=1
    )
    grid_df = table(
        spark,
        "attendance_grid",
        SHEET + empty_workbook_rows + tab(SHEET_HEADER[:-2], ["b"], block="SHORT"),
    )
    warehouse = new_warehouse(weekly_roster=[make_roster_row("gone", absent=1)])
    for _ in range(2):
        with warehouse.update() as txn:
            load_roster(txn, read_workbooks(grid_df))
        snapshot = warehouse.snapshot()
        assert collect_sorted_tuples(
            snapshot.read("weekly_roster"), "person_id", "present_days"
        ) == [("a", 7), ("gone", 6)]
        assert collect_sorted_tuples(
            snapshot.read(REJECTED_TABLE), "block", "missing"
        ) == [("SHORT", "SABTU,MINGGU")]
    with pytest.raises(StrictLoadError, match="SABTU,MINGGU"):
        read_workbooks(grid_df, strict=True)


def prepare_daily_run(spark, warehouse, drop_dir: Path, namespace: str | None = None):
    grid_df = table(spark, "attendance_grid", SHEET)
    settings = daily.RunSettings(OverdueRule("Acme"), namespace=namespace)
    return partial(
        daily.daily_run,
        warehouse,
        drop_dir,
        grid_df,
        drop_dir.parent / "output",
        AS_OF,
        settings,
    )


def test_interrupted_run_publishes_nothing_until_rerun(spark, new_warehouse, drop):
    warehouse = new_warehouse(
        findings=[{"record_id": "9", "status": "Overdue", "assignee_company": "Acme"}],
        report_recipients=[{"recipient_no": 1, "recipient": "foremen"}],
    )
    run_daily = prepare_daily_run(spark, warehouse, drop)
    spark.catalog.dropTempView("scorecard")

    def interrupt_after_roster_merge(step: str) -> None:
        if step == daily.ROSTER_MERGED:
            raise InterruptedError

    with pytest.raises(InterruptedError):
        run_daily(on_progress=interrupt_after_roster_merge)
    assert warehouse.snapshot().version == 0
    assert (
        not spark.catalog.tableExists("scorecard")
        and not (drop.parent / "output").exists()
    )

    [(recipient, report_folder)] = collect_sorted_tuples(
        run_daily().outbox.read_manifest(), "recipient", "report_folder"
    )
    [attachment] = Path(report_folder.removeprefix("file:")).glob("*.csv")
    assert recipient == "foremen"
    assert attachment.read_text().splitlines()[1].startswith("a,Ana,Plant,L2,7%,1,0,0%")
    assert collect_sorted_tuples(
        spark.sql("SELECT NIK, `Coaching Aktual`, `Ach. Total` FROM scorecard")
    ) == [("a", 1, 7)]
    assert collect_sorted_tuples(spark.sql("SELECT Task FROM overdue")) == [("9",)]


def test_catalog_views_remain_readable_from_other_sessions_after_failed_run(
    spark, new_warehouse, drop
):
    warehouse = new_warehouse(
        findings=[{"record_id": "9", "status": "Overdue", "assignee_company": "Acme"}]
    )
    run_daily = prepare_daily_run(spark, warehouse, drop, namespace="safety_mart")
    run_daily()
    (drop / "2_car.zip").write_bytes(
        make_zip_archive({"a.csv": "Task,Status\n9,Closed\n"})
    )
    with pytest.raises(ZeroDivisionError):
        run_daily(on_progress=lambda step: 1 / 0)
    other_session = spark.newSession()
    assert (
        other_session.table("safety_mart.scorecard").dtypes
        == spark.table("scorecard").dtypes
    )
    assert collect_sorted_tuples(
        other_session.sql("SELECT NIK, `Ach. Total` FROM safety_mart.scorecard")
    ) == [("a", 7)]
    assert collect_sorted_tuples(
        other_session.sql("SELECT Task, Status FROM safety_mart.overdue")
    ) == [("9", "Overdue")]


def test_close_week_is_idempotent_and_advances_only_active_slot(
    new_warehouse, monkeypatch
):
    next_monday = date(2025, 1, 13)
    warehouse = new_warehouse(
        week_config=[ACTIVE_WEEK, {**ACTIVE_WEEK, "slot": 2}],
        weekly_roster=[
            make_roster_row("a"),
            make_roster_row("b", week_start_date=next_monday),
        ],
        coachings=[{"record_id": "1", "person_id": "a", "week_key": WEEK}],
    )
    assert closing.close_week(warehouse, datetime(2025, 1, 12, 23, 59)).version == 0
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(Transaction, "write", lambda *_: 1 / 0)
        closing.close_week(warehouse, AS_OF)
    for _ in range(2):
        snapshot = closing.close_week(warehouse, AS_OF)
        assert snapshot.version == 1
        assert collect_sorted_tuples(
            snapshot.read(closing.FINAL_TABLE), "week_key", "person_id", "ach_total"
        ) == [(WEEK, "a", 7)]
        assert collect_sorted_tuples(snapshot.read("week_config"), *ACTIVE_WEEK) == [
            (1, "2025-W03", next_monday),
            (2, WEEK, MONDAY),
        ]


def test_run_without_week_config_fails_before_loading(spark, new_warehouse, drop):
    warehouse = new_warehouse(week_config=[])
    with pytest.raises(MissingWeekError):
        prepare_daily_run(spark, warehouse, drop)()
    assert warehouse.root.names() == []


def test_command_line(spark, new_warehouse, drop, tmp_path, capsys):
    seed_dir = new_warehouse(attendance_grid=SHEET).seed.folder
    path_args = [
        f"--tables={seed_dir}",
        f"--drop={drop}",
        f"--warehouse={tmp_path}/w",
        f"--output={tmp_path}/out",
    ]
    main(["daily", *path_args, "--company=Acme", "--as-of=2025-01-14", "--rows=0"])
    main(
        [
            "query",
            "latest_visible_tab",
            f"--tables={seed_dir}",
            f"--save={tmp_path}/tabs",
        ]
    )
    main(
        [
            "close",
            f"--tables={seed_dir}",
            f"--warehouse={tmp_path}/w",
            "--as-of=2025-01-14",
        ]
    )
    main(["list"])
    stdout = capsys.readouterr().out
    assert (
        "unreadable_archives: 0" in stdout
        and "active week: 2025-W03" in stdout
        and "weekly_scorecard" in stdout
    )
    assert len(list(tmp_path.glob("out/20250114_000000-*/reports/*/*.csv"))) == 1
    assert spark.read.parquet(f"{tmp_path}/tabs").count() == 1
