"""Tests that streaming jobs produce the same tables regardless of micro-batch boundaries or restarts."""

import time
from datetime import datetime

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from crewscore.model.datasets import DATASETS
from crewscore.model.policy import OverdueRule
from crewscore.model.schemas import SCHEMAS
from crewscore.plans.facts import UNREADABLE_TABLE, load_activities
from crewscore.queries import streams_sql
from crewscore.queries.standard import OVERDUE_RULE, create_temp_warehouse
from crewscore.sources.archives import scan_archives
from crewscore.sources.tables import union_datasets
from crewscore.sources.warehouse import Transaction
from crewscore.streaming import loads, monitors
from crewscore.streaming.replay import Replay
from crewscore.streaming.runner import read_table_stream
from tests.support import (
    AS_OF,
    WEEK,
    create_arrow_table,
    assert_same_rows,
    make_date_columns,
    make_export_rows,
    make_roster_row,
    run_sql,
    collect_sorted_tuples,
    make_zip_archive,
)


@pytest.fixture
def feed(spark, tmp_path):
    """Provide a helper that adds a Parquet file to a table's source directory and returns its streaming DataFrame."""

    def append_rows(table_name: str, rows: list[dict]):
        source_dir = tmp_path / "feed" / table_name
        source_dir.mkdir(parents=True, exist_ok=True)
        pq.write_table(
            create_arrow_table(SCHEMAS[table_name], rows),
            source_dir / f"{len(list(source_dir.iterdir()))}.parquet",
        )
        return read_table_stream(spark, table_name, source_dir)

    return append_rows


@pytest.mark.parametrize(
    "committed", [False, True], ids=["before the commit", "after the commit"]
)
def test_batch_is_applied_exactly_once_after_crash(
    new_warehouse, feed, monkeypatch, committed
):
    fact = {"record_id": "1", "person_id": "a", "week_key": WEEK}
    job = monitors.build_weekly_actuals_job(
        new_warehouse(), union_datasets({d: feed(d.table, [fact]) for d in DATASETS})
    )
    original_commit = Transaction.commit

    def crash_on_commit(txn):
        if committed:
            original_commit(txn)
        raise ConnectionError("cluster lost")

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="cluster lost"
    ):
        patch.setattr(Transaction, "commit", crash_on_commit)
        job.drain()
    feed("coachings", [{**fact, "record_id": "2"}])
    snapshot = job.drain()
    assert collect_sorted_tuples(
        snapshot.read(monitors.ACTUALS_TABLE), "oak_actual", "coaching_actual"
    ) == [(1, 2)]
    assert snapshot.version == 2


def test_processed_archives_are_not_reread(spark, new_warehouse, tmp_path):
    drop_dir = tmp_path / "drop"
    drop_dir.mkdir()
    job = loads.build_drop_folder_job(new_warehouse(), drop_dir, AS_OF)
    (drop_dir / "1_oak.zip").write_bytes(
        make_zip_archive(
            {"a.csv": "No Id,Tahun,Bulan,Tanggal,Jam,Menit\n1,2025,1,7,0,0\n"}
        )
    )
    assert collect_sorted_tuples(
        job.drain().read("oak_records"), "created_day", "week_key"
    ) == [(7, WEEK)]

    # Simulate corruption: the first archive would be reported as unreadable if it were read again.
    for name in ("1_oak.zip", "2_oak.zip"):
        (drop_dir / name).write_bytes(b"damaged")
    (drop_dir / "3_oak.zip").write_bytes(
        make_zip_archive({"a.csv": "No Id,Tanggal\n1,20\n"})
    )
    snapshot = job.drain()
    assert collect_sorted_tuples(
        snapshot.read("oak_records"), "created_day", "week_key"
    ) == [(20, WEEK)]
    assert collect_sorted_tuples(snapshot.read(UNREADABLE_TABLE), "archive_name") == [
        ("2_oak.zip",)
    ]


def test_stream_loads_all_top_level_files_with_lineage_and_skips_subdirectories(
    new_warehouse, tmp_path
):
    drop_dir = tmp_path / "drop"
    warehouse = new_warehouse()
    (drop_dir / "day=1").mkdir(parents=True)
    (drop_dir / "empty.zip").write_bytes(b"")
    for record_id, name in enumerate(
        [".oak.zip", "_oak.zip", "day=1/oak.zip", "../later_oak.zip"]
    ):
        (drop_dir / name).write_bytes(
            make_zip_archive({"a.csv": f"No Id,Tahun\n{record_id},2025\n"})
        )
    query = loads.build_drop_folder_job(warehouse, drop_dir, AS_OF).start(
        "200 milliseconds"
    )
    try:
        query.processAllAvailable()
        (tmp_path / "later_oak.zip").rename(drop_dir / "later_oak.zip")
        deadline = time.monotonic() + 300
        while (
            warehouse.snapshot().version < 2
            and query.isActive
            and time.monotonic() < deadline
        ):
            time.sleep(0.2)
    finally:
        query.stop()
    snapshot = warehouse.snapshot()
    assert collect_sorted_tuples(snapshot.read("oak_records"), "record_id") == [
        ("0",),
        ("1",),
        ("3",),
    ]
    assert collect_sorted_tuples(snapshot.read(UNREADABLE_TABLE), "archive_name") == [
        ("empty.zip",)
    ]
    assert collect_sorted_tuples(
        snapshot.read("staging_oak_records"), "source_file", "batch_id", "loaded_at"
    ) == [
        (".oak.zip::a.csv", "20250114_000000_0000000001", AS_OF),
        ("_oak.zip::a.csv", "20250114_000000_0000000001", AS_OF),
        ("later_oak.zip::a.csv", "20250114_000000_0000000002", AS_OF),
    ]


def test_monitors_bootstrap_from_existing_facts(spark, new_warehouse, feed, tmp_path):
    drop_dir = tmp_path / "drop"
    warehouse = new_warehouse(weekly_roster=[make_roster_row("a")])
    drop_dir.mkdir()
    csv_header = "Task,NPK Pelapor,Sumber Data,Status,Perusahaan PIC,Tahun,Bulan,Tanggal,Jam,Menit\n"
    (drop_dir / "car.zip").write_bytes(
        make_zip_archive(
            {"a.csv": csv_header + "1,a,Hazard,Overdue,Acme,2025,1,7,0,0\n"}
        )
    )
    with warehouse.update() as txn:
        load_activities(txn, scan_archives(spark, drop_dir), AS_OF)
    stream_df = feed(
        "export_rows", make_export_rows(15, "finding", {"record_id": "1", "photo": "p"})
    )
    scorecard_df = (
        monitors.follow_scorecard(warehouse, stream_df)
        .drain()
        .read(monitors.LIVE_SCORECARD_TABLE)
    )
    assert collect_sorted_tuples(scorecard_df, "hazard_actual") == [(1,)]
    alerts_df = (
        monitors.follow_overdue_alerts(warehouse, stream_df, OverdueRule("Acme"))
        .drain()
        .read(monitors.ALERTS_TABLE)
    )
    assert collect_sorted_tuples(alerts_df, "record_id", "alert") == [("1", "entered")]
    assert (
        monitors.build_first_arrivals_job(warehouse, stream_df)
        .drain()
        .read(monitors.ARRIVALS_TABLE)
        .isEmpty()
    )


def test_live_scorecard_reassigns_credit_when_person_id_is_corrected(
    new_warehouse, feed
):
    warehouse = new_warehouse(
        weekly_roster=[make_roster_row("a"), make_roster_row("b")]
    )
    initial_rows = make_export_rows(
        11,
        "coaching",
        {"record_id": "1", "person_id": "a", **make_date_columns(2025, 1, 7)},
    )
    query = monitors.follow_scorecard(
        warehouse, feed("export_rows", initial_rows)
    ).start("100 milliseconds")

    def collect_coaching_actuals() -> list[tuple]:
        query.processAllAvailable()
        return collect_sorted_tuples(
            warehouse.snapshot().read(monitors.LIVE_SCORECARD_TABLE),
            "person_id",
            "coaching_actual",
        )

    try:
        assert collect_coaching_actuals() == [("a", 1), ("b", 0)]
        feed(
            "export_rows",
            make_export_rows(
                12, "coaching", {"record_id": "1", "person_id": "b", "created_day": 20}
            ),
        )
        assert collect_coaching_actuals() == [("a", 0), ("b", 1)]
    finally:
        query.stop()


def test_unchanged_action_triggers_alert_as_due_date_approaches(new_warehouse, feed):
    action = {
        "record_id": "1",
        "status": "Progress",
        "due_text": "01-Feb-2025",
        "assignee_company": "Acme",
    }
    stream_df = feed("export_rows", make_export_rows(11, "oak", {"record_id": "x"}))
    job = monitors.follow_overdue_alerts(
        new_warehouse(findings=[action]), stream_df, OverdueRule("Acme")
    )
    assert job.drain().read(monitors.ALERTS_TABLE).isEmpty()
    closed_rows = make_export_rows(
        13, "finding", {"record_id": "1", "status": "closed"}
    )
    feed("export_rows", make_export_rows(12, "oak", {"record_id": None}) + closed_rows)
    assert collect_sorted_tuples(job.drain().read(monitors.ALERTS_TABLE)) == [
        (datetime(2025, 1, 12, 18), "1", "entered", "PROGRESS", 19 * 86400 + 6 * 3600),
        (datetime(2025, 1, 13, 18), "1", "left", "CLOSED", None),
    ]


@pytest.mark.parametrize(
    ("follow", "settings", "name", "sql"),
    [
        (
            monitors.follow_scorecard,
            [],
            monitors.LIVE_SCORECARD_TABLE,
            streams_sql.STREAM_SCORECARD,
        ),
        (
            monitors.follow_overdue_alerts,
            [OVERDUE_RULE],
            monitors.ALERTS_TABLE,
            streams_sql.STREAM_OVERDUE_ALERTS,
        ),
    ],
    ids=["scorecard", "alerts"],
)
def test_all_runs_in_single_micro_batch_match_reference_sql(
    spark, odd_dir, follow, settings, name, sql
):
    warehouse = create_temp_warehouse(spark, odd_dir)
    replay = Replay.in_scratch(spark, deliveries=1)
    stream_df = replay.table(
        "export_rows", warehouse.seed.read("export_rows"), replay.run_by_run([])
    )
    snapshot = replay.run(follow(warehouse, stream_df, *settings))
    assert snapshot.version == 1
    assert_same_rows(snapshot.read(name), run_sql(odd_dir, sql).to_pylist())
