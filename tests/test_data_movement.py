"""Tests that small changes to a large table shuffle few rows. All archives are synthetic test data."""

from unittest.mock import Mock

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, DataFrameWriter

from crewscore.model.datasets import DATASETS
from crewscore.operators import joins, timelines, upserts
from crewscore.plans import facts
from crewscore.queries.index import QUERIES
from crewscore.sources.archives import scan_archives
from crewscore.streaming.loads import build_drop_folder_job
from tests.support import (
    AS_OF,
    WEEK,
    make_date_columns,
    create_df,
    make_roster_row,
    collect_sorted_tuples,
    write_tables,
    make_zip_archive,
)

N_STORED_ROWS = 3000
SHUFFLE_ROW_LIMIT = N_STORED_ROWS // 20
COACHINGS = [
    {"record_id": str(i), "person_id": "old", **make_date_columns(2025, 1, 7)}
    for i in range(N_STORED_ROWS)
]


def collect_executed_plan_nodes(df: DataFrame) -> list:
    """Execute the DataFrame and return the nodes of its final physical plan."""
    df.collect()
    nodes = [df._jdf.queryExecution().executedPlan().executedPlan()]
    for node in nodes:
        children = node.children()
        is_query_stage = node.nodeName().endswith("QueryStage")
        nodes += (
            [node.plan()]
            if is_query_stage
            else map(children.apply, range(children.size()))
        )
    return nodes


def test_uncredited_activity_does_not_broadcast_full_roster(spark, tmp_path):
    coachings = [
        {"record_id": key, "person_id": key, "week_key": WEEK}
        for key in ("a", "a.0", "b")
    ]
    uncredited_df = QUERIES["uncredited_activity"](
        spark,
        write_tables(
            tmp_path, coachings=coachings, weekly_roster=[make_roster_row("a")]
        ),
    )
    assert not [
        node
        for node in collect_executed_plan_nodes(uncredited_df)
        if "HashJoin" in node.nodeName()
    ]
    assert collect_sorted_tuples(uncredited_df, "person_id", "reason") == [
        ("a.0", "dirty_id"),
        ("b", "not_on_roster"),
    ]


@pytest.fixture
def rows_joined(monkeypatch) -> list[int]:
    """Record the number of target rows joined by each upsert during a load."""
    counts = []

    def spy_upsert(target, changes, keys):
        counts.append(target.count())
        return upserts.upsert(target, changes, keys)

    for module in (facts, timelines):
        monkeypatch.setattr(module, "upsert", spy_upsert)
    return counts


@pytest.mark.parametrize(
    ("max_words", "most"), [(joins.MAX_SIEVE_WORDS, 3000), (2, 20_000)]
)
def test_bloom_filter_split_has_no_false_negatives_and_preserves_rows(
    spark, monkeypatch, max_words, most
):
    monkeypatch.setattr(joins, "MAX_SIEVE_WORDS", max_words)
    target_df = spark.range(20_000).selectExpr("nullif(id, 0) AS key", "id")
    keys_df = spark.range(0, 20_000, 10).selectExpr("int(nullif(id, 0)) AS key")
    candidates, unmatched = (
        collect_sorted_tuples(df, "id")
        for df in joins.split_by_bloom_filter(target_df, keys_df)
    )
    assert {(i,) for i in range(0, 20_000, 10)} <= set(candidates) and len(
        candidates
    ) <= most
    assert sorted(candidates + unmatched) == [(i,) for i in range(20_000)]


def test_empty_bloom_filter_matches_no_rows(spark):
    target_df = create_df(spark, "key string", [(None,), ("a",), ("a",)])
    assert [
        collect_sorted_tuples(df)
        for df in joins.split_by_bloom_filter(target_df, target_df.limit(0))
    ] == [[], collect_sorted_tuples(target_df)]


@pytest.mark.parametrize(
    ("kind", "held"), [("string", ["007", "8", "8"]), ("bigint", [7, 8, 8])]
)
def test_bloom_filter_matches_null_duplicate_and_differently_typed_keys(
    spark, kind, held
):
    key_filter = joins.KeyFilter.of(
        create_df(spark, "key string", [(None,), ("007",), ("8",), ("8",)])
    ).computed()
    target_df = create_df(spark, f"key {kind}", [(key,) for key in (None, *held)])
    assert [
        collect_sorted_tuples(df)
        for df in joins.split_by_bloom_filter(target_df, key_filter)
    ] == [collect_sorted_tuples(target_df), []]


def test_load_counts_and_hashes_keys_once_per_dataset(
    spark, new_warehouse, tmp_path, monkeypatch
):
    warehouse = new_warehouse(coachings=COACHINGS)
    df_class = type(spark.range(0))
    (tmp_path / "coaching.zip").write_bytes(
        make_zip_archive({"c.csv": "No ID,NPK Coach\n7,a\n"})
    )
    count_spy = Mock(wraps=df_class.count)
    bit_or_spy = Mock(wraps=joins.F.bit_or)
    monkeypatch.setattr(df_class, "count", lambda df: count_spy(df))
    monkeypatch.setattr(joins.F, "bit_or", bit_or_spy)
    for n_loads in (1, 2):
        with warehouse.update() as transaction:
            facts.load_activities(transaction, scan_archives(spark, tmp_path), AS_OF)
        assert (
            len(count_spy.call_args_list)
            == len(bit_or_spy.call_args_list)
            == n_loads * len(DATASETS)
        )


def test_load_and_rerun_join_few_existing_facts(
    spark, new_warehouse, tmp_path, rows_joined
):
    warehouse = new_warehouse(coachings=COACHINGS)
    (tmp_path / "coaching.zip").write_bytes(
        make_zip_archive({"c.csv": "No ID,NPK Coach\n7,a\nnew,b\n"})
    )
    for _ in range(2):
        with warehouse.update() as transaction:
            facts.load_activities(transaction, scan_archives(spark, tmp_path), AS_OF)
        counts_df = (
            warehouse.snapshot()
            .read("coachings")
            .groupBy("person_id", "week_key")
            .count()
        )
        assert collect_sorted_tuples(counts_df) == [
            ("a", WEEK, 1),
            ("b", None, 1),
            ("old", WEEK, N_STORED_ROWS - 1),
        ]
    assert 0 < max(rows_joined) < SHUFFLE_ROW_LIMIT


def count_shuffled_rows(df: DataFrame) -> int:
    exchanges = (
        node
        for node in collect_executed_plan_nodes(df)
        if node.nodeName() == "Exchange"
    )
    return sum(
        node.metrics().apply("shuffleRecordsWritten").value() for node in exchanges
    )


@pytest.fixture
def no_broadcasts(spark):
    """Return a session with automatic broadcast joins disabled."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return session


def test_lineage_does_not_shuffle_facts_absent_from_archives(no_broadcasts, tmp_path):
    zip_bytes = make_zip_archive({"c.csv": "No ID,NPK Coach\n7,a\n"})
    archives = [
        {"archive_name": "coaching.zip", "arrived_at": AS_OF, "zip_bytes": zip_bytes}
    ]
    data_dir = write_tables(tmp_path, coachings=COACHINGS, drop_archives=archives)
    lineage_df = QUERIES["stream_load_lineage"](no_broadcasts, data_dir)
    assert 0 < count_shuffled_rows(lineage_df) < SHUFFLE_ROW_LIMIT
    assert collect_sorted_tuples(
        lineage_df, "record_id", "source_file", "person_id"
    ) == [("7", "coaching.zip::c.csv", "a")]


def test_each_micro_batch_joins_few_existing_facts(
    new_warehouse, tmp_path, rows_joined
):
    job = build_drop_folder_job(new_warehouse(coachings=COACHINGS), tmp_path, AS_OF)
    for i in range(2):
        zip_bytes = make_zip_archive({"c.csv": f"No ID,Tanggal\n{i},20\n"})
        (tmp_path / f"{i}_coaching.zip").write_bytes(zip_bytes)
        counts_df = (
            job.drain().read("coachings").groupBy("created_day", "week_key").count()
        )
        assert set(collect_sorted_tuples(counts_df)) == {
            (7, WEEK, N_STORED_ROWS - i - 1),
            (20, WEEK, i + 1),
        }
    assert 0 < max(rows_joined) < SHUFFLE_ROW_LIMIT


def list_scanned_files(df: DataFrame) -> list[str]:
    """Return the Parquet files the plan reads, listing each file once per scan."""
    leaves = df._jdf.queryExecution().sparkPlan().collectLeaves()
    scans = (
        leaf
        for leaf in map(leaves.apply, range(leaves.size()))
        if leaf.nodeName().startswith("Scan parquet")
    )
    return [file for scan in scans for file in scan.relation().inputFiles()]


def test_micro_batch_scans_rewritten_facts_once(new_warehouse, tmp_path, monkeypatch):
    warehouse = new_warehouse(coachings=COACHINGS)
    original_write = DataFrameWriter.parquet
    scanned_files = []

    def spy_write(writer, *args, **kwargs):
        scanned_files.extend(list_scanned_files(writer._df))
        original_write(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", spy_write)
    job = build_drop_folder_job(warehouse, tmp_path, AS_OF)
    for i in range(2):
        existing_files = warehouse.snapshot().read("coachings").inputFiles()
        (tmp_path / f"{i}_coaching.zip").write_bytes(
            make_zip_archive({"c.csv": f"No ID,NPK Coach\n{i},a\n"})
        )
        assert job.drain().read("coachings").count() == N_STORED_ROWS
        assert set(map(scanned_files.count, existing_files)) == {1}


def test_week_key_backfill_scans_only_facts_without_week_key(
    spark, new_warehouse, tmp_path, monkeypatch
):
    record_weeks = [
        ("filed", WEEK),
        ("blank", ""),
        ("lacking", None),
        ("lacking", None),
        (None, None),
    ]
    existing_rows = [
        {"record_id": key, "week_key": week, **make_date_columns(2025, 1, 14)}
        for key, week in record_weeks
    ]
    warehouse = new_warehouse(coachings=[*existing_rows, {"record_id": "dateless"}])
    df_class = type(spark.range(0))
    scanned_files = []
    with warehouse.update() as transaction:
        transaction.write("coachings", transaction.read("coachings"), by="week_key")
    [week_partition_file], original_collect = (
        transaction.read_where("coachings", "week_key", WEEK).inputFiles(),
        df_class.collect,
    )

    def spy_collect(df):
        scanned_files.extend(list_scanned_files(df))
        return original_collect(df)

    monkeypatch.setattr(df_class, "collect", spy_collect)
    (tmp_path / "coaching.zip").write_bytes(
        make_zip_archive({"c.csv": "No ID,NPK Coach\nnew,a\n"})
    )
    loaded_df = (
        build_drop_folder_job(warehouse, tmp_path, AS_OF).drain().read("coachings")
    )
    assert (
        scanned_files.count(week_partition_file) == 1
        and week_partition_file in loaded_df.inputFiles()
    )
    backfilled = [(None, "2025-W03"), ("lacking", "2025-W03"), ("lacking", "2025-W03")]
    unchanged = [("blank", ""), ("dateless", None), ("filed", WEEK)]
    assert collect_sorted_tuples(loaded_df, "record_id", "week_key") == [
        backfilled[0],
        *unchanged,
        *backfilled[1:],
        ("new", None),
    ]


def test_facts_bypassing_join_keep_undeclared_columns_and_get_week_key(
    spark, new_warehouse, tmp_path, rows_joined
):
    warehouse = new_warehouse(coachings=COACHINGS)
    seed_path = tmp_path / "seed/coachings.parquet"
    notes = pa.array(["kept"] * N_STORED_ROWS)
    pq.write_table(
        pq.read_table(seed_path)
        .drop_columns("week_key")
        .append_column("Audit No.", notes),
        seed_path,
    )
    (tmp_path / "coaching.zip").write_bytes(
        make_zip_archive({"c.csv": "No ID,Audit No.\n7,sent\n"})
    )
    with warehouse.update() as transaction:
        facts.load_activities(transaction, scan_archives(spark, tmp_path), AS_OF)
    loaded_df = (
        warehouse.snapshot()
        .read("coachings")
        .selectExpr("`Audit No.` AS note", "week_key")
    )
    assert collect_sorted_tuples(loaded_df.groupBy("note", "week_key").count()) == [
        ("kept", WEEK, N_STORED_ROWS - 1),
        ("sent", WEEK, 1),
    ]
    assert 0 < max(rows_joined) < SHUFFLE_ROW_LIMIT


def test_upsert_outcomes_do_not_shuffle_untouched_rows(no_broadcasts):
    before_df = no_broadcasts.range(N_STORED_ROWS)
    after_df = no_broadcasts.range(N_STORED_ROWS + 1)
    outcomes_df = upserts.with_upsert_outcomes(
        after_df,
        before_df,
        no_broadcasts.range(N_STORED_ROWS - 2, N_STORED_ROWS + 1),
        ["id"],
    )
    assert 0 < count_shuffled_rows(outcomes_df) < SHUFFLE_ROW_LIMIT
    counts_df = outcomes_df.groupBy("outcome").count()
    assert collect_sorted_tuples(counts_df) == [
        ("inserted", 1),
        ("untouched", N_STORED_ROWS - 2),
        ("updated", 2),
    ]
