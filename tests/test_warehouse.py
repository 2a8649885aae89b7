"""Tests for warehouse commits, partitioning and alternative table sources."""

from contextlib import ExitStack
from functools import partial

import pytest
from pyspark.sql.functions import expr

from crewscore.folders import Folder, temporary_folder
from crewscore.operators.upserts import upsert
from crewscore.sources.tables import CatalogTables
from crewscore.sources.warehouse import RefreshSpec, Warehouse
from tests.support import WEEK, create_df, collect_sorted_tuples

SCHEMA = "record_id string, note string, week_key string"
ROWS = [
    ("1", "a", "2025-W01"),
    ("2", "b", WEEK),
    ("3", "c", WEEK),
    ("4", "d", ""),
    ("5", "e", None),
]


@pytest.fixture
def warehouse(spark, new_warehouse):
    warehouse = new_warehouse()
    with warehouse.update() as txn:
        txn.write("notes", create_df(spark, SCHEMA, ROWS), by="week_key")
    return warehouse


def merge(spark, warehouse, *rows) -> None:
    changes_df = create_df(spark, SCHEMA, rows)
    with warehouse.update() as txn:
        apply_upsert = partial(upsert, changes=changes_df, keys=["record_id"])
        txn.merge("notes", changes_df.select("record_id"), apply_upsert, "week_key")


def list_partition_files(warehouse, week_key: str) -> list[str]:
    return warehouse.snapshot().read_where("notes", "week_key", week_key).inputFiles()


def test_null_and_empty_partition_values_round_trip(warehouse):
    snapshot = warehouse.snapshot()
    assert collect_sorted_tuples(snapshot.read("notes")) == ROWS
    assert collect_sorted_tuples(snapshot.read_where("notes", "week_key", "")) == [
        ROWS[3]
    ]
    assert collect_sorted_tuples(snapshot.read_where("notes", "week_key", None)) == []
    assert (
        collect_sorted_tuples(snapshot.read_where("notes", "week_key", "1999-W01"))
        == []
    )


def test_read_where_prunes_partitions(warehouse):
    assert (
        len(list_partition_files(warehouse, WEEK))
        == 1
        < len(warehouse.snapshot().read("notes").inputFiles())
    )


def test_merge_rewrites_only_affected_partitions(spark, warehouse):
    previous_snapshot = warehouse.snapshot()
    untouched_files = list_partition_files(warehouse, "2025-W01")
    merge(spark, warehouse, ("2", None, WEEK), ("5", "e", WEEK), ("6", "f", "2025-W03"))
    expected = [
        ROWS[0],
        ("2", None, WEEK),
        ROWS[2],
        ROWS[3],
        ("5", "e", WEEK),
        ("6", "f", "2025-W03"),
    ]
    assert collect_sorted_tuples(warehouse.snapshot().read("notes")) == expected
    assert list_partition_files(warehouse, "2025-W01") == untouched_files
    assert collect_sorted_tuples(previous_snapshot.read("notes")) == ROWS


@pytest.mark.parametrize("n_stored", [0, 200])
@pytest.mark.parametrize(
    "sent",
    [[], [(None, 5, "x"), ("1", 2**40, "y"), ("2", None, None), ("new", 7, "z")]],
)
def test_sparse_merge_matches_regular_merge_and_leaves_no_extra_rows_on_disk(
    spark, new_warehouse, n_stored, sent
):
    edge_case_rows = [
        (None, 1, None),
        (None, None, ""),
        ("1", 3, None),
        ("1", 4, WEEK),
        ("2", 5, None),
        ("", 6, "-000-W01"),
    ]
    rows = [*edge_case_rows, *((f"other {i}", 8, None) for i in range(200))][:n_stored]
    existing_df = create_df(spark, "record_id string, day int, week_key string", rows)
    changes_df = create_df(spark, "record_id string, day bigint, note string", sent)
    apply_upsert = partial(upsert, changes=changes_df, keys=["record_id"])
    week_key_expr = expr("coalesce(week_key, '2025-W0' || day % 10)")
    refresh_spec = RefreshSpec(
        {"week_key": "string"}, lambda df: df.withColumn("week_key", week_key_expr)
    )
    with new_warehouse().update() as txn:
        for table_name, sparse in (("plain", False), ("sparse", True)):
            txn.merge(
                table_name,
                changes_df.select("record_id"),
                apply_upsert,
                "week_key",
                existing_df,
                refresh_spec,
                sparse,
            )
    assert txn.read("sparse").dtypes == txn.read("plain").dtypes
    assert collect_sorted_tuples(txn.read("sparse")) == collect_sorted_tuples(
        txn.read("plain")
    )
    recursive_reader = spark.read.schema("record_id string").option(
        "recursiveFileLookup", True
    )
    assert (
        recursive_reader.parquet((txn.root / "tables" / "sparse").path).count()
        == txn.read("plain").count()
    )


def test_temporary_folder_rejects_existing_path(spark, tmp_path):
    with pytest.raises(FileExistsError), temporary_folder(Folder(spark, str(tmp_path))):
        pass
    assert tmp_path.exists()


def test_table_rewrite_compacts_partition_files(spark, warehouse):
    merge(spark, warehouse, ("6", "f", WEEK))
    assert len(list_partition_files(warehouse, WEEK)) == 2
    with warehouse.update() as txn:
        txn.write("notes", txn.read("notes"), by="week_key")
    assert len(list_partition_files(warehouse, WEEK)) == 1
    assert warehouse.snapshot().read("notes").count() == 6


def test_failed_transaction_commits_nothing(spark, warehouse):
    with pytest.raises(ZeroDivisionError), warehouse.update() as txn:
        txn.write("notes", create_df(spark, SCHEMA, []))
        txn.progress["step"] = 1 / 0
    assert collect_sorted_tuples(warehouse.snapshot().read("notes")) == ROWS
    assert warehouse.snapshot().version == 1


def test_second_concurrent_commit_fails(warehouse):
    with pytest.raises(FileExistsError), warehouse.update() as slow_txn:
        slow_txn.progress["writer"] = "slow"
        with warehouse.update() as quick_txn:
            quick_txn.progress["writer"] = "quick"
    assert warehouse.snapshot().progress == {"writer": "quick"}


def test_reads_tables_from_catalog(spark, new_warehouse):
    new_warehouse().seed.read("week_config").createOrReplaceGlobalTempView(
        "week_config"
    )
    assert CatalogTables(spark, "global_temp").active_week().week_key == WEEK


def test_write_conf_is_restored_only_after_last_overlapping_transaction_ends(
    spark, new_warehouse, tmp_path
):
    conf_key = "spark.sql.maxConcurrentOutputFileWriters"
    first_warehouse = new_warehouse()
    original_value = spark.conf.get(conf_key)
    with ExitStack() as first_txn_stack:
        first_txn_stack.enter_context(first_warehouse.update())
        with Warehouse(str(tmp_path / "later"), first_warehouse.seed).update():
            override_value = spark.conf.get(conf_key)
            first_txn_stack.close()
            assert spark.conf.get(conf_key) == override_value != original_value
    assert spark.conf.get(conf_key) == original_value
