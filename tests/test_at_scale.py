"""Tests for query plans and for large-data and skew handling, with those code paths forced on small inputs."""

import random
import re
from collections import Counter
from unittest.mock import Mock

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, spark_partition_id, translate, upper

from crewscore.folders import get_checkpoint_root
from crewscore.learning.subcategories import train_and_predict
from crewscore.model.policy import ScoreBands, ReportStyle
from crewscore.operators import graphs, joins, reports
from crewscore.operators.graphs import connected_components
from crewscore.operators.identity import identity_groups
from crewscore.operators.patches import DATE_VERSIONS_COLUMN, build_patches
from crewscore.operators.ranking import add_row_numbers, top_n_per_group
from crewscore.plans.scorecards import score_active_week
from crewscore.queries.index import QUERIES
from crewscore.session import configured
from crewscore.sources.tables import ParquetTables
from tests.support import (
    AS_OF,
    make_date_columns,
    make_export_rows,
    create_df,
    table,
    collect_sorted_tuples,
)
from tests.test_against_sql import compare

CLUSTER_LIKE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


@pytest.fixture(autouse=True)
def like_a_cluster(spark):
    with configured(spark, CLUSTER_LIKE_CONF):
        yield


@pytest.fixture
def plan_of(capsys):
    def explain(df: DataFrame) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def test_row_numbers_and_top_n_across_range_partitions(spark):
    rng = random.Random(7)
    rows = [
        (rng.choice(["hot", "hot", "a", "b", None]), rng.randrange(50), row_id)
        for row_id in range(3000)
    ]
    team_counts, expected = Counter(), []
    for overall_rank, row in enumerate(
        sorted(rows, key=lambda row: (-row[1], row[2])), start=1
    ):
        team_counts[row[0]] += 1
        expected.append((row[2], overall_rank, team_counts[row[0]]))

    input_df = create_df(spark, "team string, points int, id int", rows)
    order_by = [desc("points"), "id"]
    numbered_df = add_row_numbers(input_df, order_by, overall=[], in_team=["team"])
    assert collect_sorted_tuples(numbered_df, "id", "overall", "in_team") == sorted(
        expected
    )
    for n in (3, 1100):
        expected_top_n = sorted(
            (row_id, rank) for row_id, _, rank in expected if rank <= n
        )
        assert (
            collect_sorted_tuples(
                top_n_per_group(input_df, ["team"], order_by, n, "place"), "id", "place"
            )
            == expected_top_n
        )


@pytest.mark.parametrize("is_counted", [False, True])
def test_salted_join_distributes_hot_key_across_partitions(spark, is_counted):
    skewed_df = spark.range(20_000).selectExpr("id", "'hot' AS key")
    lookup_df = create_df(spark, "key string, count bigint", [("hot", 20_000)])
    joined_df = joins.spread_join(
        skewed_df,
        lookup_df,
        ["key"],
        ["id"],
        rows_per_task=500,
        counts=lookup_df if is_counted else None,
    )
    partition_sizes = [
        size
        for _, size in collect_sorted_tuples(
            joined_df.groupBy(spark_partition_id()).count()
        )
    ]
    assert sum(partition_sizes) == 20_000 and max(partition_sizes) < 20_000 / 3


def test_salted_join_replicates_only_hot_keys(spark, monkeypatch):
    skewed_df = spark.range(3000).selectExpr("id", "IF(id < 1000, id, -1) AS key")
    original_join = type(skewed_df).join
    right_dfs = []

    def spy_join(left, right, *args):
        right_dfs.append(right)
        return original_join(left, right, *args)

    monkeypatch.setattr(type(skewed_df), "join", spy_join)
    joined_df = joins.spread_join(
        skewed_df, spark.range(-1, 1000).toDF("key"), ["key"], ["id"], rows_per_task=500
    )
    assert (joined_df.count(), right_dfs[-1].count()) == (3000, 1000 + 4)


def test_connected_components_across_batches(spark):
    nodes = random.Random(5).sample(range(24), 24)
    chains = (nodes[:18], nodes[18:])
    edges = [
        (max(pair), min(pair)) for chain in chains for pair in zip(chain, chain[1:])
    ]
    edges_df = create_df(spark, "high int, low int", edges)
    expected = sorted(
        (node, min(chain)) for chain in chains for node in chain if node != min(chain)
    )
    assert (
        collect_sorted_tuples(connected_components(edges_df, batch_links=4)) == expected
    )


def test_connected_components_stays_distributed_for_small_graph(spark, monkeypatch):
    large_star_spy = Mock(wraps=graphs._large_star)
    monkeypatch.setattr(graphs, "_large_star", large_star_spy)
    edges_df = spark.range(1, 9, numPartitions=4).selectExpr(
        "id AS high", "id - 1 AS low"
    )
    assert collect_sorted_tuples(connected_components(edges_df.union(edges_df))) == [
        (node, 0) for node in range(1, 9)
    ]
    assert large_star_spy.called


def test_build_patches_collects_only_dates_per_archive_for_hot_key(spark, plan_of):
    records = [
        {"record_id": "1", "description": f"text {i}", **make_date_columns(2025, 1, 7)}
        for i in range(3000)
    ]
    rows = [
        row
        for i, record in enumerate(records)
        for row in make_export_rows(11, "finding", record, archive=f"{i:04d}")
    ]
    patches_df = build_patches(
        table(spark, "export_rows", rows).repartition(3), load="archive_name"
    )
    assert collect_sorted_tuples(
        patches_df.select("description", F.size(DATE_VERSIONS_COLUMN))
    ) == [("text 2999", 3000)]
    per_archive_plan_lines = re.findall(
        r".*struct\(layout.*archive_name.* AS variant.*", plan_of(patches_df)
    )
    assert per_archive_plan_lines and not any(
        "description" in line for line in per_archive_plan_lines
    )


def test_classifier_distinguishes_high_cardinality_subcategories(spark, tmp_path):
    word = translate(col("id").cast("string"), "0123456789", "abcdefghij")
    findings_df = spark.range(20_000).select(
        upper(word).alias("subcategory"), word.alias("description")
    )
    assert (
        train_and_predict(findings_df, findings_df, str(tmp_path))
        .filter("predicted = subcategory")
        .count()
        == 20_000
    )


@pytest.mark.parametrize(
    "name",
    [
        "grid_range_scan",
        "roster_stale_people",
        "roster_week_changes",
        "scorecard_evidence",
    ],
)
def test_salted_joins_preserve_query_results(spark, odd_dir, name, monkeypatch):
    monkeypatch.setattr(joins, "ROWS_PER_TASK", 3)
    compare(spark, odd_dir, name)


@pytest.mark.parametrize(
    "size", [0, joins.MAX_INLINE_ROWS // 2, joins.MAX_INLINE_ROWS * 2]
)
def test_add_lookup_flag_preserves_row_count_for_any_lookup_size(spark, size):
    lookup_df = create_df(
        spark, "value int", [(value,) for value in [*range(size), *range(size), None]]
    )
    input_df = create_df(spark, "id int", [(None,), (0,), (300,), (9999,)])
    flagged_df = joins.add_lookup_flag(input_df, "flag", col("id"), lookup_df, ["id"])
    assert collect_sorted_tuples(flagged_df) == [
        (None, False),
        (0, size > 0),
        (300, size > 300),
        (9999, False),
    ]


def test_cluster_requires_shared_checkpoint_dir():
    session = Mock(
        **{
            "conf.get.return_value": None,
            "sparkContext.getCheckpointDir.return_value": None,
        }
    )
    session.sparkContext.master = "yarn"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_root(session)
    session.conf.get.return_value = "hdfs:///shared"
    assert get_checkpoint_root(session) == "hdfs:///shared"
    session.sparkContext.setCheckpointDir.assert_called_once_with("hdfs:///shared")


def test_delivery_manifest_with_recipients_above_inline_limit(spark):
    indices = range(joins.MAX_INLINE_ROWS + 5)
    recipients_df = create_df(
        spark,
        "recipient_no bigint, recipient string",
        [(i * 3, "group") for i in indices],
    )
    report_df = create_df(
        spark, "department string", [("HR_GA",), ("HR GA",), ("HR GA",)]
    )
    manifest = collect_sorted_tuples(
        reports.delivery_manifest(report_df, recipients_df, AS_OF),
        "recipient_no",
        "send_no",
        "department",
    )
    assert manifest == [
        (i * 3, *message) for i in indices for message in [(1, "HR GA"), (2, "HR_GA")]
    ]


def test_department_report_without_row_limit_includes_all_people(spark, odd_dir):
    scorecard_df = score_active_week(ParquetTables(spark, odd_dir))
    report_df = reports.department_report(
        scorecard_df, AS_OF, ReportStyle("KPI", 0, ScoreBands(0, 0, green="go"))
    )
    leaderboard_df = reports.full_leaderboard(scorecard_df).filter(
        "department IS NOT NULL"
    )
    assert collect_sorted_tuples(
        report_df, "block", "person_id", "rank_no"
    ) == collect_sorted_tuples(leaderboard_df, "block", "person_id", "department_rank")
    assert set(
        collect_sorted_tuples(report_df.selectExpr("left(title, 4)", "total_band"))
    ) == {("KPI ", "go")}


def test_long_chain_and_hot_badge_each_form_one_identity_group(spark, monkeypatch):
    monkeypatch.setattr(joins, "ROWS_PER_TASK", 50)
    chain = [f"c{i:03d}" for i in range(200)]
    random.Random(3).shuffle(chain)
    pairs = [
        (person_id, f"link{i + offset}")
        for i, person_id in enumerate(chain)
        for offset in (0, 1)
    ]
    pairs += [(f"h{i:03d}", "shared") for i in range(300)] + [("alone", None)]
    groups_df = identity_groups(create_df(spark, "person_id string, sid string", pairs))
    group_sizes = Counter(
        collect_sorted_tuples(groups_df, "group_id", "n_ids", "n_badges")
    )
    assert group_sizes == {
        ("c000", 200, 201): 200,
        ("h000", 300, 1): 300,
        ("alone", 1, 0): 1,
    }


def test_scorecard_scans_fact_tables_once_with_filter_pushdown_and_column_pruning(
    spark, small_dir, plan_of
):
    plan = plan_of(QUERIES["weekly_scorecard"](spark, small_dir))
    assert len(re.findall(r"PushedFilters: .*EqualTo\(week_key,2025-W02\)", plan)) == 4
    assert (
        len(re.findall(r"PushedFilters: .*EqualTo\(week_start_date,2025-01-06\)", plan))
        == 1
    )
    assert plan.count("ReadSchema") == 6
    assert "description" not in plan and "created_year" not in plan


@pytest.mark.parametrize("name", ["department_report", "roster_sheet_rows"])
def test_window_group_limit_is_applied_before_shuffle(spark, small_dir, plan_of, name):
    assert re.search(
        r"row_number\(\), \d+, Partial", plan_of(QUERIES[name](spark, small_dir))
    )


@pytest.mark.parametrize(
    "name",
    [
        "weekly_scorecard",
        "full_leaderboard",
        "overdue_urgency_order",
        "scorecard_evidence",
        "percent_text_bands",
    ],
)
def test_plan_has_no_python_udf_cross_join_broadcast_or_single_partition(
    spark, small_dir, plan_of, name
):
    plan = plan_of(QUERIES[name](spark, small_dir))
    assert not re.search(
        "Python|MapInArrow|CartesianProduct|NestedLoop|Broadcast|SinglePartition", plan
    )
