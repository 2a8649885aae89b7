"""Tests that compare sketch estimates with exact results and evaluate models on held-out data."""

from collections import Counter, defaultdict
from datetime import date, timedelta

import numpy as np
import pandas as pd
import pytest

from crewscore.learning.profiles import PROFILE_COLUMNS, cluster_profiles
from crewscore.model.datasets import DATASETS
from crewscore.model.schemas import SCHEMAS
from crewscore.operators import sketches
from crewscore.queries import audits, findings, findings_sql, learning, scoring_sql
from crewscore.queries.shared_sql import (
    CREATED_AT,
    FACTS_CTE,
    TBC_LABELS,
    label,
    strip,
    trim,
)
from tests.support import (
    MONDAY,
    WEEK,
    assert_same_rows,
    collect_dicts,
    create_df,
    read_rows,
    run_sql,
    collect_sorted_tuples,
    write_tables,
)

ATTRIBUTED_FACTS_CTE = f"WITH {FACTS_CTE}, named AS (SELECT dataset, week_key, {trim('person_id')} AS id FROM facts WHERE id <> '')"
TEST_WEEK_START: date = MONDAY - timedelta(weeks=1)


def fetch_sql_tuples(data_dir: str, sql: str) -> list[tuple]:
    return [tuple(row.values()) for row in run_sql(data_dir, sql).to_pylist()]


def compute_auc(rows: list[dict], label_col: str) -> float:
    labelled_pdf = pd.DataFrame([row for row in rows if row[label_col] is not None])
    n_positives = labelled_pdf[label_col].sum()
    rank_sum = labelled_pdf["risk"].rank()[labelled_pdf[label_col]].sum()
    return (rank_sum - n_positives * (n_positives + 1) / 2) / (
        n_positives * (len(labelled_pdf) - n_positives)
    )


def test_approx_active_people_within_error_bounds(spark, any_dir):
    sql = f"""{ATTRIBUTED_FACTS_CTE} SELECT dataset, week_key, count(*) AS n, count(DISTINCT id) FROM named
        WHERE week_key IS NOT NULL GROUP BY CUBE (dataset, week_key)"""
    exact = {row[:2]: row[2:] for row in fetch_sql_tuples(any_dir, sql)}
    estimated = {
        row[:2]: row[2:]
        for row in collect_sorted_tuples(audits.approx_active_people(spark, any_dir))
    }
    assert estimated.keys() == exact.keys()
    for group_key, (n_facts, n_people) in exact.items():
        assert estimated[group_key] == (
            n_facts,
            pytest.approx(n_people, rel=0.05, abs=2),
        )


def test_approx_heavy_reporters_within_error_bounds(spark, any_dir):
    sql = f"{ATTRIBUTED_FACTS_CTE} SELECT dataset, id, count(*) FROM named GROUP BY ALL"
    exact_counts = {row[:2]: row[2] for row in fetch_sql_tuples(any_dir, sql)}
    totals = Counter()
    for (dataset, _), count in exact_counts.items():
        totals[dataset] += count
    heavy_hitters = {
        row[:2]: row[2:]
        for row in collect_sorted_tuples(audits.approx_heavy_reporters(spark, any_dir))
    }
    assert {
        key for key, count in exact_counts.items() if count >= 0.01 * totals[key[0]]
    } <= heavy_hitters.keys()
    for key, (n_estimate, n_total) in heavy_hitters.items():
        assert n_total == totals[key[0]]
        assert (
            exact_counts[key] >= 0.005 * n_total >= abs(n_estimate - exact_counts[key])
        )


def test_sketches_stay_within_error_bounds_above_capacity(spark):
    person_id_expr = """CASE WHEN id % 3 = 0 THEN 'shared' WHEN id % 60 = 1 THEN 'busy' WHEN id % 300 = 2 THEN 'keen'
        ELSE string(id) END"""
    facts_df = spark.range(600_000).selectExpr(
        "'oak' AS dataset",
        "string(id % 7) AS week_key",
        f"{person_id_expr} AS person_id",
    )
    estimates = dict(
        collect_sorted_tuples(
            sketches.find_frequent_reporters(facts_df), "person_id", "n_estimate"
        )
    )
    assert estimates == pytest.approx({"shared": 200_000, "busy": 10_000}, abs=3_000)
    grand_total = (
        sketches.estimate_active_people(facts_df)
        .where("dataset IS NULL AND week_key IS NULL")
        .first()
    )
    assert grand_total.n_people == pytest.approx(388_003, rel=0.05)


def test_approx_open_age_quantiles_within_rank_error(spark, any_dir):
    ages = defaultdict(list)
    sql = f"""SELECT {label("subcategory")}, open_age_s FROM ({findings_sql.REFRESH_FINDING_ENRICHMENT})
        JOIN findings USING (record_id) WHERE open_age_s IS NOT NULL ORDER BY open_age_s"""
    for subcategory, age in fetch_sql_tuples(any_dir, sql):
        ages[subcategory].append(age)
    rows = collect_sorted_tuples(findings.approx_open_age_quantiles(spark, any_dir))
    assert {row[0]: row[1] for row in rows} == {
        subcategory: len(group) for subcategory, group in ages.items()
    }
    for subcategory, n, *estimates in rows:
        assert estimates == sorted(estimates)
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates):
            ranks = (
                rank
                for rank, age in enumerate(ages[subcategory], start=1)
                if age == estimate
            )
            assert any(abs(rank - quantile * n) <= 0.01 * n + 1 for rank in ranks)


def test_profile_clusters(spark, medium_dir):
    history_pdf = run_sql(
        medium_dir,
        f"FROM ({scoring_sql.SCORECARD_HISTORY}) WHERE ach_total IS NOT NULL",
    ).to_pandas()
    clusters_pdf = pd.DataFrame(
        collect_dicts(learning.score_profile_clusters(spark, medium_dir))
    )
    joined_pdf = history_pdf.merge(clusters_pdf, validate="one_to_one")
    assert len(joined_pdf) == len(history_pdf) == len(clusters_pdf)
    profiles = joined_pdf[list(PROFILE_COLUMNS)].to_numpy(float)
    centroids = joined_pdf.groupby("cluster_no")[list(PROFILE_COLUMNS)].mean()
    distances = np.linalg.norm(profiles[:, None] - centroids.to_numpy()[None], axis=2)
    assigned_distances = distances[
        np.arange(len(joined_pdf)), joined_pdf["cluster_no"] - 1
    ]
    assert list(centroids.index) == [1, 2, 3, 4]
    assert joined_pdf["distance"].to_numpy() == pytest.approx(assigned_distances)
    assert np.mean(assigned_distances <= distances.min(axis=1)) >= 0.95
    assert np.sum(assigned_distances**2) <= 0.65 * np.sum(
        (profiles - profiles.mean(axis=0)) ** 2
    )
    assert joined_pdf.groupby(list(PROFILE_COLUMNS))["cluster_no"].nunique().max() == 1


@pytest.mark.parametrize("n_profiles", [0, 1, 3, 4])
def test_up_to_k_distinct_profiles_get_one_cluster_each(spark, tmp_path, n_profiles):
    score_fields = ", ".join(
        f"{name} bigint" for name in ("ach_total", *PROFILE_COLUMNS)
    )
    schema = f"week_start_date date, block string, person_id string, {score_fields}"
    scores = [0] * 300 * min(n_profiles, 1) + [1, 2, 100][: max(n_profiles - 1, 0)]
    history_df = create_df(
        spark,
        schema,
        [(MONDAY, "N", str(i), *[score] * 9) for i, score in enumerate(scores)],
    )
    clusters_df = cluster_profiles(history_df, str(tmp_path / "centres"))
    assert set(collect_sorted_tuples(clusters_df, "cluster_no", "distance")) == {
        (i + 1, 0.0) for i in range(n_profiles)
    }
    assert spark.read.parquet(str(tmp_path / "centres")).count() == n_profiles


def test_red_week_risk(spark, any_dir, medium_dir):
    predictions_df = learning.learn_red_week_risk(spark, any_dir)
    sql = f"""SELECT *, ach_total < 75 AS is_red FROM ({scoring_sql.SCORECARD_HISTORY})
        WHERE is_red IS NOT NULL AND week_start_date = '{TEST_WEEK_START}'"""
    assert_same_rows(predictions_df.drop("risk"), run_sql(any_dir, sql).to_pylist())
    assert all(0 <= row["risk"] <= 1 for row in collect_dicts(predictions_df))
    if any_dir == medium_dir:
        assert compute_auc(collect_dicts(predictions_df), "is_red") >= 0.80


def test_red_week_risk_has_no_data_leakage_from_thursday_onward(
    spark, small_dir, tmp_path
):
    def is_after_cutoff(fact: dict) -> bool:
        is_thursday_or_later = fact["created_year"] == 2025 and fact["created_day"] in (
            2,
            3,
            4,
            5,
        )
        return fact["week_key"] == WEEK or (
            fact["week_key"] == "2025-W01" and is_thursday_or_later
        )

    def collect_predictions(data_dir: str) -> list[dict]:
        return collect_dicts(
            learning.learn_red_week_risk(spark, data_dir).orderBy("block", "person_id")
        )

    tables = {name: read_rows(small_dir, name) for name in SCHEMAS}
    for dataset in DATASETS:
        tables[dataset.table] = [
            fact for fact in tables[dataset.table] if not is_after_cutoff(fact)
        ]
    full_predictions = collect_predictions(small_dir)
    cutoff_predictions = collect_predictions(write_tables(tmp_path, **tables))
    assert [row["is_red"] for row in cutoff_predictions] != [
        row["is_red"] for row in full_predictions
    ]
    assert [row["risk"] for row in cutoff_predictions] == pytest.approx(
        [row["risk"] for row in full_predictions], abs=1e-6
    )


def test_overdue_risk(spark, any_dir, medium_dir):
    predictions_df = learning.learn_overdue_risk(spark, any_dir)
    sql = f"""SELECT *, CASE {label("status")} WHEN 'OVERDUE' THEN true WHEN 'CLOSED' THEN false END AS is_overdue
        FROM findings WHERE {CREATED_AT} >= '2024-12-16'"""
    assert_same_rows(predictions_df.drop("risk"), run_sql(any_dir, sql).to_pylist())
    assert all(0 <= row["risk"] <= 1 for row in collect_dicts(predictions_df))
    if any_dir == medium_dir:
        assert compute_auc(collect_dicts(predictions_df), "is_overdue") >= 0.65


def test_finding_subcategory(spark, any_dir, medium_dir):
    sql = f"SELECT *, nullif(upper({strip('subcategory')}), '') AS known_subcategory FROM findings"
    input_rows = run_sql(any_dir, sql).to_pylist()
    inference_rows = {
        row["record_id"]: row
        for row in input_rows
        if row["week_key"] == WEEK or row["known_subcategory"] is None
    }
    training_labels = {
        row["known_subcategory"]
        for row in input_rows
        if row["record_id"] not in inference_rows
    }
    tbc_labels = {name for name, in fetch_sql_tuples(any_dir, TBC_LABELS)}

    predictions_df = learning.learn_finding_subcategory(spark, any_dir)
    assert_same_rows(
        predictions_df.select("record_id", "known_subcategory"), inference_rows.values()
    )
    predictions = collect_dicts(predictions_df)
    prediction_by_description = {}
    for row in predictions:
        assert row["predicted"] in training_labels and row["predicted_tbc"] == (
            row["predicted"] in tbc_labels
        )
        assert (
            prediction_by_description.setdefault(
                inference_rows[row["record_id"]]["description"], row["predicted"]
            )
            == row["predicted"]
        )
    if any_dir == medium_dir:
        is_correct = [
            row["predicted"] == row["known_subcategory"]
            for row in predictions
            if row["known_subcategory"]
        ]
        assert np.mean(is_correct) >= 0.65
