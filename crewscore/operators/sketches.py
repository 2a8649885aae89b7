"""Approximate aggregations over the full history that shuffle fixed-size sketches instead of every ID or age."""

import math
from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    count,
    expr,
    get,
    hll_sketch_agg,
    inline,
    percentile_approx,
)

from crewscore.functions.text import normalize_label
from crewscore.operators.actuals import filter_attributed_facts

AGE_QUANTILES = {"p50_s": 0.5, "p90_s": 0.9, "p99_s": 0.99}


def estimate_active_people(facts: DataFrame, log2_registers: int = 15) -> DataFrame:
    """Estimate distinct people per dataset and week, with subtotals in which the rolled-up column is null.

    Each fact is added to one HyperLogLog sketch and subtotals merge sketches. The default size has a
    standard error of about 0.6%.
    """
    sketches = (
        filter_attributed_facts(facts)
        .filter("week_key IS NOT NULL")
        .groupBy("dataset", "week_key")
        .agg(
            count("*").alias("n"),
            hll_sketch_agg("person_id", log2_registers).alias("people"),
        )
    )
    aggregates = (
        expr("coalesce(sum(n), 0) AS n_facts"),
        expr("hll_sketch_estimate(hll_union_agg(people)) AS n_people"),
    )
    grouped = sketches.groupingSets(
        [["dataset", "week_key"], ["dataset"], ["week_key"]], "dataset", "week_key"
    )
    return grouped.agg(*aggregates).unionByName(
        sketches.agg(*aggregates), allowMissingColumns=True
    )


def estimate_age_quantiles(
    open_findings: DataFrame,
    quantiles: Mapping[str, float] = AGE_QUANTILES,
    rank_error: float = 0.001,
) -> DataFrame:
    """Estimate ``age_s`` quantiles per subcategory. Each is an observed age within ``rank_error`` of the true rank."""
    ages = percentile_approx(
        "age_s", list(quantiles.values()), math.ceil(1 / rank_error)
    )
    groups = (
        open_findings.filter("age_s IS NOT NULL")
        .groupBy(normalize_label("subcategory").alias("subcategory"))
        .agg(count("*").alias("n_findings"), ages.alias("ages"))
    )
    quantile_columns = (
        get("ages", index).alias(name) for index, name in enumerate(quantiles)
    )
    return groups.select("subcategory", "n_findings", *quantile_columns)


def find_frequent_reporters(facts: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Find all logins that filed at least ``min_share`` of a dataset, and none that filed under half of that.

    The frequent-items sketch has an error of at most 3.5 / capacity of the total. The capacity keeps that well
    under a quarter of ``min_share``, so a threshold of three quarters satisfies both guarantees.
    """
    top_k = math.ceil(2 / min_share)
    capacity = math.ceil(50 / min_share)
    sketches = (
        filter_attributed_facts(facts)
        .groupBy("dataset")
        .agg(
            expr(f"approx_top_k(person_id, {top_k}, {capacity}) AS top"),
            count("*").alias("n_total"),
        )
    )
    estimates = sketches.select(
        "dataset", inline("top").alias("person_id", "n_estimate"), "n_total"
    )
    return estimates.filter(col("n_estimate") >= col("n_total") * (0.75 * min_share))
