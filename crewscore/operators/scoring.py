"""Compute targets and scores. Once actuals are joined to the roster, scoring is only a projection."""

from datetime import date
from functools import lru_cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    date_add,
    explode,
    expr,
    greatest,
    inline,
    lit,
    sequence,
    struct,
    when,
    zeroifnull,
    zip_with,
)

from crewscore.functions.dates import creation_time, date_literal
from crewscore.functions.scores import (
    capped_achievement,
    composite_score,
    present_days,
    is_in_special_cohort,
    split_target,
    tiered_target,
)
from crewscore.functions.text import layer_number
from crewscore.model.labels import SCORECARD_VIEW_LABELS
from crewscore.model.policy import DEFAULT_POLICY, INDICATORS, SOURCE_LABELS, Policy
from crewscore.model.schemas import DAYS
from crewscore.operators.actuals import join_actuals, count_actuals

SCORECARD_COLUMNS = tuple(SCORECARD_VIEW_LABELS)
PLAN_COLUMNS = tuple(f"{name}_plan" for name in INDICATORS)

# The only actuals on which targets depend.
SPLIT_INDICATORS = tuple(SOURCE_LABELS)


def enrich_roster(roster: DataFrame, allow_list: DataFrame) -> DataFrame:
    """Add the inputs every policy needs: ``layer_num``, ``present_days`` and ``allow_listed``."""
    allowed = (
        allow_list.select("person_id").distinct().withColumn("allow_listed", lit(True))
    )
    enriched = roster.withColumns(
        {"layer_num": layer_number("layer"), "present_days": present_days()}
    )
    return enriched.join(allowed, "person_id", "left").fillna({"allow_listed": False})


def is_layer_in_scope(policy: Policy = DEFAULT_POLICY) -> Column:
    """Return whether the policy scores an enriched roster row's layer. Never null."""
    return coalesce(col("layer_num").isin(*range(1, policy.top_layer + 1)), lit(False))


def is_special(policy: Policy = DEFAULT_POLICY) -> Column:
    """Return whether an enriched roster row belongs to the policy's special cohort."""
    return is_in_special_cohort(
        col("layer_num"), col("department"), col("allow_listed"), policy.cohort
    )


def with_targets(people: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Add the eight plans, and the ``basis`` of the two finding plans, to enriched roster rows with actuals."""
    # A single-row generator blocks predicate pushdown. Without it, a filter on a score would inline
    # every plan expression many times, making the generated code too large to compile.
    with_plans = people.withColumn("basis", _target_basis(policy)).select(
        "*", inline(array(_plans(policy)))
    )
    return with_plans.withColumn("tbc_plan", expr("inspection_plan + hazard_plan"))


def score(people: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Add plans, capped achievements and ``ach_total`` to enriched roster rows with actuals."""
    scored = with_targets(people, policy).withColumn("_ach", _achievements(policy.cap))
    ach_columns = (
        f"_ach[{index}] AS {name}_ach" for index, name in enumerate(INDICATORS)
    )
    return scored.selectExpr("* EXCEPT (_ach)", *ach_columns).withColumn(
        "ach_total", composite_score(policy.in_total)
    )


@lru_cache
def _target_basis(policy: Policy) -> Column:
    return (
        when(col("present_days") <= policy.exempt_days, "exempt")
        .when(~is_special(policy), "fixed")
        .when(expr("inspection_actual + hazard_actual > 0"), "own_split")
        .otherwise("default_split")
    )


@lru_cache
def _plans(policy: Policy) -> Column:
    layer = col("layer_num")
    present = col("present_days")
    is_exempt = expr("basis = 'exempt'")
    is_fixed = expr("basis = 'fixed'")
    split = split_target(
        present, col("inspection_actual"), col("hazard_actual"), policy.default_split
    )
    targets = {
        name: tiered_target(layer, present, quotas)
        for name, quotas in policy.quotas.items()
    }
    targets["inspection"] = when(is_fixed, targets["inspection"]).otherwise(split)
    targets["hazard"] = when(is_fixed, targets["hazard"]).otherwise(present - split)
    plans = {
        name: zeroifnull(when(~is_exempt, target)).cast("bigint")
        for name, target in targets.items()
    }
    return struct(*(plan.alias(f"{name}_plan") for name, plan in plans.items()))


@lru_cache
def _achievements(cap: int) -> Column:
    # Use one expression over arrays: eight copies would make the generated method too large to JIT-compile.
    actuals = array(*(f"{name}_actual" for name in INDICATORS))
    plans = array(*PLAN_COLUMNS)
    return zip_with(
        actuals, plans, lambda actual, plan: capped_achievement(actual, plan, cap)
    )


def compare_policies(
    people: DataFrame, trial: Policy, default: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Compare each row's total under two policies, using the same actuals."""
    baseline = score(people, default).select(
        *people.columns, col("ach_total").alias("default_total")
    )
    totals = score(baseline, trial).withColumn(
        "trial_total", when(is_layer_in_scope(trial), col("ach_total"))
    )
    return totals.selectExpr(
        "block",
        "person_id",
        "default_total",
        "trial_total",
        "trial_total - default_total AS total_change",
    )


def find_shortfalls(scorecard: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Return one row per unmet target."""
    measures = ", ".join(
        f"'{name}', {name}_plan, {name}_actual, {name}_ach, {name in policy.in_total}"
        for name in INDICATORS
    )
    unpivot = f"stack({len(INDICATORS)}, {measures}) AS (indicator, n_plan, n_actual, ach, in_total)"
    unmet = scorecard.selectExpr("block", "person_id", unpivot).filter(
        "n_actual < n_plan"
    )
    return unmet.selectExpr(
        "block",
        "person_id",
        "indicator",
        "n_plan",
        "n_actual",
        "n_plan - n_actual AS n_missing",
        "ach",
        "in_total",
    )


def compute_daily_progress(
    people: DataFrame, facts: DataFrame, monday: date, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Score a week's enriched roster rows for each day, using the facts created up to that ``report_date``.

    Facts are pre-aggregated by day, so only the counts are exploded to compute the running totals.
    """
    start_date = date_literal(monday)
    end_date = date_add(date_literal(monday), len(DAYS) - 1)
    created_on = creation_time().cast("date")
    dated_facts = facts.filter(created_on <= end_date).withColumn(
        "counts_from", greatest(created_on, start_date)
    )
    daily_actuals = count_actuals(dated_facts, by=["person_id", "counts_from"])
    exploded = daily_actuals.withColumn(
        "report_date", explode(sequence("counts_from", end_date))
    )
    totals = (F.sum(name).alias(name) for name in daily_actuals.columns[2:])
    cumulative_actuals = exploded.groupBy("person_id", "report_date").agg(*totals)
    person_days = people.withColumn(
        "report_date", explode(sequence(start_date, end_date))
    )
    return score(
        join_actuals(person_days, cumulative_actuals, ["person_id", "report_date"]),
        policy,
    )
