"""Attendance, target and score calculations.

All arithmetic uses integers: in floating point, 23/40 is just below 57.5% and would incorrectly round down.
"""

from collections.abc import Iterable, Sequence
from functools import cache, reduce
from operator import add, or_

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    isnotnull,
    least,
    lit,
    nullifzero,
    shiftleft,
    shiftright,
    upper,
    when,
)

from crewscore.model.policy import CohortRule, Quota
from crewscore.model.schemas import DAYS


def half_up(numerator: Column, denominator: Column) -> Column:
    """Divide a non-negative integer by a positive integer, rounding half up."""
    doubled_quotient = call_function("div", shiftleft(numerator, 1), denominator)
    return shiftright(doubled_quotient + 1, 1)


@cache
def absent_days() -> Column:
    """Count the absent days in a roster row. Any non-null day value counts as an absence."""
    return _sum_columns(isnotnull(day).cast("int") for day in DAYS)


def present_days() -> Column:
    """Count the days in a roster row with no recorded absence, including future days."""
    return len(DAYS) - absent_days()


def is_in_special_cohort(
    layer: Column, department: Column, allow_listed: Column, rules: Sequence[CohortRule]
) -> Column:
    """Return whether a person matches any special cohort rule. Never null."""

    def matches_rule(rule: CohortRule) -> Column:
        matches_role = (layer == rule.layer) & upper(department).contains(
            rule.department_word
        )
        return matches_role & allow_listed if rule.allow_listed_only else matches_role

    return coalesce(reduce(or_, map(matches_rule, rules), lit(False)), lit(False))


def tiered_target(
    layer: Column, days_present: Column, quotas: Sequence[Quota]
) -> Column:
    """Compute the target from the days present and the layer's quota. ``quotas`` is ordered from layer 1."""
    branches = [
        when(
            layer == layer_num,
            days_present * quota.daily + quota.weekly if quota.daily else quota.weekly,
        )
        for layer_num, quota in enumerate(quotas, start=1)
    ]
    return coalesce(*branches)


def split_target(
    total: Column, first: Column, second: Column, default: tuple[int, int]
) -> Column:
    """Return the first share of ``total`` split in the ratio ``first:second``, or ``default`` if both are 0."""
    fallback = half_up(total * default[0], lit(sum(default)))
    return when(first + second > 0, half_up(total * first, first + second)).otherwise(
        fallback
    )


def capped_achievement(actual: Column, plan: Column, cap: int) -> Column:
    """Return ``actual`` as a percentage of ``plan``, capped at ``cap``. A plan of 0 scores 0."""
    return when(plan > 0, least(half_up(actual * 100, plan), lit(cap))).otherwise(0)


@cache
def composite_score(indicators: tuple[str, ...]) -> Column:
    """Average the rounded scores of indicators with a positive plan. Return null if there are none."""
    n_planned = _sum_columns(
        (col(f"{name}_plan") > 0).cast("int") for name in indicators
    )
    return half_up(
        _sum_columns(col(f"{name}_ach") for name in indicators), nullifzero(n_planned)
    )


def _sum_columns(columns: Iterable[Column]) -> Column:
    return reduce(add, columns)
