"""Activity counts per person.

All eight indicators are computed with one scan of the unioned facts and one aggregation. Partial aggregation
handles skew: even a shared login with a third of all records is shuffled as one row per task.
"""

from collections.abc import Sequence
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    concat_ws,
    explode,
    expr,
    split,
    trim,
    when,
)

from crewscore.functions.dates import creation_time
from crewscore.functions.text import normalize_label
from crewscore.model.datasets import COACHING, FACT_KEY, FINDING, KEY, OAK, OBSERVATION
from crewscore.model.policy import INDICATORS, SOURCE_LABELS, TOOL_MODE_LABELS
from crewscore.operators.joins import spread_join

WEEK_AND_PERSON = ("week_key", "person_id")

# Data columns that determine which person and indicators a fact is attributed to.
ATTRIBUTION_COLUMNS = ("person_id", "tool_mode", "finding_source", "subcategory")


@cache
def credit_rules() -> dict[str, Column]:
    """Return a predicate per indicator that matches the facts it counts. ``tbc`` requires the ``tbc`` flag column."""
    dataset = col("dataset")
    source = normalize_label("finding_source")
    mode = normalize_label("tool_mode")
    is_finding = dataset == FINDING.name
    uses_tools = dataset != COACHING.name
    return {
        **{
            name: is_finding & source.isin(*labels)
            for name, labels in SOURCE_LABELS.items()
        },
        "tbc": is_finding & col("tbc"),
        **{
            activity.name: dataset == activity.name
            for activity in (OAK, OBSERVATION, COACHING)
        },
        **{
            name: uses_tools & mode.isin(*labels)
            for name, labels in TOOL_MODE_LABELS.items()
        },
    }


def trim_person_id(facts: DataFrame) -> DataFrame:
    """Trim ``person_id`` to get the ID that each fact is attributed to."""
    return facts.withColumn("person_id", trim("person_id"))


def filter_attributed_facts(facts: DataFrame) -> DataFrame:
    """Trim ``person_id`` and drop facts where it is null or empty."""
    return trim_person_id(facts).filter("person_id != ''")


def count_actuals(
    facts: DataFrame,
    indicators: Sequence[str] = INDICATORS,
    by: Sequence[str] = WEEK_AND_PERSON,
) -> DataFrame:
    """Aggregate unioned facts by group into ``<indicator>_actual`` counts and an ``n_facts`` total."""
    flagged_facts = trim_person_id(facts).select(
        *by, *(credit_rules()[name].alias(name) for name in indicators)
    )
    count_exprs = (expr(f"count_if({name}) AS {name}_actual") for name in indicators)
    return flagged_facts.groupBy(*by).agg(*count_exprs, expr("count(*) AS n_facts"))


def weekly_actuals(
    facts: DataFrame, indicators: Sequence[str] = INDICATORS
) -> DataFrame:
    """Count actuals per week and person, including people not on the roster. Facts with a null week are excluded."""
    return count_actuals(facts.filter("week_key IS NOT NULL"), indicators)


def join_actuals(
    roster: DataFrame, actuals: DataFrame, join_keys: Sequence[str] = WEEK_AND_PERSON
) -> DataFrame:
    """Left join actuals to the roster, defaulting counts to zero. A person in two blocks gets full counts in both."""
    count_columns = [name for name in actuals.columns if name not in join_keys]
    return roster.join(actuals, list(join_keys), "left").fillna(0, count_columns)


def evidence(roster: DataFrame, facts: DataFrame) -> DataFrame:
    """Join a week's roster to each person's facts, returning one row per roster row, fact and matching indicator."""
    indicators = array(
        *(when(condition, name) for name, condition in credit_rules().items())
    )
    tagged_facts = trim_person_id(facts).select(
        "person_id",
        *FACT_KEY,
        creation_time().alias("created_at"),
        concat_ws(",", indicators).alias("credits"),
    )
    matched = spread_join(
        tagged_facts.filter("credits != ''"),
        roster.select("block", "person_id"),
        ["person_id"],
        [KEY],
    )
    indicator = explode(split("credits", ",")).alias("indicator")
    return matched.select("block", "person_id", indicator, *FACT_KEY, "created_at")
