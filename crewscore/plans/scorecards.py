"""Compute scorecards from stored tables for the active week or for every rostered week."""

from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, expr, lit

from crewscore.folders import Folder, materialize_parquet
from crewscore.model.datasets import DATE_PARTS, FACT_KEY, FINDING
from crewscore.model.policy import DEFAULT_POLICY, Policy
from crewscore.operators.actuals import (
    ATTRIBUTION_COLUMNS,
    WEEK_AND_PERSON,
    join_actuals,
    count_actuals,
    weekly_actuals,
)
from crewscore.operators.enrichment import flag_tbc
from crewscore.operators.exports import RECORD_KEY, filter_valid_rows
from crewscore.operators.roster import with_week_key
from crewscore.operators.scoring import (
    SCORECARD_COLUMNS,
    SPLIT_INDICATORS,
    is_layer_in_scope,
    enrich_roster,
    score,
    with_targets,
)
from crewscore.operators.timelines import replay_runs
from crewscore.sources.tables import Tables
from crewscore.sources.warehouse import Transaction

HISTORY_TABLE = "scorecard_history"


def with_current_tbc_flag(tables: Tables, facts: DataFrame) -> DataFrame:
    """Recompute the TBC flag of unioned facts from the current TBC list, ignoring its value at load time."""
    return flag_tbc(facts, tables.read("tbc_subcategories"))


def read_enriched_roster(tables: Tables, week: Row | None = None) -> DataFrame:
    """Read the roster for one configured week or all weeks, and enrich it for scoring. Includes all layers."""
    if week is None:
        roster = with_week_key(tables.read("weekly_roster"))
    else:
        roster = tables.roster_of(week).withColumn(
            "week_key", lit(week.week_key).cast("string")
        )
    return enrich_roster(roster, tables.read("cohort_allow_list"))


def compute_active_week_actuals(tables: Tables) -> DataFrame:
    """Join the active week's enriched roster to its actuals, reading only that week's facts."""
    week = tables.active_week()
    actuals = count_actuals(
        with_current_tbc_flag(tables, tables.facts_of(week)), by=["person_id"]
    )
    return join_actuals(read_enriched_roster(tables, week), actuals, ["person_id"])


def score_active_week(tables: Tables, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Score the active week. ``SCORECARD_COLUMNS`` are user-facing; other columns are for downstream jobs."""
    return score(
        compute_active_week_actuals(tables).filter(is_layer_in_scope(policy)), policy
    )


def score_history(tables: Tables, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Score every rostered week in one pass."""
    return _score_weeks(
        tables,
        read_enriched_roster(tables).filter(is_layer_in_scope(policy)),
        tables.facts(),
        policy,
    )


def rescore_history(
    tables: Tables, facts: DataFrame, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Rescore all weeks from the given unioned ``facts``, with the stored facts' score as ``stored_total``."""
    roster = read_enriched_roster(tables).filter(is_layer_in_scope(policy))
    baseline = _score_weeks(tables, roster, tables.facts(), policy).withColumnRenamed(
        "ach_total", "stored_total"
    )
    return _score_weeks(
        tables, baseline.select(*roster.columns, "stored_total"), facts, policy
    )


def rescore_changes(
    tables: Tables, export_rows: DataFrame, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Rescore the person-weeks whose counts the exports would change, with the old score as ``stored_total``."""
    columns = (*ATTRIBUTION_COLUMNS, *DATE_PARTS)
    facts = tables.facts().select(*FACT_KEY, *columns, "week_key")
    export_keys = (
        filter_valid_rows(export_rows)
        .select(*RECORD_KEY)
        .distinct()
        .withColumn("is_sent", lit(True))
    )
    candidates = (
        facts.join(export_keys, list(RECORD_KEY), "left")
        .filter("is_sent OR week_key IS NULL")
        .drop("is_sent")
    )
    before = materialize_parquet(candidates, Folder.scratch(tables.spark, "changes"))
    after = replay_runs(before, export_rows, columns)

    # A single aggregation counts the stored facts (sign 0) and the candidates before (-1) and after (+1) the exports.
    signed_dfs = [
        df.withColumn("sign", lit(sign))
        for sign, df in enumerate([before, facts, after], start=-1)
    ]
    unioned = (
        signed_dfs[0]
        .unionByName(signed_dfs[1])
        .unionByName(signed_dfs[2])
        .filter("week_key IS NOT NULL")
    )
    actuals = count_actuals(
        with_current_tbc_flag(tables, unioned), by=[*WEEK_AND_PERSON, "sign"]
    )
    count_columns = [name for name in actuals.columns if name.endswith("_actual")]
    stored_counts = (
        expr(f"sum(IF(sign = 0, {name}, 0)) AS {name}") for name in count_columns
    )
    deltas = array(*(F.sum(col("sign") * col(name)) for name in count_columns)).alias(
        "changes"
    )
    changed = (
        actuals.groupBy(*WEEK_AND_PERSON)
        .agg(*stored_counts, deltas)
        .filter("exists(changes, n -> n != 0)")
    )

    roster = (
        read_enriched_roster(tables)
        .filter(is_layer_in_scope(policy))
        .join(changed, list(WEEK_AND_PERSON))
    )
    baseline = score(roster, policy).select(
        *roster.columns, col("ach_total").alias("stored_total")
    )
    new_counts = {
        name: col(name) + col("changes")[index]
        for index, name in enumerate(count_columns)
    }
    return score(baseline.withColumns(new_counts), policy)


def _score_weeks(
    tables: Tables, roster: DataFrame, facts: DataFrame, policy: Policy
) -> DataFrame:
    return score(
        join_actuals(roster, weekly_actuals(with_current_tbc_flag(tables, facts))),
        policy,
    )


def compute_target_history(
    tables: Tables, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Compute targets for every rostered week. Findings are the only facts required."""
    actuals = weekly_actuals(tables.facts([FINDING]), SPLIT_INDICATORS)
    return with_targets(
        join_actuals(
            read_enriched_roster(tables).filter(is_layer_in_scope(policy)), actuals
        ),
        policy,
    )


def store_history(
    draft: Transaction,
    policy: Policy = DEFAULT_POLICY,
    mondays: Collection[date] | None = None,
) -> None:
    """Write the scorecard history partitioned by week. If ``mondays`` is given, score and replace only those weeks."""
    columns = ("week_start_date", *SCORECARD_COLUMNS)
    if mondays is None:
        draft.write(
            HISTORY_TABLE,
            score_history(draft, policy).select(*columns),
            by="week_start_date",
        )
        return
    facts = draft.facts().filter(
        col("week_key").isin([f"{monday:%G-W%V}" for monday in mondays])
    )
    roster = read_enriched_roster(draft).filter(
        is_layer_in_scope(policy) & col("week_start_date").isin(list(mondays))
    )
    scorecards = _score_weeks(draft, roster, facts, policy)
    draft.replace_periods(
        HISTORY_TABLE, scorecards.select(*columns), "week_start_date", mondays
    )
