"""Reconstruct record versions across multiple loads in a single pass.

Rows are first reduced to one per key and load, so window partitions are bounded by the number of
loads, however many duplicates a key has.
"""

from collections.abc import Sequence
from datetime import datetime
from functools import lru_cache

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_contains,
    coalesce,
    col,
    count_distinct,
    expr,
    get,
    isnotnull,
    lag,
    lead,
    lit,
    max_by,
    nvl2,
    row_number,
    split,
    stack,
    struct,
    when,
)

from crewscore.functions.dates import (
    seconds_until_due,
    iso_week_key,
    time_literal,
    timestamp_from_parts,
)
from crewscore.functions.text import normalize_label
from crewscore.model.datasets import DATE_PARTS, KEY
from crewscore.model.policy import OverdueRule
from crewscore.operators.corrective import (
    OVERDUE_INPUTS,
    may_become_overdue,
    overdue_filter,
)
from crewscore.operators.enrichment import backfill_week
from crewscore.operators.exports import (
    LINEAGE_COLUMNS,
    LOAD_ORDER,
    RECORD_KEY,
    filter_valid_rows,
)
from crewscore.operators.joins import split_by_keys
from crewscore.operators.patches import DATE_VERSIONS_COLUMN, build_patches
from crewscore.operators.upserts import upsert


def upsert_in_turn(
    facts: DataFrame,
    patches: DataFrame,
    keys: Sequence[str],
    first_run: datetime | None = None,
) -> DataFrame:
    """Upsert patches from several loads, backfilling week keys between loads and never overwriting them.

    A stored record without a week key derives it from its stored date, unless that date is corrected
    by ``first_run``, the load that has no backfill before it.
    """
    merged = upsert(
        facts.withColumn("_stored_date", struct(*DATE_PARTS)), patches, keys
    )
    with_weeks = merged.withColumn(
        "week_key", coalesce("week_key", _first_intermediate_week(first_run))
    )
    return backfill_week(with_weeks.drop("_stored_date", DATE_VERSIONS_COLUMN))


@lru_cache
def _first_intermediate_week(first_run: datetime | None) -> Column:
    """Return the first valid week a record has at the start of any of its loads, excluding ``first_run``."""

    def build_state(dated_at: Column, load: Column, parts: Sequence[Column]) -> Column:
        return struct(
            dated_at.alias("dated_at"), load.alias("load"), array(*parts).alias("parts")
        )

    def merge_version(acc: Column, version: Column) -> Column:
        parts = [acc["parts"][index] for index in range(len(DATE_PARTS))]
        pre_load_ts = when(
            ~acc["load"].eqNullSafe(version["load"]), timestamp_from_parts(*parts)
        )
        updated_parts = [
            nvl2(version[name], version[name]["value"], old)
            for name, old in zip(DATE_PARTS, parts)
        ]
        return build_state(
            coalesce(acc["dated_at"], pre_load_ts), version["load"], updated_parts
        )

    first_load = time_literal(first_run).cast("string")
    initial_state = build_state(
        time_literal(None),
        first_load,
        [col(f"_stored_date.{name}") for name in DATE_PARTS],
    )
    return aggregate(
        DATE_VERSIONS_COLUMN,
        initial_state,
        merge_version,
        lambda acc: iso_week_key(acc["dated_at"]),
    )


def replay_runs(
    facts: DataFrame, export_rows: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Update ``columns`` of the unioned facts as if each ``run_at`` had been loaded in order."""
    first_run = export_rows.agg(F.min("run_at")).first()[0]
    if first_run is None:
        return facts
    patches = build_patches(
        filter_valid_rows(export_rows), columns, load="run_at"
    ).drop(*LINEAGE_COLUMNS)
    return upsert_in_turn(facts, patches, RECORD_KEY, first_run)


def with_load_counts(facts: DataFrame, rows: DataFrame) -> DataFrame:
    """Add ``n_loads`` to the unioned facts: the number of runs per record in the valid export ``rows``."""
    counts = rows.groupBy(*RECORD_KEY).agg(
        count_distinct("run_at").cast("int").alias("n_loads")
    )
    return facts.join(counts, list(RECORD_KEY), "left").fillna({"n_loads": 0})


def build_finding_versions(
    findings: DataFrame, rows: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Return each finding's ``columns`` as stored (null ``run_at``) and after each run that includes it."""

    def get_latest_value(name: str) -> Column:
        sort_key = when(array_contains("file_columns", name), struct(*LOAD_ORDER))
        return max_by(expr(f"struct({name} AS value)"), sort_key).alias(name)

    # Wrap values in structs to distinguish an explicit null from a column missing from the export.
    updates = rows.groupBy(KEY, "run_at").agg(*map(get_latest_value, columns))
    stored = findings.selectExpr(
        KEY, *(f"struct({name} AS value) AS {name}" for name in columns)
    )
    over_clause = f"OVER (PARTITION BY {KEY} ORDER BY run_at ROWS UNBOUNDED PRECEDING)"
    forward_filled = (
        f"(last({name}, true) {over_clause}).value AS {name}" for name in columns
    )
    return updates.unionByName(stored, allowMissingColumns=True).selectExpr(
        KEY, "run_at", *forward_filled
    )


def build_status_history(findings: DataFrame, rows: DataFrame) -> DataFrame:
    """Build an SCD Type 2 status history for each finding. The stored status has a null ``valid_from``."""
    with_status = rows.filter(array_contains("file_columns", "status"))
    candidates, unmatched = split_by_keys(findings, with_status.select(KEY))
    status = normalize_label("status").alias("status")
    window = Window.partitionBy(KEY).orderBy("valid_from")

    timeline = build_finding_versions(candidates, with_status, ["status"]).select(
        KEY, status, col("run_at").alias("valid_from")
    )
    status_struct = struct("status")
    changes = timeline.withColumn(
        "is_new", ~status_struct.eqNullSafe(lag(status_struct).over(window))
    ).filter("is_new")
    intervals = changes.select(
        KEY,
        row_number().over(window).alias("version_no"),
        "status",
        "valid_from",
        lead("valid_from").over(window).alias("valid_to"),
    )
    return intervals.unionByName(
        unmatched.select(KEY, lit(1).alias("version_no"), status),
        allowMissingColumns=True,
    )


def overdue_alerts(
    history: DataFrame,
    runs: Sequence[datetime],
    previous_run: datetime | None,
    rule: OverdueRule,
) -> DataFrame:
    """Return an alert each time a finding ``entered`` or ``left`` the overdue list in the ascending ``runs``.

    ``history`` holds finding versions since ``previous_run``. Without a previous run, the list starts empty.
    A version's time until due only decreases, so it can leave the list only when it takes effect and can
    enter only once. Each version therefore produces at most two alerts, regardless of the number of runs.
    """
    runs_csv = ",".join(run.isoformat() for run in (previous_run, *runs) if run)
    run_times = split(lit(runs_csv or None), ",").cast("array<timestamp_ntz>")
    window = Window.partitionBy(KEY).orderBy("run_at")
    start = col("run_at")
    end = col("until")

    def is_overdue_at(run_time: Column) -> Column:
        is_effective = (start.isNull() | (run_time >= start)) & (
            end.isNull() | (run_time < end)
        )
        return is_effective & overdue_filter(rule, seconds_until_due(run_time))

    first_listed_at = when(
        may_become_overdue(rule), get(F.filter(run_times, is_overdue_at), 0)
    )
    intervals = history.withColumn("until", lead(start).over(window)).withColumn(
        "listed_at", first_listed_at
    )
    intervals = intervals.withColumn(
        "was_listed", isnotnull(lag("listed_at").over(window))
    )
    listed_at = col("listed_at")
    was_listed = col("was_listed")
    already_listed = was_listed & listed_at.eqNullSafe(start) | listed_at.eqNullSafe(
        time_literal(previous_run)
    )
    left_at = when(was_listed & ~listed_at.eqNullSafe(start), start)
    alerts = stack(
        lit(2), left_at, lit("left"), when(~already_listed, listed_at), lit("entered")
    )
    changes = intervals.select(
        KEY, *OVERDUE_INPUTS, alerts.alias("run_at", "alert")
    ).filter(start.isNotNull())
    status = normalize_label("status").alias("status")
    return changes.select(
        "run_at", KEY, "alert", status, seconds_until_due(start).alias("due_gap_s")
    )
