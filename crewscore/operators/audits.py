"""Data quality audits for the scoring inputs: uncredited activity, inconsistencies and schema drift."""

from datetime import datetime

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    count,
    date_add,
    expr,
    isnull,
    lit,
    posexplode,
    sha2,
    struct,
    to_date,
    to_json,
    unhex,
    when,
)

from crewscore.folders import Folder, materialize_parquet
from crewscore.functions.dates import (
    creation_time,
    date_literal,
    iso_week_key,
    time_literal,
    week_start,
)
from crewscore.functions.text import (
    bare_id,
    layer_number,
    normalize_label,
    quoted,
    strip,
)
from crewscore.model.datasets import DATA_COLUMNS, FINDING, KEY
from crewscore.model.policy import DEFAULT_POLICY, Policy
from crewscore.model.schemas import DAYS
from crewscore.operators.actuals import (
    WEEK_AND_PERSON,
    filter_attributed_facts,
    count_actuals,
    trim_person_id,
)
from crewscore.operators.exports import source_file
from crewscore.operators.roster import with_week_key
from crewscore.operators.scoring import is_layer_in_scope

MEMBER_KEY = ("archive_name", "member_no")


def flag_duplicate_members(members: DataFrame) -> DataFrame:
    """Flag CSV archive members that are byte-for-byte duplicates of an earlier member.

    First occurrences are joined back on the member key to avoid skew, since thousands of empty members
    may share one digest.
    """
    first_seen = members.groupBy("digest", "n_bytes").agg(
        F.min(struct(*MEMBER_KEY)).alias("first")
    )
    flagged = members.join(
        first_seen.selectExpr("first.*", "true AS is_first"), list(MEMBER_KEY), "left"
    )
    is_duplicate = isnull("is_first").alias("is_repeat")
    return flagged.select(
        *MEMBER_KEY, source_file("archive_name", "member_name"), "n_bytes", is_duplicate
    )


def header_drift(members: DataFrame) -> DataFrame:
    """Report, per dataset and header, whether the header is declared and how many members have or lack it."""
    headers = members.selectExpr(
        "dataset", "archive_name", "inline(array_distinct(arrays_zip(header, columns)))"
    )
    headers = headers.selectExpr(
        "*", "header AS header_name", "columns IS NOT NULL AS is_known"
    )
    header_stats = headers.groupBy("dataset", "header_name", "is_known").agg(
        count("*").alias("n_with"),
        F.min("archive_name").alias("first_archive"),
        F.max("archive_name").alias("last_archive"),
    )
    totals = members.groupBy("dataset").agg(count("*").alias("n_members"))
    counts = header_stats.join(totals, "dataset").withColumn(
        "n_without", expr("n_members - n_with")
    )
    return counts.select(
        "dataset",
        "header_name",
        "is_known",
        "n_with",
        "n_without",
        "first_archive",
        "last_archive",
    )


def week_cutoff_shift(facts: DataFrame, cutoff_hours: int) -> DataFrame:
    """Report how each dataset's weekly counts would change if weeks started ``cutoff_hours`` into Monday."""
    created_at = col("created_at")
    timestamped = facts.select("dataset", creation_time().alias("created_at"))
    week_starts = (
        week_start(created_at).alias("plain"),
        week_start(created_at, cutoff_hours).alias("shifted"),
    )
    transitions = timestamped.groupBy("dataset", *week_starts).agg(
        count("*").alias("n")
    )
    unpivoted = transitions.selectExpr(
        "dataset",
        "n",
        "plain != shifted AS moved",
        "stack(2, plain, true, shifted, false) AS (monday, is_plain)",
    )
    return (
        unpivoted.filter("monday IS NOT NULL")
        .groupBy("dataset", iso_week_key(col("monday")).alias("week_key"))
        .agg(
            expr("sum(IF(is_plain, n, 0)) AS n_plain"),
            expr("sum(IF(NOT is_plain, n, 0)) AS n_shifted"),
            expr("sum(IF(is_plain AND moved, n, 0)) AS n_moved_out"),
            expr("sum(IF(NOT is_plain AND moved, n, 0)) AS n_moved_in"),
        )
    )


def tbc_list_coverage(findings: DataFrame, tbc_list: DataFrame) -> DataFrame:
    """Classify subcategories as ``flagged`` (listed and used), ``unused`` (only listed) or ``unlisted`` (only used)."""
    spelling_counts = findings.groupBy("subcategory").agg(count("*").alias("n"))
    combined = spelling_counts.unionByName(
        tbc_list.select("subcategory"), allowMissingColumns=True
    )
    counts = (
        combined.filter("subcategory IS NOT NULL")
        .groupBy(normalize_label("subcategory").alias("subcategory"))
        .agg(
            expr("count_if(n IS NULL) AS n_entries"),
            expr("coalesce(sum(n), 0) AS n_findings"),
            expr("count(n) AS n_spellings"),
        )
    )
    coverage_sql = "CASE WHEN n_findings = 0 THEN 'unused' WHEN n_entries = 0 THEN 'unlisted' ELSE 'flagged' END"
    return counts.withColumn("coverage", expr(coverage_sql))


def uncredited_activity(
    facts: DataFrame, roster: DataFrame, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Count the facts excluded from all scorecards per dataset, week and person, with the reason."""
    roster_layers = with_week_key(roster).withColumn("layer_num", layer_number("layer"))
    # Force a sort-merge join, which can spill. The roster compresses so well that Spark would broadcast all its weeks.
    roster_scope = (
        roster_layers.groupBy(*WEEK_AND_PERSON)
        .agg(bool_or(is_layer_in_scope(policy)).alias("is_scored"))
        .hint("merge")
    )
    counts = count_actuals(facts, indicators=(), by=["dataset", *WEEK_AND_PERSON])
    uncredited = counts.join(roster_scope, list(WEEK_AND_PERSON), "left").filter(
        "is_scored IS NOT TRUE"
    )
    normalized = uncredited.withColumn("bare_id", bare_id("person_id"))
    joined = normalized.join(
        roster_scope.toDF("week_key", "bare_id", "is_scored_bare"),
        ["week_key", "bare_id"],
        "left",
    )
    return joined.selectExpr(
        "dataset",
        *WEEK_AND_PERSON,
        """CASE WHEN week_key IS NULL THEN 'no_week'
                WHEN coalesce(person_id, '') = '' THEN 'no_person'
                WHEN is_scored IS NOT NULL THEN 'out_of_scope'
                WHEN is_scored_bare IS NOT NULL THEN 'dirty_id'
                ELSE 'not_on_roster' END AS reason""",
        "n_facts",
    )


def absent_day_activity(facts: DataFrame, roster: DataFrame) -> DataFrame:
    """Return the days on which a person was marked absent but still submitted records."""
    attendance = roster.select(
        "block",
        "person_id",
        "week_start_date",
        posexplode(array(*DAYS)).alias("day", "mark"),
    )
    absences = attendance.filter("mark IS NOT NULL").withColumn(
        "absent_date", date_add("week_start_date", "day")
    )
    timestamped = trim_person_id(facts).withColumn("created_at", creation_time())
    active_days = timestamped.groupBy(
        "person_id", col("created_at").cast("date").alias("absent_date")
    ).agg(
        count("*").alias("n_facts"),
        F.min("created_at").alias("first_at"),
        F.max("created_at").alias("last_at"),
    )
    return absences.join(active_days, ["person_id", "absent_date"]).select(
        "block", "person_id", "absent_date", "mark", "n_facts", "first_at", "last_at"
    )


def repeated_submissions(facts: DataFrame, busy_day_threshold: int = 20) -> DataFrame:
    """Return records that duplicate one with a smaller key in every data column, along with the smallest such key.

    Every duplicate earns a credit, whether it was submitted by accident or to inflate a count. The ``evidence`` is
    ``same_text`` for findings, which are only compared if they have a description. Other records have no text, and
    a ``same_fields`` match can be a coincidence on a shared login. Their evidence is therefore ``same_fields_busy_day``
    when the person submitted more than ``busy_day_threshold`` records to that dataset that day, duplicates included.
    """
    timestamped = (
        filter_attributed_facts(facts)
        .withColumn("created_at", creation_time())
        .filter("created_at IS NOT NULL")
    )
    is_finding = col("dataset") == FINDING.name
    digest = unhex(sha2(to_json(struct("dataset", *DATA_COLUMNS)), 256))
    records = timestamped.filter(~is_finding | (strip("description") != "")).withColumn(
        "digest", digest
    )
    groups = records.groupBy("digest", "dataset", "person_id", "created_at").agg(
        F.min(KEY).alias("first_record_id"), count("*").alias("n_records")
    )
    groups = materialize_parquet(
        groups.withColumn("day", to_date("created_at")),
        Folder.scratch(facts.sparkSession, "copies"),
    )
    day_key = ["person_id", "day", "dataset"]
    daily_counts = (
        groups.filter(~is_finding)
        .groupBy(*day_key)
        .agg(F.sum("n_records").alias("n_records"))
    )
    busy_days = daily_counts.filter(col("n_records") > busy_day_threshold).select(
        *day_key, lit(True).alias("is_busy")
    )
    duplicate_groups = groups.filter("n_records > 1").join(busy_days, day_key, "left")
    field_evidence = when(col("is_busy"), "same_fields_busy_day").otherwise(
        "same_fields"
    )
    evidence = when(is_finding, "same_text").otherwise(field_evidence).alias("evidence")
    duplicates = (
        records.select("digest", KEY)
        .join(duplicate_groups, "digest")
        .filter(f"{KEY} != first_record_id")
    )
    return duplicates.select(
        "dataset",
        KEY,
        "first_record_id",
        "person_id",
        "created_at",
        "n_records",
        evidence,
    )


def filing_rhythm(facts: DataFrame) -> DataFrame:
    """Count total records, active days and records on the busiest day per person and week.

    Targets are weekly but meant to be met day by day, and scores do not distinguish steady activity from bursts.
    """
    with_day = filter_attributed_facts(facts).withColumn(
        "day", creation_time().cast("date")
    )
    daily_counts = count_actuals(
        with_day, indicators=(), by=[*WEEK_AND_PERSON, "day"]
    ).dropna()
    return daily_counts.groupBy(*WEEK_AND_PERSON).agg(
        F.sum("n_facts").alias("n_facts"),
        count("*").alias("n_active_days"),
        F.max("n_facts").alias("n_on_busiest_day"),
    )


def week_readiness(
    week: Row, roster: DataFrame, facts: DataFrame, as_of: datetime
) -> DataFrame:
    """Report whether the configured week is the week of ``as_of``, with row counts for ``roster`` and ``facts``."""
    configured_week_start = date_literal(week.week_start_date)
    run_week_start = week_start(time_literal(as_of))
    combined = roster.selectExpr("true AS is_roster").union(facts.selectExpr("false"))
    return combined.select(
        lit(week.week_key).cast("string").alias("week_key"),
        configured_week_start.alias("week_start_date"),
        time_literal(week.window_start_ts).alias("window_start_ts"),
        time_literal(week.window_end_ts).alias("window_end_ts"),
        run_week_start.alias("run_week_start"),
        run_week_start.eqNullSafe(configured_week_start).alias("is_current"),
        expr("count_if(is_roster) AS n_roster_rows"),
        expr("count_if(NOT is_roster) AS n_facts"),
    )


def column_completeness(df: DataFrame) -> DataFrame:
    """Return one row per column with the total row count and the non-null count."""
    non_null_counts_sql = ", ".join(f"count({quoted(name)})" for name in df.columns)
    counts = df.selectExpr(
        "count(*) AS n_rows", f"array({non_null_counts_sql}) AS filled"
    )
    per_column = counts.select(
        "*", posexplode(lit(df.columns)).alias("place", "column_label")
    )
    return per_column.selectExpr(
        "place + 1 AS column_no", "column_label", "n_rows", "filled[place] AS n_filled"
    )
