"""Measure the latency between a record's creation and its first appearance in an export."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, struct

from crewscore.functions.dates import (
    SECONDS_PER_DAY,
    creation_time,
    iso_week_key,
    seconds_between,
    week_start,
)
from crewscore.model.datasets import FACT_KEY
from crewscore.operators.exports import LOAD_ORDER, RECORD_KEY


def with_creation_time(rows: DataFrame) -> DataFrame:
    """Project valid export rows to their key, load order columns and ``created_at``."""
    return rows.select(*FACT_KEY, *LOAD_ORDER, creation_time().alias("created_at"))


def first_arrivals(rows: DataFrame) -> DataFrame:
    """Return the earliest row for each record in load order. Results can be unioned and re-aggregated."""
    earliest = F.min(struct(*LOAD_ORDER, "created_at"))
    return (
        rows.groupBy(*RECORD_KEY)
        .agg(earliest.alias("first"))
        .select(*FACT_KEY, "first.*")
    )


def late_arrivals(
    arrivals: DataFrame, grace_seconds: int = SECONDS_PER_DAY
) -> DataFrame:
    """Count late-arriving records and those that arrived after the week closed, per dataset and creation week."""
    created_at = col("created_at")
    run_at = col("run_at")
    delay = seconds_between(created_at, run_at)
    return arrivals.groupBy("dataset", iso_week_key(created_at).alias("week_key")).agg(
        count("*").alias("n_records"),
        count_if(delay > grace_seconds).alias("n_late"),
        count_if(week_start(run_at) > week_start(created_at)).alias("n_after_close"),
        F.max(delay).alias("max_delay_s"),
    )
