"""Compute rollups, trends, streaks and restatements from the scorecard history.

A series is one person in one block. It has at most one row per week, which bounds every window partition.
"""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    date_sub,
    get,
    grouping,
    lit,
    row_number,
    unix_date,
)

from crewscore.functions.display import achievement_band
from crewscore.model.policy import DEFAULT_BANDS, ScoreBands
from crewscore.model.schemas import ROSTER_KEY

SERIES_KEYS = ("block", "person_id")


def calendar_week_window(start: int, end: int) -> WindowSpec:
    """Return a per-series range window between week offsets ``start`` and ``end``. Missing weeks still count."""
    return (
        Window.partitionBy(*SERIES_KEYS)
        .orderBy("day_no")
        .rangeBetween(7 * start, 7 * end)
    )


def with_day_no(history: DataFrame) -> DataFrame:
    """Add ``day_no``, the ordering column for ``calendar_week_window``."""
    return history.withColumn("day_no", unix_date("week_start_date"))


def is_red(bands: ScoreBands = DEFAULT_BANDS, total: str = "ach_total") -> Column:
    """Return whether a total is in the red band. Null for people who are exempt."""
    return col(total) < bands.amber_from


def achievement_rollup(
    history: DataFrame, bands: ScoreBands = DEFAULT_BANDS
) -> DataFrame:
    """Aggregate weekly achievement by layer within department, by department, and for the whole company."""
    total = col("ach_total")
    green = total >= bands.green_from
    red = is_red(bands)
    grain = get(
        lit(["layer", "department", "week"]),
        grouping("department") + grouping("layer_num"),
    )
    levels = ["week_key", "department", "layer_num"]
    summary = history.groupingSets([levels, levels[:2], levels[:1]], *levels).agg(
        grain.alias("grain"),
        count("*").alias("n_people"),
        count(total).alias("n_scored"),
        avg(total).alias("mean_total"),
        count_if(green).alias("n_green"),
        count_if(~green & ~red).alias("n_amber"),
        count_if(red).alias("n_red"),
    )
    return summary.selectExpr("grain", "* EXCEPT (grain)")


def score_trend(history: DataFrame) -> DataFrame:
    """Return each total with its week-over-week change and rolling mean over four calendar weeks."""
    four_week_window = calendar_week_window(-3, 0)
    trend = with_day_no(history).withColumns(
        {
            "previous_total": F.max("ach_total").over(calendar_week_window(-1, -1)),
            "mean_4w": avg("ach_total").over(four_week_window),
            "n_weeks": count("ach_total").over(four_week_window).cast("int"),
        }
    )
    return trend.selectExpr(
        *ROSTER_KEY,
        "ach_total",
        "previous_total",
        "ach_total - previous_total AS total_change",
        "mean_4w",
        "n_weeks",
    )


def red_streaks(
    history: DataFrame, min_weeks: int = 3, bands: ScoreBands = DEFAULT_BANDS
) -> DataFrame:
    """Find streaks of at least ``min_weeks`` consecutive red weeks."""
    # Gaps and islands: within a streak, the date and row number advance together, so their difference identifies it.
    red_week_no = row_number().over(
        Window.partitionBy(*SERIES_KEYS).orderBy("week_start_date")
    )
    red_weeks = history.filter(is_red(bands)).withColumn(
        "run", date_sub("week_start_date", red_week_no * 7)
    )
    streaks = red_weeks.groupBy(*SERIES_KEYS, "run").agg(
        F.min("week_start_date").alias("first_week"),
        F.max("week_start_date").alias("last_week"),
        count("*").cast("int").alias("n_weeks"),
        F.min("ach_total").alias("lowest_total"),
    )
    return streaks.filter(col("n_weeks") >= min_weeks).drop("run")


def find_restatements(
    rescored: DataFrame, bands: ScoreBands = DEFAULT_BANDS
) -> DataFrame:
    """Return the rescored history rows whose total differs from their ``stored_total``."""
    old = col("stored_total")
    new = col("ach_total")
    return rescored.filter(old != new).select(
        *ROSTER_KEY,
        old.alias("old_total"),
        new.alias("new_total"),
        (new - old).alias("total_change"),
        (achievement_band(old, bands) != achievement_band(new, bands)).alias(
            "band_changed"
        ),
    )
