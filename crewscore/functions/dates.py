"""Creation times, ISO weeks and ages. Timestamps are local wall-clock times; the current time is always passed in."""

from datetime import date, datetime
from functools import cache

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    concat,
    extract,
    find_in_set,
    lit,
    lpad,
    make_dt_interval,
    substring,
    substring_index,
    translate,
    trim,
    trunc,
    try_make_timestamp_ntz,
    upper,
    weekofyear,
    when,
)

from crewscore.functions.text import normalize_label
from crewscore.model.datasets import DATE_PARTS
from crewscore.model.policy import OPEN_STATUSES, PROGRESS

SECONDS_PER_DAY = 24 * 60 * 60

_DUE_MONTHS = (
    "JAN",
    "FEB",
    "MAR",
    "APR",
    "MAY",
    "JUN",
    "JUL",
    "AUG",
    "SEP",
    "OCT",
    "NOV",
    "DEC",
)
_DUE_DATE_PATTERN = rf"(?i)^[0-9]{{1,2}}-({'|'.join(_DUE_MONTHS)})-[0-9]{{4}}\z"


def time_literal(moment: datetime | Column | None) -> Column:
    """Return a ``timestamp_ntz`` literal. Plain ``lit`` would interpret a datetime in the system time zone."""
    return (
        moment
        if isinstance(moment, Column)
        else lit(moment and moment.isoformat()).cast("timestamp_ntz")
    )


def date_literal(day: date | None) -> Column:
    """Return a date literal that keeps its type when null."""
    return lit(day and day.isoformat()).cast("date")


def timestamp_from_parts(
    year: Column, month: Column, day: Column, hour: Column, minute: Column
) -> Column:
    """Build a timestamp from integer parts. Return null if it is invalid or outside the years 1 to 9999."""
    return when(
        year.between(1, 9999),
        try_make_timestamp_ntz(year, month, day, hour, minute, lit(0)),
    )


@cache
def creation_time() -> Column:
    """Build a record's creation timestamp from its five date part columns."""
    return timestamp_from_parts(*map(col, DATE_PARTS))


def iso_week_key(moment: Column) -> Column:
    """Return the ISO year and week, e.g. ``2025-W02``. The ISO and calendar years may differ around New Year."""
    year = extract(lit("YEAROFWEEK"), moment).cast("string")
    week = weekofyear(moment).cast("string")
    return concat(lpad(year, 4, "0"), lit("-W"), lpad(week, 2, "0"))


@cache
def creation_week() -> Column:
    """Return the ISO week in which a record was created."""
    return iso_week_key(creation_time())


def week_start(moment: Column, cutoff_hours: int = 0) -> Column:
    """Return the Monday of a timestamp's week, with weeks starting ``cutoff_hours`` after Monday 00:00."""
    if cutoff_hours:
        moment = moment - make_dt_interval(hours=lit(cutoff_hours))
    return trunc(moment.cast("date"), "week")


def seconds_between(start: Column, end: Column) -> Column:
    """Return the whole seconds from ``start`` to ``end``, negative if ``end`` is earlier."""
    return (end - start).cast("bigint")


def batch_id_of(run_at: Column) -> Column:
    """Return the batch ID of the load started at ``run_at``, e.g. ``20250111_180007``."""
    return translate(substring(run_at.cast("string"), 1, 19), " -:", "_")


def parse_due_date(text: Column | str) -> Column:
    """Parse a date like ``05-Jan-2025`` or ``5-JAN-2025`` to a midnight timestamp, or null if invalid."""
    trimmed = trim(text)
    day = substring_index(trimmed, "-", 1).try_cast("int")
    month = find_in_set(upper(substring(trimmed, -8, 3)), lit(",".join(_DUE_MONTHS)))
    year = substring(trimmed, -4, 4).try_cast("int")
    return when(
        trimmed.rlike(_DUE_DATE_PATTERN),
        timestamp_from_parts(year, month, day, lit(0), lit(0)),
    )


@cache
def due_time() -> Column:
    """Return the due timestamp of a finding's corrective action."""
    return parse_due_date("due_text")


def open_age_seconds(as_of: datetime | Column) -> Column:
    """Return the age in seconds of an open or submitted finding, or null for other statuses."""
    age_seconds = seconds_between(creation_time(), time_literal(as_of))
    return when(normalize_label("status").isin(*OPEN_STATUSES), age_seconds)


def seconds_until_due(as_of: datetime | Column) -> Column:
    """Return the seconds until an in-progress finding is due (negative if overdue), or null for other statuses."""
    return when(
        normalize_label("status") == PROGRESS,
        seconds_between(time_literal(as_of), due_time()),
    )
