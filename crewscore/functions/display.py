"""Display formatting for percentages, colour bands, titles and file names."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    concat,
    concat_ws,
    day,
    element_at,
    format_string,
    get,
    hour,
    isnotnull,
    lit,
    minute,
    month,
    regexp_substr,
    replace,
    rint,
    translate,
    upper,
    weekday,
    when,
    year,
)

from crewscore.functions.dates import time_literal
from crewscore.functions.text import strip
from crewscore.model.labels import DAY_NAMES, MONTH_NAMES
from crewscore.model.policy import DEFAULT_BANDS, ScoreBands

_DECIMAL_NUMBER = r"^[+-]?([0-9]++\.?[0-9]*+|\.[0-9]++)([eE][+-]?[0-9]++)?\z"


def parse_percent(text: Column | str) -> Column:
    """Parse a manually entered percentage such as ``75 %``. Return null if it is invalid or not finite."""
    stripped = strip(replace(text, lit("%")))
    number = regexp_substr(stripped, lit(_DECIMAL_NUMBER)).try_cast("double")
    return when(F.abs(number) < float("inf"), number)


def format_percent(value: Column) -> Column:
    """Format whole numbers like ``75%`` and round others half-even to one decimal. Null becomes an empty string."""
    number = value.cast("double")
    formatted = (
        when(number != rint(number), call_function("format_number", number, lit("0.0")))
        .when(F.abs(number) < 2.0**63, number.try_cast("bigint").cast("string"))
        .otherwise(call_function("format_number", number, lit("0")))
    )
    return coalesce(concat(formatted, lit("%")), lit(""))


def format_score(score: Column) -> Column:
    """Like ``format_percent``, but for integer scores, which need no rounding."""
    return coalesce(concat(score.cast("string"), lit("%")), lit(""))


def achievement_band(score: Column, bands: ScoreBands = DEFAULT_BANDS) -> Column:
    """Map a score to its red, amber or green colour. A null score returns null."""
    return (
        when(score >= bands.green_from, bands.green)
        .when(score >= bands.amber_from, bands.amber)
        .when(isnotnull(score), bands.red)
    )


def localized_timestamp(
    moment: Column, days: Sequence[str] = DAY_NAMES, months: Sequence[str] = MONTH_NAMES
) -> Column:
    """A time spelled like ``SENIN, 08 JANUARI 2024 06:05``."""
    day_name = get(lit(list(days)), weekday(moment))
    month_name = element_at(lit(list(months)), month(moment))
    parts = (
        day_name,
        day(moment),
        month_name,
        year(moment),
        hour(moment),
        minute(moment),
    )
    return when(isnotnull(moment), format_string("%s, %02d %s %04d %02d:%02d", *parts))


def report_title(department: Column | str, as_of: datetime, prefix: str) -> Column:
    """Build the two-line heading of a department's report."""
    return concat_ws("\n", *_heading_lines(department, as_of, prefix))


def report_caption(department: Column | str, as_of: datetime, prefix: str) -> Column:
    """Format the heading as a chat message, wrapping each line in asterisks for bold."""
    bold = lit("*")
    return concat_ws(
        "\n",
        *(
            concat(bold, line, bold)
            for line in _heading_lines(department, as_of, prefix)
        ),
    )


def report_slug(department: Column | str, prefix: str) -> Column:
    """Build the slug used to send a department's report. ``HR GA`` and ``HR_GA`` map to the same slug."""
    return concat(lit(f"{prefix}_"), translate(department, " ", "_"))


def _heading_lines(
    department: Column | str, as_of: datetime, prefix: str
) -> tuple[Column, Column]:
    return (
        concat(lit(f"{prefix} "), upper(department)),
        concat(lit("UPDATE : "), localized_timestamp(time_literal(as_of))),
    )
