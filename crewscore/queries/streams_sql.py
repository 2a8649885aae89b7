"""DuckDB SQL for the expected output of the streaming jobs once all input has been processed."""

from crewscore.queries.attendance_sql import LOAD_ROSTER
from crewscore.queries.shared_sql import (
    ACTIVE_PEOPLE,
    ACTIVE_WEEK_CTE,
    CREATED_AT,
    FACTS_CTE,
    VALID_ROWS_CTE,
    LATEST_VALUES,
    ENRICHED_ROSTER_CTE,
    REPLAYED_FACTS_CTE,
    SCORECARD_COLUMNS,
    RUN_STATES_CTE,
    actuals,
    count,
    due_gap,
    is_overdue,
    iso_week,
    label,
    build_score_query,
    seconds_between,
    trim,
    build_actuals_query,
)

STREAM_STAGING_UPSERT = f"""
WITH {VALID_ROWS_CTE}
SELECT dataset, record_id, arg_max(source_file, load_no) AS source_file, max(run_at) AS loaded_at, {LATEST_VALUES}
FROM kept GROUP BY dataset, record_id
"""

STREAM_ROSTER_UPSERT = LOAD_ROSTER

STREAM_WEEKLY_ACTUALS = f"""
WITH {FACTS_CTE}, dated AS (
    SELECT * REPLACE (coalesce(week_key, {iso_week(CREATED_AT)}) AS week_key, {trim("person_id")} AS person_id)
    FROM facts
)
SELECT week_key, person_id, {actuals()} FROM dated WHERE week_key IS NOT NULL AND person_id <> '' GROUP BY 1, 2
"""

STREAM_SCORECARD = f"""
WITH {REPLAYED_FACTS_CTE}, {ACTIVE_WEEK_CTE}, {ENRICHED_ROSTER_CTE}
SELECT {SCORECARD_COLUMNS} FROM ({build_score_query(build_actuals_query(ACTIVE_PEOPLE, "replayed"))})
"""

STREAM_OVERDUE_ALERTS = f"""
WITH {RUN_STATES_CTE}
SELECT after_run AS run_at, record_id, IF(listed, 'entered', 'left') AS alert, {label("status")} AS status, due_gap_s
FROM (
    SELECT *, {is_overdue("after_run")} AS listed, {due_gap("after_run")} AS due_gap_s
    FROM states WHERE dataset = 'finding'
)
QUALIFY listed <> lag(listed, 1, false) OVER (PARTITION BY record_id ORDER BY after_run)
"""

STREAM_LATE_ARRIVALS = f"""
WITH {FACTS_CTE}, {VALID_ROWS_CTE}, firsts AS (
    SELECT dataset, run_at, {CREATED_AT} AS created_at, {seconds_between("created_at", "run_at")} AS delay
    FROM kept ANTI JOIN facts USING (dataset, record_id)
    QUALIFY load_no = min(load_no) OVER (PARTITION BY dataset, record_id)
)
SELECT dataset, {iso_week("created_at")} AS week_key, count(*) AS n_records, {count("delay > 86400")} AS n_late,
    {count("yearweek(run_at) > yearweek(created_at)")} AS n_after_close, max(delay) AS max_delay_s
FROM firsts GROUP BY 1, 2
"""
