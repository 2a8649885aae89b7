"""DuckDB SQL for findings and their corrective actions."""

from crewscore.queries.shared_sql import (
    AS_OF,
    CREATED_AT,
    VALID_ROWS_CTE,
    TBC_LABELS,
    count,
    due_gap,
    is_overdue,
    iso_week,
    label,
    seconds_between,
    trim,
)

_IS_OPEN = f"{label('status')} IN ('OPEN', 'SUBMITTED')"

REFRESH_FINDING_ENRICHMENT = f"""
SELECT record_id, created_at, coalesce(week_key, {iso_week("created_at")}) AS week_key,
    coalesce({label("subcategory")} IN {TBC_LABELS}, false) AS tbc,
    IF({_IS_OPEN}, {seconds_between("created_at", AS_OF)}, NULL) AS open_age_s, {due_gap(AS_OF)} AS due_gap_s
FROM (SELECT *, {CREATED_AT} AS created_at FROM findings)
"""

OVERDUE_ACTIONS = f"""
SELECT record_id, status, assignee, created_text, due_text, {due_gap(AS_OF)} AS due_gap_s,
    reporter, reporter_company, description, photo
FROM findings WHERE {is_overdue(AS_OF)}
"""

OVERDUE_URGENCY_ORDER = f"""
SELECT record_id, row_number() OVER (ORDER BY due_gap_s NULLS LAST, record_id) AS urgency_no,
    {label("status")} AS status, due_gap_s
FROM ({OVERDUE_ACTIONS})
"""

OPEN_FINDING_AGEING = f"""
SELECT {trim("assignee_company")} AS company,
    CASE WHEN age >= 20 * 86400 THEN 'older' WHEN age >= 7 * 86400 THEN 'under_20d'
        WHEN age >= 0 THEN 'under_7d' WHEN age < 0 THEN 'future' ELSE 'unknown' END AS age_band,
    count(*) AS n_findings, avg(age) AS mean_age_s, max(age) AS max_age_s
FROM (SELECT *, {seconds_between(CREATED_AT, AS_OF)} AS age FROM findings WHERE {_IS_OPEN})
GROUP BY 1, 2
"""

ASSIGNEE_BACKLOG = f"""
SELECT {trim("assignee_company")} AS company, {trim("assignee")} AS assignee, {count(_IS_OPEN)} AS n_open,
    {count("state = 'OVERDUE'")} AS n_overdue, {count("gap < 0")} AS n_late,
    {count("gap >= 0 AND gap < 20 * 86400")} AS n_due_soon,
    {count("state = 'PROGRESS' AND (gap IS NULL OR gap >= 20 * 86400)")} AS n_other,
    first(record_id ORDER BY gap, record_id) FILTER (gap IS NOT NULL) AS next_record_id
FROM (SELECT *, {label("status")} AS state, {due_gap(AS_OF)} AS gap FROM findings)
WHERE state IN ('OPEN', 'SUBMITTED', 'PROGRESS', 'OVERDUE')
GROUP BY 1, 2
"""

FINDING_STATUS_HISTORY = f"""
WITH {VALID_ROWS_CTE}, timeline AS (
    SELECT record_id, NULL::TIMESTAMP AS valid_from, {label("status")} AS status FROM findings
    UNION ALL
    SELECT record_id, run_at, {label("arg_max_null(status, load_no)")} FROM kept
    WHERE dataset = 'finding' AND list_contains(file_columns, 'status') GROUP BY record_id, run_at
), changes AS (
    FROM timeline WINDOW w AS (PARTITION BY record_id ORDER BY valid_from NULLS FIRST)
    QUALIFY row_number() OVER w = 1 OR status IS DISTINCT FROM lag(status) OVER w
)
SELECT record_id, (row_number() OVER w)::INT AS version_no, status, valid_from, lead(valid_from) OVER w AS valid_to
FROM changes WINDOW w AS (PARTITION BY record_id ORDER BY valid_from NULLS FIRST)
"""

TBC_LIST_COVERAGE = f"""
WITH listed AS (SELECT {label("subcategory")} AS name, count(*) AS n FROM tbc_subcategories GROUP BY 1),
used AS (
    SELECT {label("subcategory")} AS name, count(*) AS n, count(DISTINCT subcategory) AS spellings
    FROM findings GROUP BY 1
)
SELECT name AS subcategory, coalesce(listed.n, 0) AS n_entries, coalesce(used.n, 0) AS n_findings,
    coalesce(spellings, 0) AS n_spellings,
    CASE WHEN listed.n IS NULL THEN 'unlisted' WHEN used.n IS NULL THEN 'unused' ELSE 'flagged' END AS coverage
FROM listed FULL JOIN used USING (name) WHERE name IS NOT NULL
"""
