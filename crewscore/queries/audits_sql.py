"""DuckDB SQL for data quality checks on stored facts and configuration."""

from crewscore.queries.shared_sql import (
    ACTIVE_WEEK_CTE,
    AS_OF,
    CREATED_AT,
    DATA_COLUMNS,
    DATE_PARTS,
    DAYS,
    DUE_AT,
    FACTS_CTE,
    LAYER_NUM,
    bare_id,
    count,
    expand_template,
    iso_week,
    label,
    strip,
    trim,
)

ACTIVE_WEEK_CHECK = f"""
WITH {FACTS_CTE}, {ACTIVE_WEEK_CTE}
SELECT week_key, week_start_date, window_start_ts, window_end_ts, date_trunc('week', {AS_OF})::DATE AS run_week_start,
    run_week_start IS NOT DISTINCT FROM week_start_date AS is_current,
    (SELECT count(*) FROM weekly_roster r WHERE r.week_start_date = w.week_start_date) AS n_roster_rows,
    (SELECT count(*) FROM facts f WHERE f.week_key = w.week_key) AS n_facts
FROM active_week w
"""

FACT_VALIDATION = f"""
WITH {FACTS_CTE}
SELECT dataset, record_id, 'missing_date' AS problem, false AS is_fatal
FROM facts WHERE {expand_template("@ IS NULL", DATE_PARTS, " OR ")}
UNION ALL SELECT dataset, record_id, 'impossible_date', true
FROM facts WHERE {expand_template("@ IS NOT NULL", DATE_PARTS, " AND ")} AND {CREATED_AT} IS NULL
UNION ALL SELECT dataset, record_id, 'no_person', false
FROM facts WHERE coalesce({trim("person_id")}, '') = ''
UNION ALL SELECT dataset, record_id, 'bad_due_date', true
FROM facts WHERE {label("status")} = 'PROGRESS' AND {trim("due_text")} <> '' AND {DUE_AT} IS NULL
"""

WEEK_CUTOFF_SHIFT = f"""
WITH {FACTS_CTE}, weeks AS (
    SELECT dataset, {iso_week("created_at")} AS plain, {iso_week("created_at - INTERVAL 6 HOUR")} AS shifted
    FROM (SELECT dataset, {CREATED_AT} AS created_at FROM facts) WHERE created_at IS NOT NULL
)
SELECT dataset, week_key, {count("plain = week_key")} AS n_plain, {count("shifted = week_key")} AS n_shifted,
    {count("shifted <> week_key")} AS n_moved_out, {count("plain <> week_key")} AS n_moved_in
FROM (SELECT *, unnest(list_distinct([plain, shifted])) AS week_key FROM weeks) GROUP BY ALL
"""

UNCREDITED_ACTIVITY = f"""
WITH {FACTS_CTE}, roster AS (
    SELECT {iso_week("week_start_date")} AS week, person_id AS id, {LAYER_NUM} AS layer_num FROM weekly_roster
), counts AS (
    SELECT dataset, week_key, {trim("person_id")} AS person_id, count(*) AS n_facts FROM facts GROUP BY 1, 2, 3
)
SELECT dataset, week_key, person_id, CASE
    WHEN week_key IS NULL THEN 'no_week' WHEN person_id IS NULL OR person_id = '' THEN 'no_person'
    WHEN EXISTS (FROM roster WHERE week = week_key AND id = person_id) THEN 'out_of_scope'
    WHEN EXISTS (FROM roster WHERE week = week_key AND id = {bare_id("person_id")}) THEN 'dirty_id'
    ELSE 'not_on_roster' END AS reason, n_facts
FROM counts WHERE NOT EXISTS (FROM roster WHERE week = week_key AND id = person_id AND layer_num BETWEEN 1 AND 4)
"""

ABSENT_DAY_ACTIVITY = f"""
WITH {FACTS_CTE}, dated AS (SELECT {trim("person_id")} AS id, {CREATED_AT} AS created_at FROM facts)
SELECT block, person_id, created_at::DATE AS absent_date, [{expand_template("@", DAYS)}][isodow(created_at)] AS mark,
    count(*) AS n_facts, min(created_at) AS first_at, max(created_at) AS last_at
FROM weekly_roster JOIN dated ON id = person_id AND date_trunc('week', created_at)::DATE = week_start_date
WHERE mark IS NOT NULL GROUP BY 1, 2, 3, 4
"""

_DATED_FACTS_CTE = f"""{FACTS_CTE}, dated AS (
    SELECT *, {trim("person_id")} AS id, {CREATED_AT} AS created_at
    FROM facts WHERE id <> '' AND created_at IS NOT NULL
)"""

REPEATED_SUBMISSIONS = f"""
WITH {_DATED_FACTS_CTE}
SELECT dataset, record_id, min(record_id) OVER equals AS first_record_id, id AS person_id, created_at,
    count(*) OVER equals AS n_records, CASE
    WHEN dataset = 'finding' THEN 'same_text'
    WHEN count(*) OVER (PARTITION BY dataset, id, created_at::DATE) > 20 THEN 'same_fields_busy_day'
    ELSE 'same_fields' END AS evidence
FROM dated WHERE dataset != 'finding' OR {strip("description")} != ''
WINDOW equals AS (PARTITION BY dataset, id, {", ".join(name for name in DATA_COLUMNS if name != "person_id")})
QUALIFY record_id != first_record_id
"""

FILING_RHYTHM = f"""
WITH {_DATED_FACTS_CTE}
SELECT week_key, id AS person_id, count(*) AS n_facts, count(DISTINCT created_at::DATE) AS n_active_days,
    max(that_day) AS n_on_busiest_day
FROM (SELECT *, count(*) OVER (PARTITION BY week_key, id, created_at::DATE) AS that_day FROM dated)
WHERE week_key IS NOT NULL GROUP BY week_key, id
"""
