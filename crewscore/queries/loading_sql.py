"""DuckDB SQL for cleaning exported rows and merging them into the staging and fact tables."""

from crewscore.queries.shared_sql import (
    COMMON_COLUMNS,
    CREATED_AT,
    DATA_SELECT_LIST,
    DATA_COLUMNS,
    FACTS_CTE,
    VALID_ROWS_CTE,
    REPLAYED_FACTS_CTE,
    STAGING_CTE,
    count,
    expand_template,
    iso_week,
)

CLEAN_EXPORT_ROWS = f"""
WITH {VALID_ROWS_CTE}
SELECT run_at, archive_name, member_no, row_no, dataset, record_id, person_id, verdict FROM screened
"""

LATEST_EXPORT_ROWS = f"""
WITH {VALID_ROWS_CTE}
SELECT dataset, record_id, batch_id, source_file, loaded_at, count(*) OVER record AS n_versions, {DATA_SELECT_LIST}
FROM kept WINDOW record AS (PARTITION BY dataset, record_id) QUALIFY load_no = max(load_no) OVER record
"""

LOAD_RECONCILIATION = f"""
WITH {FACTS_CTE}, {VALID_ROWS_CTE}, fates AS (
    SELECT run_at, archive_name, member_no, CASE
        WHEN verdict <> 'kept' THEN verdict
        WHEN row_no < max(row_no) OVER (PARTITION BY run_at, archive_name, member_no, verdict, dataset, record_id)
            THEN 'repeated'
        WHEN is_stored OR rank() OVER (PARTITION BY verdict, dataset, record_id
            ORDER BY run_at, archive_name, member_no) > 1 THEN 'updated'
        ELSE 'inserted' END AS fate
    FROM screened LEFT JOIN (SELECT dataset, record_id, true AS is_stored FROM facts) USING (dataset, record_id)
)
SELECT run_at, archive_name, member_no, count(*) AS n_read,
    {expand_template(count("fate = '@'") + " AS n_@", ["wrong_role", "blank_key", "repeated", "inserted", "updated"])}
FROM fates GROUP BY ALL
"""

STAGING_UPSERT = f"WITH {STAGING_CTE} FROM staging"

PROMOTE_BATCH = f"""
WITH {STAGING_CTE}, batch AS (FROM staging WHERE batch_id = (SELECT max(batch_id) FROM staging))
SELECT dataset, record_id, {DATA_SELECT_LIST}, week_key, 'untouched' AS outcome
FROM facts ANTI JOIN batch USING (dataset, record_id)
UNION ALL
SELECT b.dataset, b.record_id, {expand_template("b.@", DATA_COLUMNS)}, week_key, IF(f.record_id IS NULL, 'inserted', 'updated')
FROM batch b LEFT JOIN facts f ON f.dataset = b.dataset AND f.record_id = b.record_id
"""

REPLAY_DAILY_LOADS = f"""
WITH {REPLAYED_FACTS_CTE}, loads AS (SELECT dataset, record_id, count(DISTINCT run_at) AS n FROM deliveries GROUP BY ALL)
SELECT dataset, record_id, {DATA_SELECT_LIST}, week_key, n::INT AS n_loads FROM replayed JOIN loads USING (dataset, record_id)
"""

_CHANGED_VALUES = """
SELECT dataset, record_id, '@' AS column_name, f.@::VARCHAR AS old_value, s.@::VARCHAR AS new_value
FROM facts f JOIN staging s USING (dataset, record_id) WHERE f.@ IS DISTINCT FROM s.@
"""
FACT_CHANGE_FEED = (
    f"WITH {STAGING_CTE} {expand_template(_CHANGED_VALUES, DATA_COLUMNS, 'UNION ALL')}"
)

BACKFILL_WEEK = f"""
WITH {FACTS_CTE}, dated AS (
    SELECT dataset, record_id, week_key AS stored, {CREATED_AT} AS created_at, {iso_week("created_at")} AS date_week
    FROM facts
)
SELECT dataset, record_id, created_at, date_week, coalesce(stored, date_week) AS week_key,
    CASE WHEN week_key IS NULL THEN 'unknown' WHEN stored IS NULL THEN 'filled'
        WHEN stored <> date_week THEN 'drifted' ELSE 'kept' END AS outcome
FROM dated
"""

DATABASE_UPSERT = f"""
WITH {STAGING_CTE}
SELECT record_id, {expand_template("s.@", COMMON_COLUMNS)}, week_key
FROM staging s LEFT JOIN coachings USING (record_id) WHERE dataset = 'coaching'
"""
