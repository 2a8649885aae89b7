"""DuckDB SQL for the views, department reports and their delivery."""

from crewscore.model.labels import OVERDUE_VIEW_LABELS, SCORECARD_VIEW_LABELS
from crewscore.queries.findings_sql import OVERDUE_ACTIONS
from crewscore.queries.shared_sql import INDICATORS, SCORECARD, band, expand_template

_UPDATED_LABEL = "UPDATE : SELASA, 14 JANUARI 2025 00:00"
_LEADERBOARD_ORDER = "ORDER BY layer_num, ach_total DESC NULLS LAST, person_name NULLS LAST, person_id, block"
_RANKED_CTE = f"""{SCORECARD}, ranked AS (
    SELECT *, row_number() OVER ({_LEADERBOARD_ORDER}) AS overall_no,
        IF(department IS NULL, NULL, row_number() OVER (PARTITION BY department {_LEADERBOARD_ORDER})) AS rank_no,
        'SCORECARD_' || replace(department, ' ', '_') AS report_name
    FROM scorecard WHERE inspection_plan > 0
)"""

_COLUMN_COMPLETENESS = " UNION ALL ".join(
    f"SELECT '{view}' AS view_name, {column_no} AS column_no, '{label}' AS column_label, "
    f"count(*) AS n_rows, count({column}) AS n_filled FROM {view}"
    for view, labels in {
        "overdue": OVERDUE_VIEW_LABELS,
        "scorecard": SCORECARD_VIEW_LABELS,
    }.items()
    for column_no, (column, label) in enumerate(labels.items(), start=1)
)
PUBLISH_VIEWS = (
    f"WITH {SCORECARD}, overdue AS ({OVERDUE_ACTIONS}) {_COLUMN_COMPLETENESS}"
)

DEPARTMENT_REPORT = f"""
WITH {_RANKED_CTE}
SELECT department, rank_no::INT AS rank_no, 'SCORECARD ' || upper(department) || chr(10) || '{_UPDATED_LABEL}' AS title,
    person_id, person_name, layer, r.ach_total || '%' AS ach_total, {band("r.ach_total")} AS total_band,
    {expand_template(f"@_plan, @_actual, r.@_ach || '%' AS @_ach, {band('r.@_ach')} AS @_band", INDICATORS)}
FROM ranked r WHERE rank_no <= 30
"""

DEPARTMENT_EXPORT = f"""
WITH {_RANKED_CTE}
SELECT department, rank_no::INT AS line_no, report_name, person_id, person_name, layer,
    ach_total || '%' AS ach_total
FROM ranked WHERE rank_no <= 30
"""

DELIVERY_MANIFEST = f"""
WITH {_RANKED_CTE}, reports AS (SELECT DISTINCT department, report_name FROM ranked WHERE department IS NOT NULL),
addressed AS (SELECT *, unnest((SELECT list(r) FROM report_recipients r), recursive := true) FROM reports)
SELECT recipient_no, department, recipient,
    (row_number() OVER (PARTITION BY recipient_no ORDER BY report_name, department))::INT AS send_no, report_name,
    '*SCORECARD ' || upper(department) || '*' || chr(10) || '*{_UPDATED_LABEL}*' AS caption
FROM addressed
"""

REPORT_DEPARTMENTS = f"""
WITH {_RANKED_CTE}
SELECT department, (row_number() OVER (ORDER BY department))::INT AS department_no, count(*) AS n_reportable,
    count(*) FILTER (rank_no <= 30) AS n_shown
FROM ranked WHERE department IS NOT NULL GROUP BY department
"""

FULL_LEADERBOARD = f"""
WITH {_RANKED_CTE}
SELECT block, person_id, person_name, department, layer_num, ach_total, overall_no, rank_no AS department_rank
FROM ranked
"""

REPORT_OMISSIONS = f"""
WITH {_RANKED_CTE}
SELECT block, person_id, r.department,
    CASE WHEN NOT r.in_scope THEN 'out_of_scope' WHEN r.p <= 4 THEN 'exempt'
        WHEN s.inspection_plan = 0 THEN 'no_inspection_plan' WHEN r.department IS NULL THEN 'no_department'
        ELSE 'below_limit' END AS reason,
    s.ach_total
FROM profiled r JOIN active_week USING (week_start_date)
LEFT JOIN scorecard s USING (block, person_id) LEFT JOIN ranked USING (block, person_id)
WHERE rank_no IS NULL OR rank_no > 30
"""
