"""DuckDB SQL for the attendance workbooks and the weekly roster."""

from crewscore.model.schemas import SHEET_HEADERS
from crewscore.queries.shared_sql import (
    FACTS_CTE,
    PRESENT_DAYS,
    ENRICHED_ROSTER_CTE,
    band,
    count,
    expand_template,
    iso_week,
    strip,
    trim,
)

_PERSON_COLUMNS = expand_template("@", SHEET_HEADERS.values())
_CELL_COLUMNS = ", ".join(
    f"cleaned[list_position(header, '{name}')] AS {column}"
    for name, column in {**SHEET_HEADERS, "NILAI": "cell_text"}.items()
)

_CURRENT_TABS_CTE = """current AS (
    SELECT *, count(DISTINCT tab_index) OVER (PARTITION BY block, fetched_at) AS n_tabs FROM attendance_grid
    QUALIFY rank() OVER (PARTITION BY block, fetched_at ORDER BY is_hidden, tab_index DESC) = 1
)"""

_CHECKS_CTE = f"""{_CURRENT_TABS_CTE}, named AS (
    SELECT *, [upper({strip("cell")}) FOR cell IN cells] AS names FROM current
), tabs AS (
    SELECT block, fetched_at, tab_name, count(*) AS n_rows,
        IF(n_rows > 1, min(row_no) FILTER (list_contains(names, 'NIK')), NULL) AS header_row_no,
        arg_min(names, row_no) FILTER (list_contains(names, 'NIK')) AS header
    FROM named GROUP BY block, fetched_at, tab_name
), checks AS (
    SELECT *, IF(header_row_no IS NULL, NULL, coalesce(array_to_string(
            [name FOR name IN {list(SHEET_HEADERS)} IF NOT list_contains(header, name)], ','), '')) AS missing,
        CASE WHEN missing = '' THEN 'ok' WHEN missing <> '' THEN 'missing_columns'
            WHEN n_rows > 1 THEN 'no_header' ELSE 'empty' END AS status
    FROM tabs
)"""

_PEOPLE_CTE = f"""{_CHECKS_CTE}, body AS (
    SELECT *, [nullif(nullif(nullif({strip("cell")}, ''), 'nan'), 'None') FOR cell IN cells] AS cleaned
    FROM current JOIN checks USING (block, fetched_at, tab_name) WHERE status = 'ok' AND row_no > header_row_no
), people AS (
    SELECT block, fetched_at, tab_name, row_no, date_trunc('week', fetched_at)::DATE AS week_start_date, {_CELL_COLUMNS}
    FROM body WHERE person_id IS NOT NULL
    QUALIFY row_no = max(row_no) OVER (PARTITION BY block, fetched_at, person_id)
)"""

_MERGED_ROSTER_CTE = f"""{_PEOPLE_CTE}, merged AS (
    SELECT week_start_date, block, {_PERSON_COLUMNS}, tab_name AS source_tab, fetched_at AS updated_at FROM people
    QUALIFY fetched_at = max(fetched_at) OVER (PARTITION BY week_start_date, block, person_id)
    UNION ALL BY NAME
    FROM weekly_roster ANTI JOIN people USING (week_start_date, block, person_id)
)"""

LOAD_ROSTER = f"""
WITH {_MERGED_ROSTER_CTE}
SELECT week_start_date, block, {_PERSON_COLUMNS}, 7 - {PRESENT_DAYS} AS absent_days, {PRESENT_DAYS} AS present_days,
    absent_days = 0 AS eligible_target, absent_days::DOUBLE AS target_reduction, source_tab, updated_at
FROM merged
"""

LATEST_VISIBLE_TAB = f"""
WITH {_CURRENT_TABS_CTE}
SELECT block, fetched_at, tab_index, tab_name, is_hidden, count(*) AS n_rows, n_tabs::INT AS n_tabs
FROM current GROUP BY ALL
"""

GRID_RANGE_SCAN = f"""
WITH {_CURRENT_TABS_CTE}
SELECT block, fetched_at, row_no, c.cells[1:17] AS cells, len(c.cells[18:])::INT AS n_cells_cut,
    {count("row_no > 1000")} OVER workbook AS n_rows_cut
FROM current c WINDOW workbook AS (PARTITION BY block, fetched_at)
QUALIFY row_no <= 1000 AND {count("row_no <= 1000")} OVER workbook > 1
"""

ROSTER_HEADER_CHECK = f"WITH {_CHECKS_CTE} SELECT block, fetched_at, tab_name, status, header_row_no, missing FROM checks"

ROSTER_SHEET_ROWS = f"""
WITH {_PEOPLE_CTE} SELECT block, fetched_at, {_PERSON_COLUMNS.replace("person_id", "person_id, row_no")} FROM people
"""

PERCENT_TEXT_BANDS = f"""
WITH {_PEOPLE_CTE}, parsed AS (
    SELECT *, {strip("replace(cell_text, '%', '')")} AS bare, try_cast(bare AS DOUBLE) AS number,
        IF(regexp_full_match(bare, '[-+.0-9eE]+') AND isfinite(number), number, NULL) AS pct
    FROM people
)
SELECT block, fetched_at, person_id, cell_text, pct,
    coalesce(printf(IF(pct = floor(pct), '%.0f%%', '%.1f%%'), pct + 0.0), '') AS pct_text, {band("pct")} AS band
FROM parsed
"""

ATTENDANCE_SUMMARY = f"""
SELECT week_start_date, block, department, count(*) AS n_people, sum(7 - p)::BIGINT AS absent_days,
    sum(p)::BIGINT AS present_days, {count("p = 7")} AS n_eligible, {count("p <= 4")} AS n_exempt
FROM (SELECT *, {PRESENT_DAYS} AS p FROM weekly_roster) GROUP BY ALL
"""

ROSTER_SCOPE = f"""
WITH {ENRICHED_ROSTER_CTE}
SELECT week_start_date, block, person_id, layer_num, in_scope, p AS present_days, is_special FROM profiled
"""

ROSTER_STALE_PEOPLE = f"""
WITH {_MERGED_ROSTER_CTE}, sheets AS (
    SELECT block, date_trunc('week', fetched_at)::DATE AS week_start_date, max(fetched_at) AS sheet_fetched_at
    FROM checks WHERE status = 'ok' GROUP BY 1, 2
)
SELECT week_start_date, block, person_id, person_name, updated_at, sheet_fetched_at
FROM merged m JOIN sheets USING (week_start_date, block)
WHERE NOT EXISTS (
    FROM people p WHERE p.block = m.block AND p.person_id = m.person_id AND p.fetched_at = sheet_fetched_at
)
"""

ROSTER_WEEK_CHANGES = """
WITH sides AS (
    SELECT week_start_date, block, person_id, department, layer, true AS is_new FROM weekly_roster
    UNION ALL
    SELECT week_start_date + 7, block, person_id, department, layer, false FROM weekly_roster
), comparable AS (
    FROM sides QUALIFY count(DISTINCT is_new) OVER (PARTITION BY week_start_date, block) = 2
)
SELECT week_start_date, block, person_id,
    CASE WHEN count(*) = 2 THEN 'changed' WHEN bool_or(is_new) THEN 'joined' ELSE 'left' END AS change_kind,
    max(department) FILTER (NOT is_new) AS old_department, max(department) FILTER (is_new) AS new_department,
    max(layer) FILTER (NOT is_new) AS old_layer, max(layer) FILTER (is_new) AS new_layer
FROM comparable GROUP BY 1, 2, 3
HAVING count(*) = 1 OR old_department IS DISTINCT FROM new_department OR old_layer IS DISTINCT FROM new_layer
"""

MULTI_BLOCK_PEOPLE = f"""
WITH {FACTS_CTE}, people AS (
    SELECT week_start_date, person_id, count(*)::INT AS n_blocks, string_agg(block, ',' ORDER BY block) AS blocks,
        min({PRESENT_DAYS}) AS min_present, max({PRESENT_DAYS}) AS max_present
    FROM weekly_roster GROUP BY 1, 2 HAVING count(*) > 1
)
SELECT p.*, count(record_id) AS n_facts
FROM people p LEFT JOIN facts f ON week_key = {iso_week("week_start_date")} AND {trim("f.person_id")} = p.person_id
GROUP BY ALL
"""

PERSON_IDENTITY_GROUPS = """
WITH RECURSIVE held AS (SELECT DISTINCT person_id, sid FROM weekly_roster),
reach(person_id, other) AS (
    SELECT person_id, person_id FROM held
    UNION
    SELECT r.person_id, b.person_id FROM reach r JOIN held a ON a.person_id = r.other JOIN held b ON b.sid = a.sid
), members AS (SELECT person_id, min(other) AS group_id FROM reach GROUP BY person_id),
sizes AS (
    SELECT group_id, count(DISTINCT person_id) AS n_ids, count(DISTINCT sid) AS n_badges
    FROM members JOIN held USING (person_id) GROUP BY group_id
)
SELECT person_id, group_id, n_ids, n_badges FROM members JOIN sizes USING (group_id)
"""
