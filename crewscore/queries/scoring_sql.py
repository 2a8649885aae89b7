"""DuckDB SQL for the counts, targets and scores."""

from crewscore.queries.shared_sql import (
    ACTIVE_PEOPLE,
    ALL_PEOPLE,
    CREATED_AT,
    INDICATOR_PREDICATES,
    FACTS_CTE,
    HISTORY_CTE,
    INDICATORS,
    ENRICHED_ROSTER_CTE,
    REPLAYED_FACTS_CTE,
    SCORECARD,
    SCORECARD_COLUMNS,
    actuals,
    band,
    count,
    expand_template,
    build_score_query,
    trim,
    build_actuals_query,
)

WEEKLY_SCORECARD = f"WITH {SCORECARD} SELECT {SCORECARD_COLUMNS} FROM scorecard"

SCORECARD_HISTORY = (
    f"WITH {HISTORY_CTE} SELECT week_start_date, {SCORECARD_COLUMNS} FROM history"
)

FINDING_COUNTS = f"""
WITH {FACTS_CTE}
SELECT week_key, {trim("person_id")} AS person_id, {actuals(["inspection", "hazard", "tbc"])},
    count(*) AS n_findings
FROM facts WHERE dataset = 'finding' AND week_key IS NOT NULL GROUP BY 1, 2
"""

ACTIVITY_COUNTS = f"""
WITH {FACTS_CTE}
SELECT week_key, {trim("person_id")} AS person_id, {actuals(["observation", "coaching", "oak"])}
FROM facts WHERE dataset <> 'finding' AND week_key IS NOT NULL GROUP BY 1, 2
"""

TOOL_MODE_COUNTS = f"""
WITH {FACTS_CTE}
SELECT week_key, {trim("person_id")} AS person_id, {actuals(["post_event", "real_time"])},
    {count(f"({INDICATOR_PREDICATES['post_event']} OR {INDICATOR_PREDICATES['real_time']}) IS NOT TRUE")} AS other_actual
FROM facts WHERE dataset <> 'coaching' AND week_key IS NOT NULL AND {trim("person_id")} <> '' GROUP BY 1, 2
"""

WEEKLY_TARGETS = f"""
WITH {HISTORY_CTE}
SELECT week_start_date, block, person_id,
    CASE WHEN p <= 4 THEN 'exempt' WHEN NOT is_special THEN 'fixed'
        WHEN inspection_actual + hazard_actual = 0 THEN 'default_split' ELSE 'own_split' END AS basis,
    {expand_template("@_plan", INDICATORS)}
FROM history
"""

_SHORTFALL = """
SELECT block, person_id, '@' AS indicator, @_plan AS n_plan, @_actual AS n_actual, @_plan - @_actual AS n_missing,
    @_ach AS ach, '@' NOT IN ('tbc', 'post_event', 'real_time') AS in_total
FROM scorecard WHERE @_actual < @_plan
"""
TARGET_SHORTFALL = (
    f"WITH {SCORECARD} {expand_template(_SHORTFALL, INDICATORS, 'UNION ALL')}"
)

_CREDITED_FACTS = " UNION ALL ".join(
    f"SELECT *, '{name}' AS indicator FROM facts WHERE {predicate}"
    for name, predicate in INDICATOR_PREDICATES.items()
)
SCORECARD_EVIDENCE = f"""
WITH {SCORECARD}
SELECT block, s.person_id, indicator, dataset, record_id, {CREATED_AT} AS created_at
FROM scorecard s JOIN ({_CREDITED_FACTS}) f ON f.week_key = s.week_key AND {trim("f.person_id")} = s.person_id
"""

_CUMULATIVE_COUNTS = f"""
SELECT block, d.person_id, report_date, p, layer_num, is_special, count(record_id) AS n_facts, {actuals()}
FROM days d LEFT JOIN dated f
    ON f.week_key = d.week_key AND {trim("f.person_id")} = d.person_id AND created_at::DATE <= report_date
GROUP BY ALL
"""
SCORECARD_DAILY_PROGRESS = f"""
WITH {SCORECARD},
days AS (SELECT *, week_start_date + unnest([0, 1, 2, 3, 4, 5, 6]) AS report_date FROM ({ACTIVE_PEOPLE})),
dated AS (SELECT *, {CREATED_AT} AS created_at FROM facts)
SELECT block, person_id, report_date, n_facts, inspection_plan, hazard_plan, ach_total
FROM ({build_score_query(_CUMULATIVE_COUNTS)})
"""

SCORECARD_RESTATEMENT = f"""
WITH {REPLAYED_FACTS_CTE}, {ENRICHED_ROSTER_CTE}
SELECT week_start_date, block, person_id, a.ach_total AS old_total, b.ach_total AS new_total,
    new_total - old_total AS total_change, {band("old_total")} <> {band("new_total")} AS band_changed
FROM ({build_score_query(build_actuals_query(ALL_PEOPLE))}) a
JOIN ({build_score_query(build_actuals_query(ALL_PEOPLE, "replayed"))}) b USING (week_start_date, block, person_id)
WHERE a.ach_total <> b.ach_total
"""

POLICY_WHAT_IF = f"""
WITH {SCORECARD}, trial AS ({build_score_query(build_actuals_query(ACTIVE_PEOPLE), exempt_days=3, coaching=2, cap=120, more="tbc")})
SELECT block, person_id, scorecard.ach_total AS default_total, trial.ach_total AS trial_total,
    trial_total - default_total AS total_change
FROM scorecard JOIN trial USING (block, person_id)
"""

ACHIEVEMENT_ROLLUP = f"""
WITH {HISTORY_CTE}
SELECT CASE grouping(department, layer_num) WHEN 0 THEN 'layer' WHEN 1 THEN 'department' ELSE 'week' END AS grain,
    week_key, department, layer_num, count(*) AS n_people, count(ach_total) AS n_scored,
    avg(ach_total) AS mean_total, {count("ach_total = 100")} AS n_green,
    {count("ach_total BETWEEN 75 AND 99")} AS n_amber, {count("ach_total < 75")} AS n_red
FROM history GROUP BY week_key, ROLLUP (department, layer_num)
"""

SCORE_TREND = f"""
WITH {HISTORY_CTE}
SELECT h.week_start_date, h.block, h.person_id, h.ach_total,
    max(e.ach_total) FILTER (e.week_start_date = h.week_start_date - 7) AS previous_total,
    h.ach_total - previous_total AS total_change, avg(e.ach_total) AS mean_4w, count(e.ach_total)::INT AS n_weeks
FROM history h JOIN history e
    ON e.block = h.block AND e.person_id = h.person_id AND h.week_start_date - e.week_start_date BETWEEN 0 AND 21
GROUP BY 1, 2, 3, 4
"""

RED_STREAKS = f"""
WITH {HISTORY_CTE}, red AS (
    SELECT *, lag(week_start_date) OVER (PARTITION BY block, person_id ORDER BY week_start_date)
        IS DISTINCT FROM week_start_date - 7 AS starts
    FROM history WHERE ach_total < 75
), numbered AS (
    SELECT *, sum(starts::INT) OVER (PARTITION BY block, person_id ORDER BY week_start_date) AS streak FROM red
)
SELECT block, person_id, min(week_start_date) AS first_week, max(week_start_date) AS last_week,
    count(*)::INT AS n_weeks, min(ach_total) AS lowest_total
FROM numbered GROUP BY block, person_id, streak HAVING count(*) >= 3
"""
