"""DuckDB SQL fragments shared across queries.

The SQL favours readability and is independent of the Spark code, with the default settings hard-coded,
so that the two implementations can be validated against each other.
"""

from collections.abc import Iterable

AS_OF = "TIMESTAMP '2025-01-14 00:00:00'"

DAYS = "mon tue wed thu fri sat sun".split()
INDICATORS = (
    "inspection hazard tbc oak observation coaching post_event real_time".split()
)
DATE_PARTS = (
    "created_year created_month created_day created_hour created_minute".split()
)
COMMON_COLUMNS = ["person_id", *DATE_PARTS, "tool_mode"]
FINDING_COLUMNS = (
    "finding_source subcategory status due_text assignee assignee_company "
    "reporter reporter_company created_text description photo"
).split()
DATA_COLUMNS = [*COMMON_COLUMNS, "observer_role", *FINDING_COLUMNS]


def expand_template(template: str, names: Iterable[str], separator: str = ", ") -> str:
    """Render the template once per name, replacing every ``@`` with that name, and join the results."""
    return separator.join(template.replace("@", name) for name in names)


def trim(expr: str) -> str:
    return f"trim({expr}, ' ')"


def label(expr: str) -> str:
    return f"upper({trim(expr)})"


def strip(expr: str) -> str:
    whitespace = r"[\p{Z}\t-\r\x{85}]+"
    return f"regexp_replace({expr}, '^{whitespace}|{whitespace}$', '', 'g')"


def bare_id(expr: str) -> str:
    return f"regexp_replace({strip(expr)}, '[.]0$', '')"


def iso_week(timestamp: str) -> str:
    return f"printf('%04d-W%02d', isoyear({timestamp}), week({timestamp}))"


def seconds_between(start: str, end: str) -> str:
    return f"((epoch_us({end}) - epoch_us({start})) // 1000000)"


def count(condition: str) -> str:
    return f"count(*) FILTER ({condition})"


def band(score: str) -> str:
    return f"""CASE WHEN {score} >= 100 THEN '#4CAF50' WHEN {score} >= 75 THEN '#FFC107'
        WHEN {score} < 75 THEN '#F44336' END"""


def due_gap(as_of: str) -> str:
    return f"CASE WHEN {label('status')} = 'PROGRESS' THEN {seconds_between(as_of, DUE_AT)} END"


def is_overdue(as_of: str) -> str:
    return f"""coalesce({trim("assignee_company")} = 'PT Contoh Tambang'
        AND ({label("status")} = 'OVERDUE' OR {due_gap(as_of)} < 20 * 86400), false)"""


DATA_SELECT_LIST = expand_template("@", DATA_COLUMNS)
PRESENT_DAYS = f"({expand_template('(@ IS NULL)::INT', DAYS, ' + ')})"
LAYER_NUM = "try_cast(regexp_replace(layer, '[^0-9]', '', 'g') AS INT)"
CREATED_AT = f"""CASE WHEN created_year BETWEEN 1 AND 9999 AND created_hour BETWEEN 0 AND 23
    THEN try_strptime(printf('%04d-%02d-%02d %02d:%02d', {expand_template("@", DATE_PARTS)}), '%Y-%m-%d %H:%M') END"""
DUE_AT = f"""CASE WHEN regexp_full_match({trim("due_text")}, '[0-9][0-9]?-[A-Za-z]{{3}}-[0-9]{{4}}')
    AND NOT contains(due_text, '-0000') THEN try_strptime({trim("due_text")}, '%d-%b-%Y') END"""

FACTS_CTE = """facts AS (
    SELECT 'finding' AS dataset, * FROM findings
    UNION ALL BY NAME SELECT 'observation' AS dataset, * FROM observations
    UNION ALL BY NAME SELECT 'coaching' AS dataset, * FROM coachings
    UNION ALL BY NAME SELECT 'oak' AS dataset, * FROM oak_records
)"""

ACTIVE_WEEK_CTE = "active_week AS (SELECT * FROM week_config WHERE slot = 1)"

ENRICHED_ROSTER_CTE = f"""profiled AS (
    SELECT *, coalesce(layer_num BETWEEN 1 AND 4, false) AS in_scope, coalesce(
        layer_num = 1 AND upper(department) LIKE '%OPERATION%'
        OR layer_num = 3 AND upper(department) LIKE '%HSE%' AND person_id IN (FROM cohort_allow_list),
        false) AS is_special
    FROM (SELECT *, {LAYER_NUM} AS layer_num, {PRESENT_DAYS} AS p FROM weekly_roster)
)"""

VALID_ROWS_CTE = f"""screened AS (
    SELECT *, CASE
        WHEN dataset = 'oak' AND list_contains(file_columns, 'observer_role')
            AND upper(observer_role) IS DISTINCT FROM 'OBSERVER' THEN 'wrong_role'
        WHEN record_id IS NULL THEN 'blank_key' ELSE 'kept' END AS verdict,
        row_number() OVER (ORDER BY run_at, archive_name, member_no, row_no) AS load_no
    FROM (SELECT * REPLACE (nullif(nullif({bare_id("record_id")}, ''), 'nan') AS record_id) FROM export_rows)
), kept AS (
    SELECT *, strftime(run_at, '%Y%m%d_%H%M%S') AS batch_id,
        archive_name || '::' || member_name AS source_file, run_at AS loaded_at
    FROM screened WHERE verdict = 'kept'
)"""

# Aggregate expressions that select the most recently loaded value of each data column.
_LATEST_VALUE_TEMPLATE = (
    "arg_max_null(@, load_no) FILTER (list_contains(file_columns, '@') AND {}) AS @"
)
LATEST_VALUES = f"""{expand_template(_LATEST_VALUE_TEMPLATE.format("true"), COMMON_COLUMNS)},
    {expand_template(_LATEST_VALUE_TEMPLATE.format("dataset = 'oak'"), ["observer_role"])},
    {expand_template(_LATEST_VALUE_TEMPLATE.format("dataset = 'finding'"), FINDING_COLUMNS)}"""

# Treat each stored fact as a row that supplies every column and precedes all exports in load order.
STAGING_CTE = f"""{FACTS_CTE}, {VALID_ROWS_CTE}, deliveries AS (
    SELECT *, 0 AS load_no, {DATA_COLUMNS} AS file_columns FROM facts UNION ALL BY NAME FROM kept
), staging AS (
    SELECT dataset, record_id, {expand_template("arg_max_null(@, load_no) AS @", ["batch_id", "source_file", "loaded_at"])},
        {LATEST_VALUES}
    FROM deliveries GROUP BY dataset, record_id
)"""

# Snapshot of each record after each run.
RUN_STATES_CTE = f"""{STAGING_CTE}, states AS (
    SELECT dataset, record_id, after_run, {LATEST_VALUES}
    FROM deliveries JOIN (SELECT DISTINCT run_at AS after_run FROM export_rows)
        ON coalesce(run_at, '-infinity') <= after_run
    GROUP BY dataset, record_id, after_run
)"""

REPLAYED_FACTS_CTE = f"""{RUN_STATES_CTE}, first_weeks AS (
    SELECT dataset, record_id, arg_min({iso_week("created_at")}, after_run) AS first_week
    FROM (SELECT *, {CREATED_AT} AS created_at FROM states) WHERE created_at IS NOT NULL
    GROUP BY dataset, record_id
), replayed AS (
    SELECT staging.*, coalesce(week_key, first_week) AS week_key
    FROM staging LEFT JOIN facts USING (dataset, record_id) LEFT JOIN first_weeks USING (dataset, record_id)
)"""

TBC_LABELS = f"(SELECT {label('subcategory')} FROM tbc_subcategories WHERE subcategory IS NOT NULL)"

INDICATOR_PREDICATES = {
    "inspection": f"dataset = 'finding' AND {label('finding_source')} = 'INSPEKSI'",
    "hazard": f"dataset = 'finding' AND {label('finding_source')} = 'HAZARD'",
    "tbc": f"dataset = 'finding' AND {label('subcategory')} IN {TBC_LABELS}",
    "oak": "dataset = 'oak'",
    "observation": "dataset = 'observation'",
    "coaching": "dataset = 'coaching'",
    "post_event": f"dataset <> 'coaching' AND {label('tool_mode')} = 'POST EVENT'",
    "real_time": f"dataset <> 'coaching' AND {label('tool_mode')} IN ('REAL TIME', 'REALTIME')",
}


def actuals(indicators: Iterable[str] = INDICATORS) -> str:
    """Build the aggregate expressions that count facts for the given indicators."""
    return ", ".join(
        f"{count(INDICATOR_PREDICATES[name])} AS {name}_actual" for name in indicators
    )


def divide_half_up(numerator: str, denominator: str) -> str:
    return f"((2 * ({numerator}) + ({denominator})) // (2 * nullif({denominator}, 0)))"


def build_score_query(
    actuals_query: str,
    exempt_days: int = 4,
    coaching: int = 3,
    cap: int = 100,
    more: str = "",
) -> str:
    """Build a query that adds targets and scores. ``more`` names an extra indicator to include in the total."""
    total_indicators = f"inspection hazard oak observation coaching {more}".split()
    return f"""
    WITH counted AS (
        SELECT * REPLACE ({expand_template("coalesce(@_actual, 0) AS @_actual", INDICATORS)}),
            (p > {exempt_days})::BIGINT AS owes
        FROM ({actuals_query})
    ), planned AS (
        SELECT *,
            owes * IF(is_special, coalesce({divide_half_up("p * inspection_actual", "inspection_actual + hazard_actual")},
                {divide_half_up("3 * p", "7")}), 1) AS inspection_plan,
            owes * IF(is_special, p, 2) AS tbc_plan,
            tbc_plan - inspection_plan AS hazard_plan,
            owes * [3 * p, 2 * p, p, p][layer_num] AS oak_plan,
            owes * [p, 3, 2, 2][layer_num] AS observation_plan,
            owes * {coaching} AS coaching_plan,
            owes * [0, 7, 3, 1][layer_num] AS post_event_plan,
            owes * [3 * p, 7, 3, 1][layer_num] AS real_time_plan
        FROM counted
    ), achieved AS (
        SELECT *, {expand_template(f"least({cap}, coalesce({divide_half_up('100 * @_actual', '@_plan')}, 0)) AS @_ach", INDICATORS)}
        FROM planned
    )
    SELECT *, {divide_half_up(expand_template("@_ach", total_indicators, " + "), expand_template("sign(@_plan)", total_indicators, " + "))} AS ach_total
    FROM achieved"""


def build_actuals_query(roster_query: str, facts_table: str = "facts") -> str:
    """Build a query that left-joins indicator counts to roster rows on ``week_key`` and ``person_id``."""
    return f"""FROM ({roster_query}) LEFT JOIN (
        SELECT week_key, {trim("person_id")} AS person_id, {actuals()} FROM {facts_table} GROUP BY 1, 2
    ) USING (week_key, person_id)"""


ACTIVE_PEOPLE = "SELECT profiled.*, week_key FROM profiled JOIN active_week USING (week_start_date) WHERE in_scope"
ALL_PEOPLE = (
    f"SELECT *, {iso_week('week_start_date')} AS week_key FROM profiled WHERE in_scope"
)

SCORECARD = f"{FACTS_CTE}, {ACTIVE_WEEK_CTE}, {ENRICHED_ROSTER_CTE}, scorecard AS ({build_score_query(build_actuals_query(ACTIVE_PEOPLE))})"
HISTORY_CTE = f"{FACTS_CTE}, {ENRICHED_ROSTER_CTE}, history AS ({build_score_query(build_actuals_query(ALL_PEOPLE))})"

SCORECARD_COLUMNS = f"""person_id, person_name, department, layer, job_title, ach_total,
    {expand_template("@_plan, @_actual, @_ach", INDICATORS[:6])}, week_key, block,
    {expand_template("@_plan, @_actual, @_ach", INDICATORS[6:])}"""
