"""Input table schemas and the attendance sheet layout."""

from collections.abc import Iterable

from crewscore.model.datasets import DATA_COLUMNS, DATASETS, KEY, column_type

DAYS = ("mon", "tue", "wed", "thu", "fri", "sat", "sun")
ROSTER_KEY = ("week_start_date", "block", "person_id")

# Maps required attendance sheet headers to roster columns.
SHEET_HEADERS = {
    "NIK": "person_id",
    "SID": "sid",
    "NAMA": "person_name",
    "JABATAN": "job_title",
    "DEPARTEMEN": "department",
    "LAYER": "layer",
    "SENIN": "mon",
    "SELASA": "tue",
    "RABU": "wed",
    "KAMIS": "thu",
    "JUMAT": "fri",
    "SABTU": "sat",
    "MINGGU": "sun",
}
# Headers that identify a sheet's header row and its manually entered percentage column.
HEADER_MARKER = "NIK"
PERCENT_HEADER = "NILAI"


def _fields_ddl(columns: Iterable[str]) -> str:
    return ", ".join(f"{column} {column_type(column)}" for column in columns)


SCHEMAS = {
    **{
        d.table: f"{_fields_ddl((KEY, *d.data_columns))}, week_key string"
        for d in DATASETS
    },
    "drop_archives": "archive_name string, arrived_at timestamp_ntz, zip_bytes binary",
    "export_rows": (
        "archive_name string, member_no int, member_name string, row_no bigint, run_at timestamp_ntz, "
        f"dataset string, file_columns array<string>, {_fields_ddl((KEY, *DATA_COLUMNS))}"
    ),
    "attendance_grid": (
        "block string, fetched_at timestamp_ntz, tab_index int, tab_name string, is_hidden boolean, "
        "row_no int, cells array<string>"
    ),
    "weekly_roster": (
        f"week_start_date date, block string, {_fields_ddl(SHEET_HEADERS.values())}, "
        "source_tab string, updated_at timestamp_ntz"
    ),
    "week_config": (
        "slot bigint, week_key string, week_start_date date, window_start_ts timestamp_ntz, "
        "window_end_ts timestamp_ntz, updated_at timestamp_ntz"
    ),
    "tbc_subcategories": "subcategory string",
    "cohort_allow_list": "person_id string",
    "report_recipients": "recipient_no bigint, recipient string",
}
