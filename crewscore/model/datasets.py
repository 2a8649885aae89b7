"""Definitions of the four safety activity datasets: tables, columns and export header mappings."""

from collections.abc import Mapping
from dataclasses import dataclass

KEY = "record_id"
FACT_KEY = ("dataset", KEY)
DATE_PARTS = (
    "created_year",
    "created_month",
    "created_day",
    "created_hour",
    "created_minute",
)

# Map column that stores export columns not declared by any dataset, keyed by header.
EXTRAS_COLUMN = "extra_columns"


@dataclass(frozen=True, eq=False)
class Dataset:
    """Table and ingestion settings for one activity type.

    ``headers`` maps export headers to column names. ``key_alias`` is a fallback key header, used only
    when a file lacks the primary one. An archive is routed to this dataset if its name contains any
    of ``archive_words``. If ``required_role`` is set, rows with a different role are not loaded.
    """

    name: str
    table: str
    headers: Mapping[str, str]
    archive_words: tuple[str, ...] = ()
    key_alias: str | None = None
    required_role: str | None = None

    @property
    def key_header(self) -> str:
        return next(header for header, column in self.headers.items() if column == KEY)

    @property
    def data_columns(self) -> tuple[str, ...]:
        return tuple(column for column in self.headers.values() if column != KEY)


# Maps source system headers to target column names.
_SHARED_HEADERS = {
    "Tahun": "created_year",
    "Bulan": "created_month",
    "Tanggal": "created_day",
    "Jam": "created_hour",
    "Menit": "created_minute",
    "Jenis TP": "tool_mode",
}

FINDING = Dataset(
    name="finding",
    table="findings",
    headers={
        "#Task": KEY,
        "NPK Pelapor": "person_id",
        **_SHARED_HEADERS,
        "Sumber Data": "finding_source",
        "Sub Ketidaksesuaian": "subcategory",
        "Status": "status",
        "Due Date Penyelesaian": "due_text",
        "PIC": "assignee",
        "Perusahaan PIC": "assignee_company",
        "Pelapor": "reporter",
        "Perusahaan Pelapor": "reporter_company",
        "Tanggal Pembuatan": "created_text",
        "Deskripsi": "description",
        "Foto Laporan": "photo",
    },
    key_alias="Task",
)
OBSERVATION = Dataset(
    name="observation",
    table="observations",
    headers={"No ID": KEY, "NPK Pelapor": "person_id", **_SHARED_HEADERS},
    archive_words=("observasi", "observation"),
)
COACHING = Dataset(
    name="coaching",
    table="coachings",
    headers={"No ID": KEY, "NPK Coach": "person_id", **_SHARED_HEADERS},
    archive_words=("coaching",),
)
OAK = Dataset(
    name="oak",
    table="oak_records",
    headers={
        "No Id": KEY,
        "NPK Karyawan Observer": "person_id",
        **_SHARED_HEADERS,
        "Tipe Observer": "observer_role",
    },
    archive_words=("oak",),
    required_role="OBSERVER",
)

DATASETS = (FINDING, OBSERVATION, COACHING, OAK)

# Archive names are matched against these datasets in order. Unmatched archives default to findings.
ROUTING_ORDER = (OAK, COACHING, OBSERVATION)

# Union of all datasets' data columns, for tables that combine datasets.
DATA_COLUMNS = tuple(dict.fromkeys(OAK.data_columns + FINDING.data_columns))


def column_type(column: str) -> str:
    """Return the declared type of a key or data column. Types are never inferred, so IDs keep leading zeros."""
    return "int" if column in DATE_PARTS else "string"
