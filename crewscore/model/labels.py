"""User-facing labels: column headers for views and report files, and day and month names."""

from collections.abc import Mapping

# Indonesian day names (starting on Monday) and month names.
DAY_NAMES = ("SENIN", "SELASA", "RABU", "KAMIS", "JUMAT", "SABTU", "MINGGU")
MONTH_NAMES = (
    "JANUARI",
    "FEBRUARI",
    "MARET",
    "APRIL",
    "MEI",
    "JUNI",
    "JULI",
    "AGUSTUS",
    "SEPTEMBER",
    "OKTOBER",
    "NOVEMBER",
    "DESEMBER",
)

MEASURE_LABELS = {"plan": "Plan", "actual": "Aktual", "ach": "Ach"}


def _build_measure_labels(titles: Mapping[str, str]) -> dict[str, str]:
    return {
        f"{indicator}_{measure}": f"{title} {label}"
        for indicator, title in titles.items()
        for measure, label in MEASURE_LABELS.items()
    }


# Column name to display label, in display order.
OVERDUE_VIEW_LABELS = {
    "record_id": "Task",
    "status": "Status",
    "assignee": "PIC",
    "created_text": "Tanggal Pembuatan",
    "due_text": "Due Date Penyelesaian",
    "due_gap_s": "GAP Closing",
    "reporter": "Pelapor",
    "reporter_company": "Perusahaan Pelapor",
    "description": "Deskripsi Laporan",
    "photo": "Foto Temuan",
}
SCORECARD_VIEW_LABELS = {
    "person_id": "NIK",
    "person_name": "NAMA",
    "department": "DEPARTEMEN",
    "layer": "LAYERING",
    "job_title": "PJA",
    "ach_total": "Ach. Total",
    **_build_measure_labels(
        {"inspection": "Inspeksi", "hazard": "Hazard", "tbc": "TBC"}
    ),
    **_build_measure_labels(
        {"oak": "OAK", "observation": "Observasi", "coaching": "Coaching"}
    ),
    "week_key": "Week",
    "block": "Blok",
    **_build_measure_labels({"post_event": "Post Event", "real_time": "Real Time"}),
}
REPORT_FILE_LABELS = {
    "person_id": "NIK",
    "person_name": "NAMA",
    "department": "DEPARTEMEN",
    "layer": "LAYER",
    "ach_total": "Ach Total",
    **_build_measure_labels({"inspection": "Ins", "hazard": "Hz", "tbc": "TBC"}),
    **_build_measure_labels({"oak": "OAK", "observation": "Obs", "coaching": "Coach"}),
    **_build_measure_labels({"post_event": "PE", "real_time": "RT"}),
}

# Heading text and colour for each indicator's three-column group on a report page.
PAGE_HEADINGS = {
    "inspection": ("Inspeksi", "#143F6B"),
    "hazard": ("Hazard", "#F55353"),
    "tbc": ("TBC", "#FF8D29"),
    "oak": ("OAK", "#000957"),
    "observation": ("Observasi", "#2192FF"),
    "coaching": ("Coaching", "#F72798"),
    "post_event": ("Post Event", "#000000"),
    "real_time": ("Real Time", "#000000"),
}
