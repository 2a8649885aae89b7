"""Generate small edge-case tables. All names, IDs and corrupt files are synthetic test data.

Values are sampled from short lists to force key collisions, repeated updates to the same records,
and combinations of edge-case values.
"""

import csv
import io
import random
from datetime import date, datetime, timedelta

from crewscore.model.datasets import DATA_COLUMNS, DATASETS, DATE_PARTS, Dataset
from crewscore.model.schemas import DAYS, SHEET_HEADERS
from tests.support import ACTIVE_WEEK, MONDAY, WEEK, make_zip_archive

PERSON_IDS = [f"{number:03d}" for number in range(45)] + ["7K", "7k", ""]
DEPARTMENTS = (
    ["Mine Operation"] * 14
    + ["HSE"] * 4
    + ["hse", "HR GA", "HR_GA", "A/B=c%", "Géo", "", " ", None]
)
DEPARTMENTS += [
    '"Q", \\ 1\r\n2',
    "\N{FULLWIDTH TILDE}",
    "\N{PICK}",
    "\N{GRINNING FACE}",
]
NAMES = [
    "Ana",
    "Ana",
    "ana",
    " Bo ",
    "",
    None,
    'Cy "C" \\',
    "Di,\nDo\r",
    "#Ed",
    "null",
    "Émile",
]
LAYERS = ["Layer 1"] * 5 + [
    "L2",
    "2",
    "L03",
    "Layer 3",
    "4",
    "0000000000004",
    "1-2",
    "0",
    "II",
    None,
    "2147483648",
]
SUBCATEGORIES = ["PPE", " ppe", "Ppe\t", "Café", "Berm", "", " ", None]
TIMES = [(2025, 1, day, hour, 30) for day in range(5, 14) for hour in (0, 6, 23)] + [
    (2025, 1, 6, 6, 0),
    (2024, 12, 30, 0, 0),
    (2024, 12, 24, 9, 0),
    (2024, 12, 17, 9, 0),
    (2024, 12, 2, 9, 0),
    (2024, 3, 10, 2, 30),
    (2021, 1, 3, 1, 1),
    (1, 1, 1, 7, 0),
    (1582, 10, 10, 0, 0),
    (9999, 12, 31, 23, 59),
    (0, 1, 1, 0, 0),
    (10000, 1, 1, 0, 0),
    (2025, 2, 30, 0, 0),
    (2025, 1, 7, 24, 0),
    (2025, 1, 7, 1, -1),
    (2025, None, 7, 1, 1),
    (None,) * 5,
]
VALUES_BY_COLUMN = {
    "person_id": PERSON_IDS[:12] * 2
    + ["001"] * 12
    + [" 002 ", "003.0", "\t004", "7K", "", "  ", None, "nobody"],
    "tool_mode": [
        "Post Event",
        " realtime ",
        "REAL TIME",
        "Real-Time",
        "Real Time\t",
        "",
        None,
    ],
    "observer_role": ["Observer"] * 6 + ["observer", " Observer", "Observee", None],
    "finding_source": ["Inspeksi", " hazard ", "Hazard", "\xa0Hazard", "Audit", None],
    "subcategory": SUBCATEGORIES,
    "status": ["Progress"] * 4
    + [" progress", "Overdue", "OPEN ", "Submitted", "Closed", "Progress\t", "", None],
    "due_text": [f"{day}-Jan-2025" for day in (5, 14, 28, 29, 30, 31)]
    + [
        " 02-FEB-2025 ",
        "03-feb-2025",
        "30-Feb-2025",
        "5-Jan-25",
        "5-January-2025",
        "01-Jan-0000",
        "1-Jan-2025\n",
    ]
    + ["", " ", None],
    "assignee": NAMES,
    "assignee_company": ["PT Contoh Tambang"] * 4
    + [" PT Contoh Tambang ", "PT CONTOH TAMBANG", "", None],
    "description": [
        "helmet missing",
        "berm too low",
        'said "no",\r\nthen; left\t€',
        '5" pipe \\',
        "",
        None,
    ],
}
DEFAULT_TEXT_VALUES = ["x", "NA", " y ", "", None]
PERCENTAGES = [
    "75%",
    "100 %",
    "%99.96%",
    "6.25",
    "0.35",
    "-0.04",
    "-0",
    "+.5e2",
    "7.",
    "1e999",
    "71,4%",
    "NaN",
]
PERCENTAGES += ["Infinity", "5d", "0x10", "1_0", "%", "nan", "", "\xa074.95\n"]
RUN_TIMESTAMPS = [
    datetime(2024, 3, 10, 2, 30),
    *(datetime(2025, 1, day, 18, 0, day) for day in range(8, 14)),
]


def generate_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    rng = random.Random(seed)
    return {
        **{dataset.table: _generate_facts(rng) for dataset in DATASETS},
        "export_rows": _generate_export_rows(rng),
        "drop_archives": _generate_archives(rng),
        "attendance_grid": _generate_attendance_grid(rng),
        "weekly_roster": _generate_roster(rng),
        "week_config": [{"slot": 0, "week_key": "2025-W01"}, ACTIVE_WEEK],
        "tbc_subcategories": [
            {"subcategory": name}
            for name in ("ppe ", "PPE", "CAFÉ", "", None, "Unused")
        ],
        "cohort_allow_list": [
            {"person_id": person_id} for person_id in PERSON_IDS[::2] + PERSON_IDS[:9]
        ],
        "report_recipients": [
            {"recipient_no": number, "recipient": "group"} for number in (2, 1, 2**40)
        ],
    }


def _generate_column_values(rng: random.Random) -> dict:
    values = {
        column: rng.choice(VALUES_BY_COLUMN.get(column, DEFAULT_TEXT_VALUES))
        for column in DATA_COLUMNS
    }
    return {**values, **dict(zip(DATE_PARTS, rng.choice(TIMES)))}


def _generate_export_key(rng: random.Random) -> str | None:
    number = rng.choice([rng.randrange(170, 230), rng.randrange(170, 230), 199, 200])
    malformed_keys = [
        f"\xa0{number}.0\n",
        f"{number}.0.0",
        f"0{number}",
        "nan",
        ".0",
        " ",
        None,
    ]
    return rng.choice([f"{number}"] * 12 + malformed_keys)


def _generate_facts(rng: random.Random) -> list[dict]:
    weeks = [WEEK] * 6 + [None] * 4 + ["2025-W01", "2024-W52", "", f"{WEEK} ", "a/b=c"]
    keys = [*map(str, range(200)), "7 ", "007", "199.0", ""]
    return [
        {
            **_generate_column_values(rng),
            "record_id": key,
            "week_key": rng.choice(weeks),
        }
        for key in keys
    ]


def _generate_export_rows(rng: random.Random) -> list[dict]:
    rows = []
    for run_at in RUN_TIMESTAMPS:
        for file_no in range(12):
            column_fraction = rng.choice([1, 1, 0.7, 0.3])
            file_metadata = {
                "run_at": run_at,
                "archive_name": ["b.zip", "B.zip", "b.zip 2", "é.zip"][file_no % 4],
                "member_no": [2, 10, 1][file_no // 4],
                "member_name": f"{file_no}.csv",
                "dataset": rng.choice([*DATASETS, DATASETS[0]]).name,
                "file_columns": [
                    "record_id",
                    *(
                        column
                        for column in DATA_COLUMNS
                        if rng.random() < column_fraction
                    ),
                ],
            }
            for row_no in range(1, rng.randrange(2, 22)):
                rows.append(
                    {
                        **file_metadata,
                        **_generate_column_values(rng),
                        "row_no": row_no,
                        "record_id": _generate_export_key(rng),
                    }
                )
    rng.shuffle(rows)
    return rows


def _generate_csv_member(rng: random.Random, dataset: Dataset) -> bytes:
    column_fraction = rng.choice([1, 1, 0.8, 0.4])
    headers = [name for name in dataset.headers if rng.random() < column_fraction]
    headers += rng.sample(
        [
            "Task",
            dataset.key_header,
            "Lokasi",
            "lokasi",
            "Tahun",
            "Status",
            "a.b`c",
            "",
        ],
        3,
    )
    rng.shuffle(headers)
    buffer = io.StringIO()
    line_terminator = rng.choice(["\n", "\r\n"])
    quoting = rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
    writer = csv.writer(
        buffer,
        delimiter=rng.choice(",;\t"),
        lineterminator=line_terminator,
        quoting=quoting,
    )
    buffer.write(line_terminator * rng.randrange(2))
    writer.writerow(
        rng.choice(["{}", " {} ", "{}\xa0"]).format(name) for name in headers
    )
    for _ in range(rng.randrange(15)):
        record = {
            **_generate_column_values(rng),
            "record_id": _generate_export_key(rng),
        }
        record.update(
            {
                part: rng.choice(["{}", "0{}", " {}.0"]).format(record[part])
                for part in DATE_PARTS
            }
        )
        columns = (
            {"Task": "record_id", **dataset.headers}.get(name, "photo")
            for name in headers
        )
        cells = [record[column] for column in columns]
        writer.writerow(rng.choice([cells] * 6 + [cells[:-2], [*cells, "surplus"], []]))
    encoding, prefix, suffix = rng.choice(
        [
            ("utf-8", "", ""),
            ("utf-8-sig", "\N{BYTE ORDER MARK}", ""),
            ("cp1252", "", ""),
            ("latin-1", "", "\x9d"),
        ]
    )
    return (prefix + buffer.getvalue() + suffix).encode(encoding, "replace")


def _generate_archives(rng: random.Random) -> list[dict]:
    files = {}
    for archive_no in range(32):
        dataset = DATASETS[archive_no % 4]
        keyword = rng.choice(dataset.archive_words or ("car",))
        name_template = rng.choice(["{} {}.zip", "{}_S{}_%41+[1].zip", "{}#é:{}*.zip"])
        name = name_template.format(f"202501{archive_no:02d}", keyword.upper())
        first_csv = _generate_csv_member(rng, dataset)
        second_csv = _generate_csv_member(rng, dataset)
        members = {
            "notes.txt": "-",
            "a.csv": first_csv,
            "d/": "",
            "d/B.CSV": second_csv,
        }
        files[name] = make_zip_archive(
            {
                **members,
                **rng.choice(
                    [{}, {"empty.csv": ""}, {"one.csv": "Catatan\nx;y\n\n \n"}]
                ),
            }
        )
    valid_zip = files[min(files)]
    files["20250140_copy.zip"] = valid_zip
    files["20250141_cut.zip"] = valid_zip[:-30]
    files["20250142_flipped.zip"] = (
        valid_zip[:120] + bytes([valid_zip[120] ^ 0xFF]) + valid_zip[121:]
    )
    files["20250143_nothing.zip"] = b""
    files["20250144_upper.ZIP"] = valid_zip
    files["20250145_nested.zip"] = make_zip_archive({"inner.zip": valid_zip})
    files["20250146_hollow.zip"] = make_zip_archive({})
    files["20250147_misnamed.zip.gz"] = valid_zip
    return [
        {"archive_name": name, "arrived_at": RUN_TIMESTAMPS[-1], "zip_bytes": content}
        for name, content in files.items()
    ]


def _generate_person(rng: random.Random, person_id: str) -> dict:
    return {
        "person_id": person_id,
        "sid": rng.choice(
            [f"S{person_id}"] * 9
            + [f"S{rng.choice(PERSON_IDS)}", f"s{person_id}", None]
        ),
        "person_name": rng.choice(NAMES),
        "job_title": rng.choice(DEFAULT_TEXT_VALUES),
        "department": rng.choice(DEPARTMENTS),
        "layer": rng.choice(LAYERS),
        **{day: rng.choice([None] * 16 + ["OFF", "", "present"]) for day in DAYS},
    }


def _generate_roster(rng: random.Random) -> list[dict]:
    week_starts: list[date] = [
        MONDAY - timedelta(weeks=weeks_ago) for weeks_ago in range(7)
    ]
    audit_columns = {"source_tab": "stored", "updated_at": datetime(2025, 1, 12, 23)}
    return [
        {
            **_generate_person(rng, person_id),
            "week_start_date": week_start,
            "block": block,
            **audit_columns,
        }
        for week_start in week_starts
        for block in ("N", "n", "S,1", "É")
        if week_start == MONDAY or rng.random() < 0.85
        for person_id in PERSON_IDS
        if rng.random() < 0.85
    ]


def _generate_tab_rows(rng: random.Random) -> list[list]:
    headers = [name for name in SHEET_HEADERS if rng.random() < 0.985]
    headers += rng.sample(["NILAI", "NILAI", "NAMA", "NO"], 2)
    headers += ["X"] * rng.randrange(5)
    rng.shuffle(headers)
    header_row = [
        rng.choice(["{}", " {}\n", "\N{EM SPACE}{}"]).format(name.title())
        for name in headers
    ]
    rows = [["DAFTAR NIK"], [], header_row]
    for _ in range(rng.randrange(25)):
        person = _generate_person(
            rng, rng.choice(PERSON_IDS[:20] + [" 001\t", "nan", "None", "none", "NIK"])
        )
        cells = [
            (
                person[SHEET_HEADERS[name]]
                if name in SHEET_HEADERS
                else rng.choice(PERCENTAGES)
            )
            for name in headers
        ]
        rows.append(cells[: rng.choice([None, None, None, 9])])
    return rng.choice([rows] * 9 + [[[]], [header_row], rows[:2]])


def _generate_attendance_grid(rng: random.Random) -> list[dict]:
    grid = []
    for block in ("N", "n", "É", "new"):
        for fetched_at in RUN_TIMESTAMPS:
            workbook = {"block": block, "fetched_at": fetched_at}
            for tab_index in rng.sample(range(12), rng.randrange(1, 4)):
                tab = {
                    "tab_index": tab_index,
                    "tab_name": f"tab {tab_index}",
                    "is_hidden": rng.random() < 0.4,
                }
                row_step = rng.choice([1, 1, 2, 100, 600])
                for position, cells in enumerate(_generate_tab_rows(rng), start=1):
                    grid.append(
                        {
                            **workbook,
                            **tab,
                            "row_no": position * row_step,
                            "cells": cells,
                        }
                    )
    rng.shuffle(grid)
    return grid
