"""Row-by-row reference archive loader built on the standard library, used to validate the Spark jobs."""

import csv
import io
import re
import zipfile
import zlib
from collections.abc import Iterator
from datetime import datetime
from itertools import groupby

from crewscore.model.datasets import DATASETS, DATE_PARTS
from tests.support import read_rows

DATASETS_BY_NAME = {dataset.name: dataset for dataset in DATASETS}
SEPARATORS = {"comma": ",", "semicolon": ";", "tab": "\t"}
ROUTES = [
    ("oak", "oak"),
    ("coaching", "coaching"),
    ("observasi", "observation"),
    ("observation", "observation"),
]


def archives(folder: str) -> Iterator[dict]:
    for file in sorted(
        read_rows(folder, "drop_archives"), key=lambda file: file["archive_name"]
    ):
        name = file["archive_name"]
        dataset = next(
            (dataset for keyword, dataset in ROUTES if keyword in name.lower()),
            "finding",
        )
        row = {
            "archive_name": name,
            "dataset": dataset,
            "n_bytes": len(file["zip_bytes"]),
            "members": [],
        }
        if not name.endswith(".zip"):
            yield {**row, "status": "ignored"}
            continue
        try:
            with zipfile.ZipFile(io.BytesIO(file["zip_bytes"])) as archive:
                entries = [
                    (entry.filename, archive.read(entry))
                    for entry in archive.infolist()
                ]
        except (zipfile.BadZipFile, zlib.error):
            yield {**row, "status": "unreadable"}
            continue
        csv_members = [
            (member_no, *entry)
            for member_no, entry in enumerate(entries, 1)
            if entry[0].lower().endswith(".csv")
        ]
        yield {
            **row,
            "status": "ok",
            "n_entries": len(entries),
            "n_csv": len(csv_members),
            "members": csv_members,
        }


def parse_csv(text: str, separator: str) -> list[list[str]]:
    return [
        record
        for record in csv.reader(io.StringIO(text, newline=""), delimiter=separator)
        if record
    ]


def members(folder: str) -> Iterator[dict]:
    seen_contents = set()
    for archive in archives(folder):
        for member_no, name, content in archive["members"]:
            encodings = ("utf-8", "cp1252", "latin-1")
            encoding = next(
                e for e in encodings if content.decode(e, "ignore").encode(e) == content
            )
            decoded = content.decode(encoding)
            text = decoded.lstrip("\N{BYTE ORDER MARK}")
            rows_by_separator = {
                separator: parse_csv(text, char) or [[]]
                for separator, char in SEPARATORS.items()
            }
            separator = next(
                (
                    separator
                    for separator, rows in rows_by_separator.items()
                    if len(rows[0]) > 1
                ),
                "comma",
            )
            header, *rows = rows_by_separator[separator]
            header = [
                cell.replace("\N{BYTE ORDER MARK}", "").strip() for cell in header
            ]
            if archive["dataset"] == "finding" and "#Task" not in header:
                header = ["#Task" if cell == "Task" else cell for cell in header]
            yield {
                "archive_name": archive["archive_name"],
                "dataset": archive["dataset"],
                "member_no": member_no,
                "source_file": f"{archive['archive_name']}::{name}",
                "n_bytes": len(content),
                "is_repeat": content in seen_contents,
                "encoding": encoding,
                "has_bom": text != decoded,
                "separator": separator,
                "header": header,
                "n_columns": len(header),
                "rows": rows,
                "n_rows": len(rows),
            }
            seen_contents.add(content)


def records(folder: str) -> Iterator[dict]:
    for member in members(folder):
        column_mapping, header = (
            DATASETS_BY_NAME[member["dataset"]].headers,
            member["header"],
        )
        columns = sorted(
            {column_mapping[name] for name in header if name in column_mapping}
        )
        for row_no, cells in enumerate(member["rows"], 1):
            cells = cells + [""] * len(header)
            raw_values = {name: cells[header.index(name)] or None for name in header}
            values = {
                column_mapping[name]: text
                for name, text in raw_values.items()
                if name in column_mapping
            }
            for part in set(DATE_PARTS) & set(values):
                int_match = re.fullmatch(
                    r"([0-9]{1,9})(\.0)?", (values[part] or "").strip()
                )
                values[part] = int_match and int(int_match[1])
            yield {
                **{
                    name: member[name]
                    for name in ("archive_name", "member_no", "dataset", "source_file")
                },
                "row_no": row_no,
                "file_columns": ",".join(columns),
                "values": values,
                "extras": {
                    name: text
                    for name, text in raw_values.items()
                    if name not in column_mapping
                },
                **values,
            }


def load_facts(
    folder: str, week_after_each_archive: bool = False
) -> dict[str, list[dict]]:
    """Return the fact tables after upserting the records from every archive."""
    facts = {
        (dataset.name, row["record_id"]): row
        for dataset in DATASETS
        for row in read_rows(folder, dataset.table)
    }
    if week_after_each_archive:
        _fill_missing_week_keys(facts.values())
    for _, archive_records in groupby(
        records(folder), lambda record: record["archive_name"]
    ):
        upserted_facts = []
        for record in archive_records:
            values = record["values"]
            key = (values.get("record_id") or "").strip().removesuffix(".0")
            if (
                key not in ("", "nan")
                and (values.get("observer_role", "OBSERVER") or "").upper()
                == "OBSERVER"
            ):
                fact = facts.setdefault((record["dataset"], key), {})
                fact.update(
                    values,
                    record_id=key,
                    extras={**fact.get("extras", {}), **record["extras"]},
                )
                fact["source_file"] = record["source_file"]
                upserted_facts.append(fact)
        if week_after_each_archive:
            _fill_missing_week_keys(upserted_facts)
    _fill_missing_week_keys(facts.values())
    return {
        d.table: [fact for (name, _), fact in facts.items() if name == d.name]
        for d in DATASETS
    }


def _fill_missing_week_keys(facts) -> None:
    for fact in facts:
        if fact.get("week_key") is None:
            try:
                year, week, _ = datetime(
                    *(fact.get(part) for part in DATE_PARTS)
                ).isocalendar()
            except (TypeError, ValueError):
                continue
            fact["week_key"] = f"{year:04d}-W{week:02d}"
